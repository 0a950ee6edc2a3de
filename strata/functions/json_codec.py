"""JSON encoding and decoding of topic records.

Records on the ODS topics are JSON objects with every column written out
(nulls included) and times as ``yyyy-MM-dd HH:mm:ss.SSS``.  Decoding is
strict about structure and types: a value is *well formed* only when it is a
JSON object whose fields all parse as the column types.  Numbers may be
quoted, fields may be absent or extra; times may use a space or a 'T'.

Decoding runs in two projections: :func:`with_parsed` parses each value once
into a struct of field texts (plus the object's key list), then
:func:`typed_fields` converts those texts, reading struct fields, so the
parse is never repeated per field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIME_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS"
# A time field: date, a space or 'T', clock time, optional milliseconds.
TIME_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{3})?$"

ENCODE_OPTIONS = {"timestampNTZFormat": TIME_PATTERN, "ignoreNullFields": "false"}
PARSED = "_parsed"
KEYS = "_keys"
_CORRUPT = "_corrupt_record"


def encode(*cols: Column | str) -> Column:
    """One JSON object of the given columns, nulls written out, millisecond times."""
    return F.to_json(F.struct(*cols), ENCODE_OPTIONS)


def decode_exact(value: Column | str, schema: T.StructType) -> Column:
    """Decode JSON written by :func:`encode` back into a struct of ``schema``."""
    value = F.col(value) if isinstance(value, str) else value
    return F.from_json(value, schema, {"timestampNTZFormat": TIME_PATTERN, "mode": "FAILFAST"})


def with_parsed(df: DataFrame, value: str, names: list[str], keep: list) -> DataFrame:
    """Project ``keep`` plus the value parsed once: field texts (``_parsed``) and keys (``_keys``)."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names]
                          + [T.StructField(_CORRUPT, T.StringType())])
    parsed = F.from_json(F.col(value), schema,
                         {"columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false",
                          "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"})
    # The parser stops after the first object; as an array's content, text after it shows.
    alone = F.json_array_length(F.concat(F.lit("["), F.col(value), F.lit("]"))) == 1
    return df.select(*keep, parsed.alias(PARSED), F.when(alone, F.json_object_keys(F.col(value))).alias(KEYS),
                     F.col(value).isNull().alias("_tombstone"))


def _typed(text: Column, data_type: T.DataType) -> Column:
    """The field's text converted to its column type; NULL when it does not parse."""
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, T.TimestampNTZType):
        return F.when(text.rlike(TIME_TEXT), F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz"))
    return text.try_cast(data_type)


def object_ok() -> Column:
    """The parsed value is a JSON object (not malformed, not a tombstone)."""
    return F.col(KEYS).isNotNull() & F.col(PARSED).isNotNull() & F.col(PARSED + "." + _CORRUPT).isNull()


def typed_fields(fields: list[T.StructField]) -> dict[str, Column]:
    """Typed fields of a frame made by :func:`with_parsed`.

    Returns an expression per field, ``_present_<name>`` (the object names the
    field, even as JSON null) and ``_well_formed`` (a JSON object whose fields
    all parse as their types).
    """
    ok = object_ok()
    out: dict[str, Column] = {}
    types_ok = F.lit(True)
    for f in fields:
        text = F.col(PARSED + "." + f.name)
        typed = _typed(text, f.dataType)
        out[f.name] = F.when(ok, typed)
        out["_present_" + f.name] = F.array_contains(F.col(KEYS), f.name)
        types_ok = types_ok & (text.isNull() | typed.isNotNull())
    out["_well_formed"] = ~F.col("_tombstone") & ok & types_ok
    return out


def keep_where(df: DataFrame, flag: str) -> DataFrame:
    """Keep the rows whose boolean column ``flag`` is true.

    ``flag`` is computed from the parsed value.  A plain filter would be
    pushed below the parsing projection with the parse inlined into its
    condition once per field; emitting each kept row through a one-element
    ``explode`` keeps the parse in its own projection, evaluated once.
    """
    keep = F.explode(F.when(F.col(flag), F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>")))
    return df.select("*", keep.alias("_kept")).drop("_kept")


def key_id(msg_key: Column | str, name: str) -> Column:
    """The id inside a JSON message key such as ``{"order_id":7000000007}``."""
    msg_key = F.col(msg_key) if isinstance(msg_key, str) else msg_key
    return F.get_json_object(msg_key, f"$.{name}").try_cast("bigint")
