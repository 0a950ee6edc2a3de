"""Find and mask personal data: labelers vote, their reliabilities are estimated, a classifier decides.

Everything runs as Spark SQL expressions. Patterns propose spans of four kinds. Each
span gets four votes: does it fit the kind's strict pattern, is its ending, prefix or
issuer in the gazetteer, does a cue word stand before it, does it stand apart from
other letters and digits. Expectation-maximisation over the counts of vote patterns
(at most 64 rows) tells how often each labeler is right; the span classifier, a naive
Bayes model over kind, length and votes, is trained on the resulting probabilities.
Spans that fit a strict pattern always stay.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
VOTES = ("strict", "listed", "cued", "apart")
ROUNDS = 12

#: Strict patterns. Possessive repeats and the look-behind give the same leftmost matches without backtracking.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
DIGITS = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})){3}$"
#: Looser patterns, whose spans must win the vote.
WRITTEN_EMAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]{2,63}){1,4}"
LOCAL_PHONE = r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])"

#: Gazetteers: domain endings, usual first digits of cards, calling codes and area codes, first parts of public addresses.
LISTED = {
    "email": r"(?i)[.)\]\x20](?:com|org|net|edu|gov|info|io|eu|de|fr|es|it|nl|uk|us|ca|ch|at|be|pl|se|jp|cn|in|br|mx|au)$",
    "ip": r"^(?:[1-9]|[1-9][0-9]|1[013-9][0-9]|12[0-689]|2[01][0-9]|22[0-3])\.",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6(?:011|5))",
    "phone": r"^(?:\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\(?[2-9][0-9]{2}\)?[\x20.-][2-9])",
}
CUES = r"(?i)(?:mail|contact|write to|call|phone|tel|fax|mobile|cell|address|host|server|login|from|card|visa|pay|account|reach)[^A-Za-z0-9]*(?:at|is|no|number|me|us)?[^A-Za-z0-9]*$"


def _found(text: Column, kind: str, pattern: str, valid, strict: bool, possible: Column) -> Column:
    """All matches of a pattern as structs; ``valid`` tells which may stay."""
    matches = F.when(possible, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(F.array().cast("array<string>"))
    # What lies between matches gives their positions, and the text before and after them.
    between = F.transform(F.split(text, pattern, -1), lambda g: F.struct(F.length(g).alias("size"), F.right(g, F.lit(32)).alias("before"), F.left(g, F.lit(1)).alias("after")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,text:string,before:string,after:string>>").alias("spans"))

    def step(done: Column, pair: Column) -> Column:
        begin = done["at"] + pair["gap"]["size"]
        span = F.struct(begin.alias("start"), pair["match"].alias("text"), pair["gap"]["before"].alias("before"), pair["next"]["after"].alias("after"))
        return F.struct((begin + F.length(pair["match"])).alias("at"), F.array_append(done["spans"], span).alias("spans"))

    def placed(m: Column, g: Column) -> Column:
        pairs = F.arrays_zip(m.alias("match"), F.slice(g, F.lit(1), F.size(m)).alias("gap"), F.slice(g, F.lit(2), F.size(m)).alias("next"))
        return F.aggregate(pairs, start, step, lambda done: done["spans"])

    # A one-element array names the two intermediate values, so each pattern runs once.
    both = F.array(F.struct(matches.alias("m")))
    spans = F.flatten(F.transform(both, lambda x: F.when(F.size(x["m"]) > 0, placed(x["m"], between)).otherwise(start["spans"])))
    return F.transform(F.filter(spans, lambda s: valid(s["text"])), lambda s: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), s["start"].alias("start"), (s["start"] + F.length(s["text"])).alias("end"),
        F.lit(int(strict)).alias("strict"), s["text"].rlike(LISTED[kind]).cast("int").alias("listed"), s["before"].rlike(CUES).cast("int").alias("cued"),
        (~s["before"].rlike("[A-Za-z0-9]$") & ~s["after"].rlike("[A-Za-z0-9]")).cast("int").alias("apart"),
        F.least(F.length(s["text"]) / 4, F.lit(9)).cast("int").alias("size")))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def proposed_spans(documents: DataFrame) -> DataFrame:
    """``documents`` with ``spans``: strict matches, and looser ones that touch none of them."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    numbers = text.rlike("[0-9]")
    card = lambda low, high: lambda t: _digits(t).rlike(f"^[0-9]{{{low},{high}}}$") & F.call_function("luhn_check", _digits(t))
    strict = F.concat(
        _found(text, "email", EMAIL, lambda t: F.lit(True), True, text.contains("@")),
        _found(text, "ip", IP, lambda t: t.rlike(IP_PARTS), True, numbers),
        _found(text, "card", DIGITS, card(16, 19), True, numbers),
        _found(text, "phone", PHONE, lambda t: F.length(_digits(t)).between(8, 15), True, text.contains("+")))
    loose = F.concat(
        _found(text, "email", WRITTEN_EMAIL, lambda t: F.lit(True), False, text.contains("at)") | text.contains("at]")),
        _found(text, "card", DIGITS, card(13, 15), False, numbers),
        _found(text, "phone", LOCAL_PHONE, lambda t: F.lit(True), False, numbers))
    return (documents.withColumn("strict_spans", strict).withColumn("loose_spans", loose)
            .withColumn("spans", F.concat("strict_spans", F.filter("loose_spans", lambda x: ~F.exists(
                "strict_spans", lambda s: (s["start"] < x["end"]) & (x["start"] < s["end"])))))
            .drop("strict_spans", "loose_spans"))


def labeler_reliability(patterns: DataFrame) -> tuple[float, dict[str, tuple[float, float]]]:
    """Share of true spans, and each labeler's chance to vote yes on true and on false ones.

    ``patterns`` holds the votes and their number ``n``.
    """
    prior, rates = 0.5, {v: (0.8, 0.3) for v in VOTES}
    for _ in range(ROUNDS):
        true = true_chance(prior, rates)
        sums = patterns.select("*", (F.col("n") * true).alias("t"), (F.col("n") * (1 - true)).alias("f")).agg(
            F.sum("t"), F.sum("f"), *(F.sum(F.col(side) * F.col(v)) for v in VOTES for side in ("t", "f"))).first()
        if not sums[0] or not sums[1]:
            break
        prior = min(max(sums[0] / (sums[0] + sums[1]), 0.01), 0.99)
        rates = {v: ((sums[2 + 2 * i] + 1) / (sums[0] + 2), (sums[3 + 2 * i] + 1) / (sums[1] + 2)) for i, v in enumerate(VOTES)}
    return prior, rates


def true_chance(prior: float, rates: dict[str, tuple[float, float]]) -> Column:
    """Chance that a span with these votes is true."""
    odds = F.lit(math.log(prior / (1 - prior)))
    for vote, (yes, no) in rates.items():
        odds += F.when(F.col(vote) == 1, math.log(yes / no)).otherwise(math.log((1 - yes) / (1 - no)))
    return 1 / (1 + F.exp(-odds))


def span_classifier(spans: DataFrame):
    """Train on ``spans`` (votes, kind and size); returns a function from a span to its log-odds."""
    counted = stored(spans.groupBy("kind", "size", *VOTES).count().withColumnRenamed("count", "n"), "votes")
    true = true_chance(*labeler_reliability(counted))
    features = [F.concat_ws(":", F.lit("kind"), "kind"), F.concat_ws(":", F.lit("size"), "kind", "size"), *(F.concat_ws(":", F.lit(v), v) for v in VOTES)]
    soft = counted.select(F.explode(F.array(F.lit("all"), *features)).alias("feature"), (F.col("n") * true).alias("t"), (F.col("n") * (1 - true)).alias("f"))
    logs = {r.feature: r.weight for r in soft.groupBy("feature").agg(F.log((F.sum("t") + 1) / (F.sum("f") + 1)).alias("weight")).collect()}
    base = logs.pop("all", 0.0)
    weights = F.create_map(*(F.lit(x) for f, w in sorted(logs.items()) for x in (f, float(w - base)))) if logs else F.create_map(F.lit(""), F.lit(0.0))

    def odds(span: Column) -> Column:
        weight = lambda *parts: F.coalesce(weights[F.concat_ws(":", *parts)], F.lit(0.0))
        return (F.lit(float(base)) + weight(F.lit("kind"), span["kind"]) + weight(F.lit("size"), span["kind"], span["size"])
                + sum(weight(F.lit(v), span[v]) for v in VOTES))
    return odds


def personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with ``spans``: ``kind, start, end, strict`` of each piece of personal data, by kind and start.

    Positions count characters from 0; the end is exclusive. A null or empty text has
    no spans. An existing column ``spans`` is replaced.
    """
    found = stored(proposed_spans(documents), "spans")
    odds = span_classifier(found.select(F.explode("spans").alias("s")).select("s.*"))
    kept = F.filter("spans", lambda s: (s["strict"] == 1) | (odds(s) > 0))
    return found.withColumn("spans", F.transform(F.sort_array(kept), lambda s: F.struct(
        F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["strict"].alias("strict"))))


def masked(documents: DataFrame) -> DataFrame:
    """``documents`` with every piece of personal data in ``text`` replaced by its kind in angle brackets."""
    # The other columns travel under numbers, so that none is taken for one of the steps' own.
    others = {name: f"_{i}" for i, name in enumerate(documents.columns) if name != "text"}
    found = personal_data(documents.withColumnsRenamed(others))
    by_place = F.sort_array(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done: Column, span: Column) -> Column:
        # Spans of different kinds may overlap; the later one then only extends the gap.
        fresh = span["start"] >= done["at"]
        added = F.when(fresh, F.concat(F.substring("text", done["at"] + 1, span["start"] - done["at"]), F.lit("<"), span["kind"], F.lit(">"))).otherwise("")
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["text"], added).alias("text"))

    replaced = F.aggregate(by_place, begin, step, lambda done: F.concat(done["text"], F.substring("text", done["at"] + 1, F.length("text"))))
    text = F.when(F.size("spans") > 0, replaced).otherwise(F.col("text")).alias("text")
    return found.select(*[F.col(others[name]).alias(name) if name in others else text for name in documents.columns])


def document_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in the documents table: counts and a digest of strict spans, and all spans."""
    found = personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    strict = F.filter("spans", lambda s: s["strict"] == 1)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, KINDS),
                        F.sha2(listed(strict), 256).alias("base_sha256"), listed("spans").alias("spans"))
