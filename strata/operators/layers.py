"""Layer transforms, joins and rankings of the order warehouse.

* Detail layer (DWD): cleaned orders and users with derived codes and dates.
* Wide layer: each order joined to its user, with defaults and a city tier.
* Unified lake rows: detail columns plus amount ranks and layer metadata.

All joins are equi-joins on ``user_id`` without hints: adaptive execution
turns a join into a broadcast join only once the small side's real size is
known, and splits skewed partitions (one corporate user can own a large
share of the orders) otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata import schemas as S
from strata.functions import rules

USER_ATTRS = ["username", "email", "phone", "city", "register_time"]


# --- filters -------------------------------------------------------------------

def valid_orders(orders: DataFrame) -> DataFrame:
    """Orders the cleaning layer accepts: a user and a positive amount."""
    return orders.where(rules.valid_order())


def valid_users(users: DataFrame) -> DataFrame:
    """Users carrying a user id, the only validity rule for users."""
    return users.where(F.col("user_id").isNotNull())


def recent(rows: DataFrame, date_col: str, days: int, as_of) -> DataFrame:
    """Rows dated on or after ``as_of`` minus ``days``, compared as 'yyyy-MM-dd' text.

    There is no upper bound; NULL dates drop out.
    """
    return rows.where(F.col(date_col) >= rules.days_ago(as_of, days))


def on_date(rows: DataFrame, date_col: str, date: str) -> DataFrame:
    return rows.where(F.col(date_col) == F.lit(date))


def metrics_slice(rows: DataFrame, **equals) -> DataFrame:
    """Equality lookup, e.g. ``metrics_slice(ads, metric_date='2025-04-15')``; all columns kept."""
    cond = F.lit(True)
    for col, value in equals.items():
        cond = cond & (F.col(col) == F.lit(value))
    return rows.where(cond)


# --- detail layer ----------------------------------------------------------------

def dwd_order_columns(orders: DataFrame, etl_time, keep: tuple = ()) -> DataFrame:
    """Detail-layer order row (16 columns) of each input row, without filtering.

    Columns named in ``keep`` are carried along after the 16.
    """
    return orders.select(
        "order_id", "user_id",
        rules.clean_name("product_name").alias("product_name"),
        "product_category",
        rules.category_normalized("product_category").alias("product_category_normalized"),
        "quantity", "unit_price", "total_amount",
        rules.amount_yuan("total_amount").alias("total_amount_yuan"),
        "order_status",
        rules.status_desc("order_status").alias("order_status_desc"),
        "order_time",
        rules.date_string("order_time").alias("order_date"),
        rules.order_hour("order_time").alias("order_hour"),
        "updated_at",
        rules.processing_time(etl_time).alias("etl_time"),
        *keep,
    )


def dwd_orders(orders: DataFrame, as_of=None) -> DataFrame:
    """Detail-layer orders: valid orders only, names trimmed, category, status text, date, hour."""
    return dwd_order_columns(valid_orders(orders), as_of)


def coded_order_columns(orders: DataFrame) -> list:
    return [
        "order_id", "user_id",
        rules.clean_name("product_name").alias("product_name"),
        "product_category",
        rules.category_code("product_category").alias("product_category_code"),
        "quantity", "unit_price", "total_amount", "order_status",
        rules.status_code("order_status").alias("order_status_code"),
        "order_time",
        rules.date_string("order_time").alias("order_date"),
        rules.order_hour("order_time").alias("order_hour"),
        rules.is_weekend("order_time").alias("is_weekend"),
        "updated_at",
    ]


def dwd_orders_coded(orders: DataFrame, as_of=None) -> DataFrame:
    """Layered detail orders: every order, unfiltered, with category and status codes."""
    return orders.select(*coded_order_columns(orders),
                         rules.processing_time(as_of).alias("dwd_insert_time"))


def user_derived_columns(as_of) -> dict:
    return {
        "email_domain": rules.email_domain("email"),
        "phone_carrier": rules.phone_carrier("phone"),
        "city_level": rules.city_level("city"),
        "province": rules.province("city"),
        "register_date": rules.date_string("register_time"),
        "user_age_days": rules.days_since("register_time", as_of),
    }


def dwd_users(users: DataFrame, as_of=None) -> DataFrame:
    """Detail-layer users with email domain, carrier, city level, province and account age."""
    d = user_derived_columns(as_of)
    return users.select(
        "user_id", "username", "email", d["email_domain"].alias("email_domain"),
        "phone", d["phone_carrier"].alias("phone_carrier"),
        "city", d["city_level"].alias("city_level"), d["province"].alias("province"),
        "register_time", d["register_date"].alias("register_date"),
        d["user_age_days"].alias("user_age_days"),
        "updated_at", rules.processing_time(as_of).alias("dwd_insert_time"),
    )


# --- rankings ---------------------------------------------------------------------

#: Amounts are ranked in bands of this width: some 10,000 prices in each.
RANK_BAND = 100

def rank_table(counts: DataFrame, group_cols: list[str], name: str, amount: str = "total_amount") -> DataFrame:
    """``name`` = 1 + the rows with a larger amount, for each group and amount of ``counts`` (rows in ``_n``).

    A prefix sum in two steps: rows are summed per band of amounts, then within each band.
    So several tasks rank one group, and none sees more than a band's amounts or a group's
    bands.  Keys are prefixed ``_k_``.
    """
    banded = counts.select(*group_cols, amount, "_n", F.floor(F.col(amount) / RANK_BAND).alias("_band"))
    above = Window.orderBy(F.desc("_band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = (banded.groupBy(*group_cols, "_band").agg(F.sum("_n").alias("_n"))
             .select(*[F.col(k).alias("_b_" + k) for k in (*group_cols, "_band")],
                     F.coalesce(F.sum("_n").over(above.partitionBy(*group_cols)), F.lit(0)).alias("_before")))
    within = Window.partitionBy(*group_cols, "_band").orderBy(F.desc(amount)).rowsBetween(Window.unboundedPreceding, -1)
    ranked = banded.withColumn("_inside", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    return (ranked.join(bands, [ranked[k].eqNullSafe(bands["_b_" + k]) for k in (*group_cols, "_band")])
            .select(*[F.col(k).alias("_k_" + k) for k in (*group_cols, amount)], (F.col("_before") + F.col("_inside") + 1).cast("int").alias(name)))


def amount_rank(rows: DataFrame, group_cols: list[str], name: str,
                amount: str = "total_amount") -> DataFrame:
    """Add ``name`` = 1 + the number of rows in the same group with a strictly larger amount.

    Ties share a rank and leave a gap (1, 1, 3); NULL group values form their
    own group.  Rather than sorting every row of a group in one task (a whole
    day can be a large share of the data), rows are first counted per
    distinct (group, amount), ranks are computed over those counts, and the
    ranks are joined back on (group, amount).
    """
    keys = group_cols + [amount]
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    ranks = rank_table(counts, group_cols, name, amount)
    cond = [rows[k].eqNullSafe(ranks["_k_" + k]) for k in keys]
    return rows.join(ranks, cond, "left").drop(*["_k_" + k for k in keys])


def amount_ranks(rows: DataFrame, ranks: dict[str, list[str]], amount: str = "total_amount") -> DataFrame:
    """Several amount ranks at once, each within its own groups (as :func:`amount_rank`).

    Rows are counted once per distinct value of all group columns and the
    amount; each rank's counts are rolled up from those, ranked, and all ranks
    reach the rows through a single join.
    """
    finest = list(dict.fromkeys(c for cols in ranks.values() for c in cols)) + [amount]
    counts = rows.groupBy(*finest).agg(F.count(F.lit(1)).alias("_n"))
    table = counts
    for name, group_cols in ranks.items():
        keys = group_cols + [amount]
        rolled = counts.groupBy(*keys).agg(F.sum("_n").alias("_n"))
        ranked = rank_table(rolled, group_cols, name, amount)
        table = table.join(ranked, [table[k].eqNullSafe(ranked["_k_" + k]) for k in keys], "left") \
            .drop(*["_k_" + k for k in keys])
    table = table.select(*[F.col(k).alias("_k_" + k) for k in finest], *ranks)
    cond = [rows[k].eqNullSafe(table["_k_" + k]) for k in finest]
    return rows.join(table, cond, "left").drop(*["_k_" + k for k in finest])


def daily_order_rank(orders: DataFrame) -> DataFrame:
    """Rank each day's orders by amount, largest first (``daily_order_rank``)."""
    return amount_rank(orders, ["order_date"], "daily_order_rank")


def category_order_rank(orders: DataFrame) -> DataFrame:
    """Rank orders by amount within their raw category and day (``category_order_rank``)."""
    return amount_rank(orders, ["product_category", "order_date"], "category_order_rank")


# --- unified lake rows ---------------------------------------------------------------

def unified_orders(orders: DataFrame, as_of=None) -> DataFrame:
    """Lake rows for orders: valid orders, codes, date parts, ranks and layer metadata."""
    coded = valid_orders(orders).select(
        *[rules.clean_name(c).alias(c) if c == "product_name" else c for c in S.ORDER_COLUMNS],
        rules.category_code("product_category").alias("product_category_code"),
        rules.status_code("order_status").alias("order_status_code"),
        rules.date_string("order_time").alias("order_date"),
        rules.order_hour("order_time").alias("order_hour"),
        rules.is_weekend("order_time").alias("is_weekend"))
    ranked = amount_ranks(coded, {"daily_order_rank": ["order_date"],
                                  "category_order_rank": ["product_category", "order_date"]})
    return ranked.select(
        *S.ORDER_COLUMNS, "product_category_code", "order_status_code", "order_date",
        "order_hour", "is_weekend", "daily_order_rank", "category_order_rank",
        F.lit("DWD").alias("data_layer"),
        rules.processing_time(as_of).alias("process_time"),
        F.lit(1).alias("data_version"),
    )


def unified_users(users: DataFrame, as_of=None, today=None) -> DataFrame:
    """Lake rows for users: the seven columns, derived attributes and layer metadata.

    ``as_of`` stamps ``process_time``; account age counts days up to ``today``
    (``as_of`` when not given).
    """
    d = user_derived_columns(as_of if today is None else today)
    return valid_users(users).select(
        *S.USER_COLUMNS, *[d[k].alias(k) for k in d],
        F.lit("DWD").alias("data_layer"),
        rules.processing_time(as_of).alias("process_time"),
        F.lit(1).alias("data_version"),
    )


def ods_view(lake: DataFrame, columns: list[str]) -> DataFrame:
    """The raw-layer view of a lake table: rows tagged 'ODS' or untagged."""
    return lake.where(F.col("data_layer").isNull() | (F.col("data_layer") == "ODS")).select(*columns)


def dwd_view(lake: DataFrame, columns: list[str]) -> DataFrame:
    """The detail-layer view: rows tagged 'DWD'; ``process_time`` shown as ``dwd_insert_time``."""
    return lake.where(F.col("data_layer") == "DWD").select(
        *columns, F.col("process_time").alias("dwd_insert_time"))


# --- joins ---------------------------------------------------------------------------

def _users_side(users: DataFrame, cols: list[str]) -> DataFrame:
    return users.select("user_id", *cols, F.lit(True).alias("_user_found"))


def orders_wide(orders: DataFrame, users: DataFrame, as_of=None) -> DataFrame:
    """Wide order rows (21 columns): every valid order left-joined to its user.

    Missing users or NULL fields take the defaults; the tier is read from the
    raw city, before the default applies.
    """
    o = valid_orders(orders)
    j = o.join(_users_side(users, USER_ATTRS), "user_id", "left")
    return j.select(
        "order_id", "user_id",
        *[rules.with_user_default(c, c).alias(c) for c in ("username", "email", "phone", "city")],
        rules.clean_name("product_name").alias("product_name"),
        "product_category",
        rules.category_normalized("product_category").alias("product_category_normalized"),
        "quantity", "unit_price", "total_amount",
        rules.amount_yuan("total_amount").alias("total_amount_yuan"),
        "order_status",
        rules.status_desc("order_status").alias("order_status_desc"),
        "order_time",
        rules.date_string("order_time").alias("order_date"),
        rules.order_hour("order_time").alias("order_hour"),
        F.col("register_time").alias("user_register_time"),
        rules.city_tier("city").alias("user_city_tier"),
        rules.processing_time(as_of).alias("join_time"),
    )


def serving_orders(wide: DataFrame, as_of=None) -> DataFrame:
    """Serving rows from wide rows: six derived columns dropped, write times stamped."""
    stamp = rules.processing_time(as_of)
    return wide.select(*[c for c in S.SERVING_COLUMNS if c not in ("processed_time", "updated_at")],
                       stamp.alias("processed_time"), stamp.alias("updated_at"))


def with_city_level(orders: DataFrame, users: DataFrame, how: str = "left") -> DataFrame:
    """Attach the user's raw ``city`` and ``city_level``.

    With ``how='left'`` an order without a user keeps a NULL city and level
    (a NULL ``user_id`` never matches); with ``how='inner'`` it drops out.
    """
    j = orders.join(_users_side(users, ["city"]), "user_id", how)
    level = F.when(F.col("_user_found"), rules.city_level("city"))
    return j.withColumn("city_level", level).drop("_user_found")


def orders_with_level(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Each order with its user's city and level; unknown users give NULLs."""
    return with_city_level(orders, users, "left").select(
        "order_id", "user_id", "total_amount",
        rules.date_string("order_time").alias("order_date"), "city", "city_level")


def orders_with_level_matched(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Valid orders with their user's city level; orders without a current user drop out."""
    return with_city_level(valid_orders(orders), users, "inner").select(
        "order_id", "user_id", "city_level")


def users_with_recent_orders(users: DataFrame, orders: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Users paired with their valid orders of the last ``days`` days (inner join)."""
    recent_orders = recent(valid_orders(orders).withColumn(
        "order_date", rules.date_string("order_time")), "order_date", days, as_of)
    return users.select("user_id").join(recent_orders, "user_id", "inner").select(
        "user_id", "order_id", "order_date", "total_amount")
