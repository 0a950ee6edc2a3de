"""Reports that need an order's or a user's whole change history, not only its current row.

Repeated deliveries of a change count once. Each operator shuffles the log once
by its key; orders and users have short histories, and a long one spills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import rules
from strata.operators import layers

#: Stands for the time before the log: snapshot rows hold since then.
BEGINNING = "0001-01-01 00:00:00"


def fulfilment_report(changes: DataFrame) -> DataFrame:
    """Per insert date: orders, how many shipped, completed, were cancelled or are open, and mean hours taken.

    An order starts at its first insert; orders known only from a snapshot are
    left out. It reaches a status at the first later row, or the insert itself,
    with exactly that status.
    """
    event = F.struct("_seq", "_ts")
    rows = (changes.select("order_id", "order_status", "_op", "_seq", "_ts")
            .withColumn("start", F.min(F.when(F.col("_op") == "c", event)).over(Window.partitionBy("order_id")))
            .where(F.col("_seq") >= F.col("start._seq")))

    def reached(status: str):
        return F.min(F.when((F.col("_op") != "d") & (F.col("order_status") == status), event))["_ts"]

    orders = rows.groupBy("order_id").agg(
        F.min("start._ts").alias("start"), reached("SHIPPED").alias("shipped_at"), reached("COMPLETED").alias("completed_at"),
        reached("CANCELLED").alias("cancelled_at"), F.max_by("_op", "_seq").alias("last_op"))
    is_open = F.col("completed_at").isNull() & F.col("cancelled_at").isNull() & (F.col("last_op") != "d")

    def mean_hours(end: str):
        return F.avg(rules.micros_between("start", end).cast("decimal(20,0)")).cast("double") / 3.6e9

    return orders.groupBy(rules.date_string("start").alias("insert_date")).agg(
        F.count("*").alias("orders"), F.count("shipped_at").alias("shipped"), F.count("completed_at").alias("completed"),
        F.count("cancelled_at").alias("cancelled"), F.count_if(is_open).alias("open_orders"),
        mean_hours("shipped_at").alias("hours_to_ship"), mean_hours("completed_at").alias("hours_to_complete"))


def revenue_restatements(changes: DataFrame) -> DataFrame:
    """Net effect of each commit date's changes on the revenue and order count of each order date.

    A change takes the order's previous version off that version's order date
    and adds the new one to its own. Summed over all commit dates, the effects
    give the revenue and number of current valid orders.
    """
    counted = F.when((F.col("_op") != "d") & (F.col("total_amount") > 0),
                     F.struct(rules.date_string("order_time").alias("order_date"), F.col("total_amount").alias("amount")))
    log = Window.partitionBy("order_id").orderBy("_seq")
    versions = (changes.select("order_id", "_seq", rules.date_string("_ts").alias("commit_date"), counted.alias("new"))
                .select("*", F.lag("_seq").over(log).alias("old_seq"), F.lag("new").over(log).alias("old"))
                # A copy follows its own change directly.
                .where("old_seq is null or old_seq < _seq"))

    def effect(version: str, sign: int):
        amount = (F.col(f"{version}.amount") * sign).cast("decimal(10,2)")
        return F.when(F.col(version).isNotNull(), F.struct(
            F.col(f"{version}.order_date").alias("order_date"), amount.alias("amount"), F.lit(sign).alias("orders")))

    effects = versions.select("commit_date", F.explode(F.array(effect("new", 1), effect("old", -1))).alias("e")).where("e is not null")
    return (effects.groupBy("commit_date", F.col("e.order_date").alias("order_date"))
            .agg(F.sum("e.amount").cast("decimal(20,2)").alias("revenue_change"), F.sum("e.orders").alias("order_change"))
            .where("revenue_change <> 0 or order_change <> 0"))


def version_spans(changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Every version of a table's rows with the time span in which it was valid.

    ``valid_from`` is the version's commit; ``valid_to`` the earliest commit of any newer
    one, or NULL while it is current.  A delete ends the span before it and gives no row,
    and versions that were never the newest are left out.  Spans of a key don't overlap,
    so a moment of the past is a filter (:func:`rows_at`), with no shuffle.
    """
    newer = Window.partitionBy(key).orderBy(F.desc("_seq")).rowsBetween(Window.unboundedPreceding, -1)
    return (changes.select(*columns, "_op", "_seq", F.col("_ts").alias("valid_from"))
            .withColumn("valid_to", F.min("valid_from").over(newer))
            # Of copies, only one keeps a span that is not empty.
            .where("(valid_to is null or valid_from < valid_to) and _op <> 'd'")
            .select(*columns, "_seq", "valid_from", "valid_to"))


def rows_at(history: DataFrame, moment: str) -> DataFrame:
    """The table as it stood at ``moment``, from its stored version spans."""
    then = rules.ts_literal(moment)
    return history.where((F.col("valid_from") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then))).drop("valid_from", "valid_to")


def orders_at_purchase(orders: DataFrame, user_changes: DataFrame) -> DataFrame:
    """Each order with its user as known at ``order_time``; unknown or deleted users give NULLs.

    Every user version gets the time span in which it is the newest one, so an
    order matches at most one version and the join never multiplies rows.
    """
    since = F.when(F.col("_op") == "r", rules.ts_literal(BEGINNING)).otherwise(F.col("_ts"))
    newer = Window.partitionBy("known_id").orderBy(F.desc("_seq")).rowsBetween(Window.unboundedPreceding, -1)
    versions = (user_changes.select(F.col("user_id").alias("known_id"), F.col("_seq").alias("_seq"), "_op", since.alias("since"),
                                    "username", "email", "phone", "city")
                .withColumn("until", F.min("since").over(newer))
                # Of copies, only one keeps a span that is not empty.
                .where("(until is null or since < until) and _op <> 'd'"))
    at_purchase = ((F.col("user_id") == F.col("known_id")) & (F.col("order_time") >= F.col("since"))
                   & (F.col("until").isNull() | (F.col("order_time") < F.col("until"))))
    return (orders.select("order_id", "user_id", "order_time", "total_amount").join(versions, at_purchase, "left")
            .select("order_id", "user_id", "order_time", "total_amount", F.col("_seq").alias("user_seq"), "username", "email",
                    "phone", "city", F.when(F.col("known_id").isNotNull(), rules.city_level("city")).alias("city_level")))


def user_order_features(users: DataFrame, orders: DataFrame, moment: str) -> DataFrame:
    """Per user, what their valid orders up to ``moment`` tell: volume, spend, recency, favourite category, cancellations.

    Users without orders are included, with zero counts and sums. Orders are
    first counted per user and category code, which also shrinks a very busy
    account to a few rows before the shuffle.
    """
    def since(days: int):
        return F.col("order_time") >= rules.ts_literal(rules.days_ago(moment, days))

    placed = layers.valid_orders(orders).where(F.col("order_time") <= rules.ts_literal(moment))
    amount = F.col("total_amount")
    by_code = placed.groupBy("user_id", rules.category_code("product_category").alias("code")).agg(
        F.count("*").alias("orders"), F.sum(amount).alias("spend"),
        F.count_if(since(7)).alias("orders_7d"), F.sum(F.when(since(7), amount)).alias("spend_7d"),
        F.count_if(since(30)).alias("orders_30d"), F.sum(F.when(since(30), amount)).alias("spend_30d"),
        F.max("order_time").alias("last_order_time"), F.count_if(F.col("order_status") == "CANCELLED").alias("cancelled"))
    counts = ["orders", "orders_7d", "orders_30d"]
    sums = ["spend", "spend_7d", "spend_30d"]
    features = by_code.groupBy("user_id").agg(
        *(F.sum(c).alias(c) for c in counts + sums), F.max("last_order_time").alias("last_order_time"),
        F.min_by("code", F.struct(-F.col("orders"), "code")).alias("top_category"),
        (F.sum("cancelled") / F.sum("orders")).alias("cancelled_share"))
    filled = {c: F.coalesce(c, F.lit(0)).cast("bigint" if c in counts else "decimal(20,2)").alias(c) for c in counts + sums}
    return users.select("user_id").join(features, "user_id", "left").select(
        "user_id", *(filled[c] for pair in zip(counts, sums) for c in pair), "last_order_time", "top_category", "cancelled_share")
