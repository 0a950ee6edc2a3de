"""Pipeline audits over whole tables: layer tracing, latency and reconciliation.

"Latency" of a served order is the time from its creation (``order_time``)
to the join that wrote its serving row (``processed_time``).  It grows with
every later update of the order, so it is a freshness audit, not a
benchmark.  Differences are exact to the microsecond and rounded half away
from zero to two decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import rules
from strata.operators import changelog, layers

LATENCY_LIMIT_SECONDS = 3600


def layer_trace(changes: DataFrame, serving: DataFrame) -> DataFrame:
    """Per order: distinct changes in the raw layer, those the cleaning layer accepts, and
    whether the order reached serving.  Orders found only in serving count 0 changes.
    """
    per_order = (changelog.distinct_changes(changes.select("order_id", "_seq", "_op", "user_id", "total_amount"),
                                            "order_id")
                 .groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("ods_records"),
                      F.count_if((F.col("_op") != "d") & rules.valid_order()).alias("dwd_records")))
    served = serving.select("order_id").distinct().withColumn("_served", F.lit(True))
    j = per_order.join(served, "order_id", "full")
    return j.select(
        "order_id",
        F.coalesce("ods_records", F.lit(0)).cast("long").alias("ods_records"),
        F.coalesce("dwd_records", F.lit(0)).cast("long").alias("dwd_records"),
        F.coalesce("_served", F.lit(False)).alias("in_serving"),
    )


def order_latency(serving: DataFrame) -> DataFrame:
    """Per served order: latency in seconds and readable clock times of both ends."""
    return serving.select(
        "order_id", "order_status",
        rules.seconds_between("order_time", "processed_time").alias("latency_seconds"),
        rules.clock_time("order_time").alias("source_time"),
        rules.clock_time("processed_time").alias("result_time"),
    )


def _mean_latency_expr() -> F.Column:
    micros = rules.micros_between("order_time", "processed_time")
    ok = (micros > 0) & (micros < LATENCY_LIMIT_SECONDS * 1_000_000)
    total = F.sum(F.when(ok, micros.cast("decimal(20,0)")))
    count = F.count(F.when(ok, F.lit(1)))
    mean_micros = total / count.cast("decimal(20,0)")
    return F.round(mean_micros / F.lit(1_000_000).cast("decimal(7,0)"), 2).cast("decimal(18,2)")


def latency_summary(serving: DataFrame) -> DataFrame:
    """Row count, and mean latency of rows with 0 < latency < 1 hour (NULL if none)."""
    return serving.agg(F.count(F.lit(1)).alias("total_orders"),
                       _mean_latency_expr().alias("avg_latency_seconds"))


def latency_grade(serving: DataFrame) -> DataFrame:
    """Grade each served order's latency; a missing latency falls back to the table mean.

    The mean is a scalar subquery: one aggregate job whose single value is
    inlined into the per-row projection, with no join.
    """
    mean = serving.select(_mean_latency_expr()).scalar()
    lat = rules.seconds_between("order_time", "processed_time")
    graded = F.coalesce(lat, mean)
    return serving.select(
        "order_id", lat.alias("latency_seconds"), graded.alias("graded_seconds"),
        rules.latency_grade(graded).alias("grade"))


def ingest_latency(serving: DataFrame, changes: DataFrame) -> DataFrame:
    """Time from an order's insert commit at the source to its serving row's processing."""
    inserted = (changes.where(F.col("_op") == "c").groupBy("order_id")
                .agg(F.min("_ts").alias("inserted_at")))
    j = serving.select("order_id", "processed_time").join(inserted, "order_id", "inner")
    return j.select("order_id", "inserted_at", "processed_time",
                    rules.seconds_between("inserted_at", "processed_time").alias("latency_seconds"))


def latency_quantiles(serving: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 latency per processing day, with the exact row count.

    ``percentile_approx`` keeps a bounded sketch per group and task, so a day
    of any size is summarised without sorting it; its rank error is at most
    ``n / accuracy``.
    """
    micros = rules.micros_between("order_time", "processed_time")
    rows = serving.select(rules.date_string("processed_time").alias("processed_date"),
                          (micros.cast("double") / 1e6).alias("_lat")).where(F.col("_lat").isNotNull())
    q = F.percentile_approx("_lat", [0.5, 0.95, 0.99], accuracy)
    g = rows.groupBy("processed_date").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("processed_date", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))


COMPARED = ["user_id", "username", "email", "phone", "city", "product_name", "product_category",
            "quantity", "unit_price", "total_amount", "order_status", "order_time", "user_register_time"]


def serving_consistency(expected: DataFrame, serving: DataFrame, compared: list[str] = COMPARED) -> DataFrame:
    """Reconcile serving with the expected rows: missing, orphan, stale or match per order.

    ``differing`` counts compared columns that differ, NULL equal to NULL.
    """
    e = expected.select("order_id", *[F.col(c).alias("_e_" + c) for c in compared],
                        F.lit(True).alias("_in_e"))
    s = serving.select("order_id", *[F.col(c).alias("_s_" + c) for c in compared],
                       F.lit(True).alias("_in_s"))
    j = e.join(s, "order_id", "full")
    diff = sum((~F.col("_e_" + c).eqNullSafe(F.col("_s_" + c))).cast("int") for c in compared)
    both = F.col("_in_e").isNotNull() & F.col("_in_s").isNotNull()
    state = (F.when(F.col("_in_s").isNull(), F.lit("missing"))
             .when(F.col("_in_e").isNull(), F.lit("orphan"))
             .when(diff > 0, F.lit("stale"))
             .otherwise(F.lit("match")))
    return j.select("order_id", state.alias("state"),
                    F.when(both, diff).otherwise(F.lit(0)).cast("int").alias("differing"))


def reconcile_counts(layered: DataFrame, unified: DataFrame, date_col: str = "metric_date") -> DataFrame:
    """Row counts per date of two metric tables side by side, and whether they agree.

    A NULL date is its own row; the join is null-safe on the date.
    """
    a = layered.groupBy(date_col).agg(F.count(F.lit(1)).alias("layered_rows"))
    b = unified.groupBy(F.col(date_col).alias("_d")).agg(F.count(F.lit(1)).alias("unified_rows"))
    j = a.join(b, a[date_col].eqNullSafe(b["_d"]), "full")
    lr = F.coalesce("layered_rows", F.lit(0)).cast("long")
    ur = F.coalesce("unified_rows", F.lit(0)).cast("long")
    return j.select(F.coalesce(F.col(date_col), F.col("_d")).alias(date_col),
                    lr.alias("layered_rows"), ur.alias("unified_rows"), (lr == ur).alias("matches"))


def design_gaps(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Dates and city levels in which the layered and the unified design count different orders.

    The layered design counts every current order, the unified one only those with a
    positive amount and a current user.  Each row gives both designs' orders, revenue and
    top category, and how many orders are missing for which reason.
    """
    valid, known = F.col("total_amount") > 0, F.col("city_level").isNotNull()
    joined = layers.with_city_level(orders.select("user_id", "total_amount", "order_time", "product_category"), users, "left")
    amount = F.col("total_amount")
    by_code = joined.groupBy(rules.date_string("order_time").alias("metric_date"), "city_level", rules.category_code("product_category").alias("code")).agg(
        F.count(F.lit(1)).alias("layered"), F.count_if(valid & known).alias("unified"), F.sum(amount).alias("layered_sum"),
        F.sum(F.when(valid & known, amount)).alias("unified_sum"), F.count_if(amount <= 0).alias("invalid"), F.count_if(valid & ~known).alias("unmatched"))

    def top(design: str):
        return F.min_by("code", F.when(F.col(design) > 0, F.struct(-F.col(design), "code"))).alias(f"{design}_top_category")

    def revenue(design: str):
        return F.coalesce(F.sum(f"{design}_sum"), F.lit(0)).cast("decimal(20,2)").alias(f"{design}_revenue")

    return by_code.groupBy("metric_date", "city_level").agg(
        F.sum("layered").alias("layered_orders"), F.sum("unified").alias("unified_orders"), revenue("layered"), revenue("unified"), top("layered"), top("unified"),
        F.sum("invalid").alias("invalid_orders"), F.sum("unmatched").alias("unmatched_orders")).where("layered_orders <> unified_orders")
