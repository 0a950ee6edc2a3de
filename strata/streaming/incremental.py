"""Keep the warehouse layers current as order and user changes stream in.

Spark cannot run the layers' direct streaming translations: a stream-stream
left join needs a watermark, exact distinct counts and aggregates of
aggregates are not supported on streams, and ranking windows are batch-only.
Adding a watermark would also drop old changes that must still update their
day.  So each micro-batch runs the batch operators on the part of the state it
affects (``foreachBatch``):

1. The batch's distinct changes are appended to the order and user logs
   (versioned by ``_seq``), in the batch's own folder, so a replay is safe.
2. Affected orders are those that changed plus all orders of users that
   changed.  The logs are bucketed by key, and a list of each user's orders by
   user, so a batch reads only the buckets of what it affects.
3. The batch operators recompute exactly those orders, and the results replace
   them in versioned keyed tables (version = batch id); keys and groups that
   vanished get tombstones.
4. The daily summary adds up what the affected orders count now and takes away
   what they counted before.  Counts per group and user keep its distinct users
   exact.  Ranks in the lake tables are recomputed for the affected dates.

A late or repeated change can never revive an older version: current state
is always the greatest ``_seq`` per key, and tombstones are kept.  All state
lives in tables under one shared folder, so a restarted query (or a lost
executor's retried task) recomputes the same result.
"""

from __future__ import annotations

import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schemas as S
from strata.functions import rules
from strata.operators import changelog, layers, metrics
from strata.sources import topics
from strata.sources.lake import VersionedTable
from strata.sources.tables import write_parquet
from strata.streaming import sources as stream_sources

ALL_OUTPUTS = frozenset({"dwd", "wide", "serving", "dws", "ads", "lake"})
# Outputs that join orders to their users.
JOINED_OUTPUTS = frozenset({"wide", "serving", "dws", "ads"})
# Folders per batch of the state tables that are read by key; more of them let a batch of a larger table read less.
BUCKETS = 32
# A fixed clock for deriving table schemas from the operators.
_EPOCH = "2000-01-01 00:00:00"


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def _null_safe(left: DataFrame, right: DataFrame, cols: list[str]):
    return [left[c].eqNullSafe(right[c]) for c in cols]


def batch_clock() -> str:
    """The processing time stamped on a micro-batch's rows (UTC, zoneless)."""
    return datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None).isoformat(sep=" ")


class WarehouseMaintainer:
    """State and per-batch logic that keeps chosen layers current.

    Rows are stamped with the batch's processing time; ``today`` pins the
    business date that account ages count up to.

    ``outputs`` picks the maintained tables among ``dwd`` (detail orders),
    ``wide`` (wide orders), ``serving`` (serving table), ``dws`` (layered
    daily summary), ``ads`` (layered metrics, implies ``dws``) and ``lake``
    (unified order and user lake tables).  The order and user logs are always
    kept: every other table is derived from them.
    """

    def __init__(self, spark: SparkSession, state_dir: str, outputs=ALL_OUTPUTS, today=None,
                 serving_sink=None, snapshot_every: int = 20, audit: bool = False, buckets: int = BUCKETS):
        self.spark = spark
        # Fixed for the life of a state folder.
        self.buckets = buckets
        # With ``audit``, every batch also records its size and commit-to-processing lag.
        self.audit = audit
        # Every ``snapshot_every`` batches the state tables get a snapshot, so reads
        # start from it instead of rescanning the whole history.
        self.snapshot_every = snapshot_every
        # Optional external copy of the serving table, e.g. strata.sources.jdbc.serving_sink.
        self.serving_sink = serving_sink
        # The business date that account ages count up to; the batch clock when not given.
        self.today = today
        self.outputs = set(outputs) | ({"dws"} if "ads" in outputs else set())
        self.state_dir = state_dir

    # -- state tables, each built on first use ------------------------------------
    # Their schemas come from the operators themselves, applied to empty frames.

    def _table(self, name: str, keys: list[str], schema: T.StructType, buckets: int = 0) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.state_dir}/{name}", keys, _nullable(schema), buckets)

    @cached_property
    def _empty_orders(self) -> DataFrame:
        return self.spark.createDataFrame([], S.ORDER_CHANGES)

    @cached_property
    def _empty_users(self) -> DataFrame:
        return self.spark.createDataFrame([], S.USER_CHANGES)

    @cached_property
    def _empty_wide(self) -> DataFrame:
        return layers.orders_wide(self._empty_orders, self._empty_users, _EPOCH)

    @cached_property
    def _empty_dws(self) -> DataFrame:
        return metrics.dws_order_summary(self._empty_orders, self._empty_users, _EPOCH)

    @cached_property
    def order_log(self) -> VersionedTable:
        return self._table("order_log", [S.ORDER_KEY], S.ORDER_CHANGES, self.buckets)

    @cached_property
    def user_log(self) -> VersionedTable:
        return self._table("user_log", [S.USER_KEY], S.USER_CHANGES, self.buckets)

    @cached_property
    def user_orders(self) -> VersionedTable:
        """Every order that a user has or once had."""
        keys = [S.USER_KEY, S.ORDER_KEY]
        return self._table("user_orders", keys, self._empty_orders.select(*keys).schema, self.buckets)

    @cached_property
    def dwd(self) -> VersionedTable:
        return self._table("dwd_orders", [S.ORDER_KEY], layers.dwd_order_columns(self._empty_orders, _EPOCH).schema)

    @cached_property
    def wide(self) -> VersionedTable:
        return self._table("wide_orders", [S.ORDER_KEY], self._empty_wide.schema)

    @cached_property
    def serving(self) -> VersionedTable:
        return self._table("serving", [S.ORDER_KEY], layers.serving_orders(self._empty_wide, _EPOCH).schema)

    @cached_property
    def dws(self) -> VersionedTable:
        return self._table("dws_order_summary", metrics.DWS_KEYS, self._empty_dws.schema)

    @cached_property
    def dws_members(self) -> VersionedTable:
        """The daily summary's counts per group and user."""
        return self._table("dws_members", [S.USER_KEY, *metrics.DWS_KEYS],
                           metrics.summary_members(self._empty_orders, self._empty_users).schema, self.buckets)

    @cached_property
    def dws_totals(self) -> VersionedTable:
        """The daily summary's counts per group, before means are taken."""
        counts = metrics.summary_members(self._empty_orders, self._empty_users).drop(S.USER_KEY)
        return self._table("dws_totals", metrics.DWS_KEYS, counts.withColumn("unique_users", F.lit(0).cast("long")).schema)

    @cached_property
    def ads(self) -> VersionedTable:
        return self._table("ads_business_metrics", metrics.ADS_KEYS,
                           metrics.ads_business_metrics(self._empty_dws, _EPOCH).schema)

    @cached_property
    def lake_orders(self) -> VersionedTable:
        return self._table("lake_orders", [S.ORDER_KEY], layers.unified_orders(self._empty_orders, _EPOCH).schema)

    @cached_property
    def lake_users(self) -> VersionedTable:
        return self._table("lake_users", [S.USER_KEY], layers.unified_users(self._empty_users, _EPOCH).schema)

    # -- entry points for foreachBatch ----------------------------------------

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch of the entity-tagged change stream."""
        orders, users = stream_sources.split_changes(batch)
        self.apply(orders, users, batch_id)

    def process_topics(self, batch: DataFrame, batch_id: int, quarantine_dir: str | None = None) -> None:
        """Handle one micro-batch of raw topic records; malformed ones are set aside."""
        batch = batch.persist()
        try:
            if quarantine_dir:
                write_parquet(topics.quarantine(batch), f"{quarantine_dir}/batch_id={batch_id}", mode="overwrite")
            orders = stream_sources.topic_changes(batch, S.TOPIC_ORDERS)
            users = stream_sources.topic_changes(batch, S.TOPIC_USERS)
            self.apply(orders, users, batch_id)
        finally:
            batch.unpersist()

    # -- the per-batch pipeline ---------------------------------------------------

    def apply(self, order_changes: DataFrame, user_changes: DataFrame, batch_id: int) -> None:
        now = batch_clock()
        # Store the batch's distinct changes first; every later step reads them back
        # from storage, so no step depends on the source or on cached data.
        self.order_log.write(_as_log_rows(changelog.distinct_changes(order_changes, S.ORDER_KEY)), batch_id, now)
        self.user_log.write(_as_log_rows(changelog.distinct_changes(user_changes, S.USER_KEY)), batch_id, now)
        oc = self.order_log.batch_rows(batch_id).drop("_version", "_deleted", "_written_at")
        uc = self.user_log.batch_rows(batch_id).drop("_version", "_deleted", "_written_at")
        if "dwd" in self.outputs:
            self._detail(oc, batch_id, now)
        if self.outputs & {"wide", "serving", "dws", "ads", "lake"}:
            self._derived(oc, uc, batch_id, now)
        if self.audit:
            self._audit(oc, uc, batch_id, now)
        if self.snapshot_every and batch_id > 0 and batch_id % self.snapshot_every == 0:
            # Through the previous batch only: a replay of this batch must still see
            # the state before it.
            for table in self.state_tables():
                table.snapshot(batch_id - 1)

    @cached_property
    def audit_table(self) -> VersionedTable:
        schema = T.StructType([
            T.StructField("micro_batch_id", T.LongType()), T.StructField("order_changes", T.LongType()),
            T.StructField("user_changes", T.LongType()), T.StructField("rows_rewritten", T.LongType()),
            T.StructField("first_commit", T.TimestampNTZType()), T.StructField("last_commit", T.TimestampNTZType()),
            T.StructField("batch_time", T.TimestampNTZType()),
            T.StructField("max_lag_seconds", T.DecimalType(18, 2)),
            T.StructField("min_lag_seconds", T.DecimalType(18, 2))])
        return VersionedTable(self.spark, f"{self.state_dir}/batch_audit", ["micro_batch_id"], schema)

    def _audit(self, oc: DataFrame, uc: DataFrame, batch_id: int, now: str) -> None:
        """One row per batch: changes applied, rows rewritten in the main output, commit lag."""
        main = next((t for n, t in (("serving", "serving"), ("wide", "wide"), ("dwd", "dwd"), ("dws", "dws"),
                                    ("lake", "lake_orders")) if n in self.outputs), None)
        changes = (oc.select(F.lit(1).alias("_order"), "_ts")
                   .unionByName(uc.select(F.lit(0).alias("_order"), "_ts")))
        if main:
            rewritten = getattr(self, main).batch_rows(batch_id).select(F.count(F.lit(1))).scalar()
        else:
            rewritten = F.lit(0)
        batch_time = rules.ts_literal(now)
        row = (changes.agg(F.sum("_order").alias("order_changes"), F.count(F.lit(1)).alias("_all"),
                           F.min("_ts").alias("first_commit"), F.max("_ts").alias("last_commit"))
               .select(F.lit(batch_id).cast("long").alias("micro_batch_id"),
                       F.coalesce("order_changes", F.lit(0)).cast("long").alias("order_changes"),
                       (F.col("_all") - F.coalesce("order_changes", F.lit(0))).cast("long").alias("user_changes"),
                       rewritten.cast("long").alias("rows_rewritten"), "first_commit", "last_commit",
                       batch_time.alias("batch_time"),
                       rules.seconds_between("first_commit", batch_time).alias("max_lag_seconds"),
                       rules.seconds_between("last_commit", batch_time).alias("min_lag_seconds")))
        self.audit_table.write(row.withColumn("_version", F.lit(batch_id).cast("long"))
                               .withColumn("_deleted", F.lit(False)), batch_id, now)

    def state_tables(self) -> list[VersionedTable]:
        """The tables this maintainer writes."""
        tables = [self.order_log, self.user_log]
        for name, table in (("dwd", self.dwd), ("wide", self.wide), ("serving", self.serving),
                            ("dws", self.dws), ("ads", self.ads)):
            if name in self.outputs:
                tables.append(table)
        if "dws" in self.outputs:
            tables += [self.dws_members, self.dws_totals]
        if "lake" in self.outputs:
            tables += [self.lake_orders, self.lake_users]
        if self.outputs & JOINED_OUTPUTS:
            tables.append(self.user_orders)
        return tables

    def _detail(self, oc: DataFrame, batch_id: int, now: str) -> None:
        """Each change's detail row, versioned by ``_seq``; a delete or invalid version is a tombstone."""
        deleted = (F.col("_op") == "d") | ~rules.valid_order()
        rows = layers.dwd_order_columns(oc.withColumn("_deleted", deleted), now,
                                        keep=(F.col("_seq").alias("_version"), "_deleted"))
        self.dwd.write(rows, batch_id, now)

    def _derived(self, oc: DataFrame, uc: DataFrame, batch_id: int, now: str) -> None:
        changed_orders = oc.select(S.ORDER_KEY).distinct()
        changed_users = uc.select(S.USER_KEY).distinct()
        # Before the first stored batch every key is affected: recompute in bulk,
        # with no affected-key joins and no tombstones (nothing was stored to remove).
        bulk = not any(b < batch_id for b in self.order_log.batch_ids() | self.user_log.batch_ids())
        whole = bulk or "lake" in self.outputs
        if whole:
            cur_orders = self.order_log.current().persist()
            cur_users = self.user_log.current().persist()
        try:
            if self.outputs & JOINED_OUTPUTS:
                owned = oc.where(F.col(S.USER_KEY).isNotNull()).select(S.USER_KEY, S.ORDER_KEY).distinct()
                self.user_orders.write(self._versioned(owned, batch_id, None), batch_id, now)
                if bulk:
                    self._joined(None, cur_orders, cur_users, batch_id, now)
                else:
                    self._joined_affected(changed_orders, changed_users, batch_id, now)
            if "lake" in self.outputs:
                self._lake(None if bulk else changed_orders, None if bulk else changed_users,
                           cur_orders, self.order_log.current(before_batch=batch_id), cur_users, batch_id, now)
        finally:
            if whole:
                cur_orders.unpersist()
                cur_users.unpersist()

    def _joined_affected(self, changed_orders, changed_users, batch_id, now) -> None:
        """The joined outputs of the changed orders and of all orders of the changed users."""
        # Orders that have left a user are listed too; they come out unchanged.
        affected = (changed_orders.unionByName(self.user_orders.rows_for(changed_users).select(S.ORDER_KEY))
                    .distinct().persist())
        orders = self.order_log.rows_for(affected).persist()
        users = self.user_log.rows_for(orders.select(S.USER_KEY).distinct()).persist()
        try:
            self._joined(affected, orders, users, batch_id, now)
        finally:
            for frame in (users, orders, affected):
                frame.unpersist()

    def _joined(self, affected, orders, users, batch_id, now) -> None:
        if self.outputs & {"wide", "serving"}:
            self._wide(affected, orders, users, batch_id, now)
        if "dws" in self.outputs:
            self._summaries(affected, orders, users, batch_id, now)

    @staticmethod
    def _versioned(rows: DataFrame, batch_id: int, gone: DataFrame | None) -> DataFrame:
        live = rows.withColumn("_version", F.lit(batch_id).cast("long")).withColumn("_deleted", F.lit(False))
        return live if gone is None else live.unionByName(gone, allowMissingColumns=True)

    def _wide(self, affected, orders, users, batch_id, now) -> None:
        wide = layers.orders_wide(orders, users, now).persist()
        try:
            gone = None
            if affected is not None:
                gone = VersionedTable.tombstones(
                    affected.join(wide.select(S.ORDER_KEY), S.ORDER_KEY, "left_anti"), batch_id)
            if "wide" in self.outputs:
                self.wide.write(self._versioned(wide, batch_id, gone), batch_id, now)
            if "serving" in self.outputs:
                served = layers.serving_orders(wide, now)
                self.serving.write(self._versioned(served, batch_id, gone), batch_id, now)
                if self.serving_sink is not None:
                    stored = self.serving.batch_rows(batch_id)
                    self.serving_sink(stored.where(~F.col("_deleted")).select(*S.SERVING_COLUMNS),
                                      stored.where(F.col("_deleted")).select(S.ORDER_KEY), batch_id)
        finally:
            wide.unpersist()

    def _summaries(self, affected, orders, users, batch_id, now) -> None:
        counts = ["order_count", "total_amount", "_n_amount", "weekend_orders"]
        member = [S.USER_KEY, *metrics.DWS_KEYS]
        change = metrics.summary_members(orders, users)
        if affected is not None:
            old_orders = self.order_log.rows_for(affected, before_batch=batch_id).persist()
            old_users = self.user_log.rows_for(old_orders.select(S.USER_KEY).distinct(), before_batch=batch_id)
            gone = metrics.summary_members(old_orders, old_users).select(*member, *[(-F.col(c)).alias(c) for c in counts])
            change = (change.unionByName(gone).groupBy(*member).agg(*[F.sum(c).alias(c) for c in counts])
                      .where(" or ".join(f"{c} <> 0" for c in counts)).persist())
        # Each changed member with its change (``d_``) and its new counts.
        known = self.dws_members.rows_for(change.select(*member), before_batch=batch_id)
        members = (change.select(*member, *counts, *[F.col(c).alias(f"d_{c}") for c in counts])
                   .unionByName(known.select(*member, *counts, *[F.lit(0).alias(f"d_{c}") for c in counts]))
                   .groupBy(*member).agg(*[F.sum(c).alias(c) for c in counts + [f"d_{c}" for c in counts]]).persist())
        try:
            version = F.lit(batch_id).alias("_version")
            empty = (F.col("order_count") == 0).alias("_deleted")
            self.dws_members.write(members.select(*member, *counts, version, empty), batch_id, now)
            is_user = F.col(S.USER_KEY).isNotNull()
            was, stays = F.col("order_count") > F.col("d_order_count"), F.col("order_count") > 0
            groups = members.groupBy(*metrics.DWS_KEYS).agg(
                *[F.sum(f"d_{c}").alias(c) for c in counts],
                (F.count_if(is_user & stays) - F.count_if(is_user & was)).alias("unique_users"))
            counts = [*counts, "unique_users"]
            before = self.dws_totals.rows_for(groups.select(*metrics.DWS_KEYS), before_batch=batch_id)
            totals = groups.unionByName(before).groupBy(*metrics.DWS_KEYS).agg(*[F.sum(c).alias(c) for c in counts])
            self.dws_totals.write(totals.select("*", version, empty), batch_id, now)
        finally:
            members.unpersist()
            change.unpersist()
            if affected is not None:
                old_orders.unpersist()
        stored = self.dws_totals.batch_rows(batch_id)
        fresh = metrics.summary_columns(stored.where(~F.col("_deleted")), now)
        gone = VersionedTable.tombstones(stored.where("_deleted").select(*metrics.DWS_KEYS), batch_id)
        self.dws.write(self._versioned(fresh, batch_id, gone), batch_id, now)
        if "ads" in self.outputs:
            self._metrics(None if affected is None else stored.select("stat_date").distinct(), batch_id, now)

    def _metrics(self, dates: DataFrame | None, batch_id: int, now: str) -> None:
        dws = self.dws.current()
        if dates is None:
            self.ads.write(self._versioned(metrics.ads_business_metrics(dws, now), batch_id, None), batch_id, now)
            return
        dws = dws.join(dates, dws["stat_date"].eqNullSafe(dates["stat_date"]), "left_semi")
        fresh = metrics.ads_business_metrics(dws, now).persist()
        d = dates.withColumnRenamed("stat_date", "metric_date")
        old = self.ads.current(before_batch=batch_id)
        old = old.join(d, old["metric_date"].eqNullSafe(d["metric_date"]), "left_semi")
        gone = old.join(fresh, _null_safe(old, fresh, metrics.ADS_KEYS), "left_anti").select(*metrics.ADS_KEYS)
        self.ads.write(self._versioned(fresh, batch_id, VersionedTable.tombstones(gone, batch_id)), batch_id, now)
        fresh.unpersist()

    def _lake(self, changed_orders, changed_users, cur_orders, prev_orders, cur_users, batch_id, now) -> None:
        if changed_orders is None:
            self.lake_orders.write(self._versioned(layers.unified_orders(cur_orders, now), batch_id, None),
                                   batch_id, now)
            self.lake_users.write(self._versioned(layers.unified_users(cur_users, now, self.today), batch_id, None),
                                  batch_id, now)
            return

        def dates_of(orders: DataFrame) -> DataFrame:
            return (orders.join(changed_orders, S.ORDER_KEY, "left_semi")
                    .select(rules.date_string("order_time").alias("order_date")))

        dates = dates_of(cur_orders).unionByName(dates_of(prev_orders)).distinct().persist()
        try:
            dated = cur_orders.withColumn("order_date", rules.date_string("order_time"))
            day_orders = dated.join(dates, dated["order_date"].eqNullSafe(dates["order_date"]), "left_semi")
            lake = layers.unified_orders(day_orders, now).persist()
            gone = VersionedTable.tombstones(
                changed_orders.join(lake.select(S.ORDER_KEY), S.ORDER_KEY, "left_anti"), batch_id)
            self.lake_orders.write(self._versioned(lake, batch_id, gone), batch_id, now)
            lake.unpersist()
        finally:
            dates.unpersist()
        users = layers.unified_users(cur_users.join(changed_users, S.USER_KEY, "left_semi"), now, self.today)
        gone_users = VersionedTable.tombstones(
            changed_users.join(users.select(S.USER_KEY), S.USER_KEY, "left_anti"), batch_id)
        self.lake_users.write(self._versioned(users, batch_id, gone_users), batch_id, now)


def _as_log_rows(changes: DataFrame) -> DataFrame:
    """Change rows as versioned log rows: version = ``_seq``; deletes are tombstones."""
    return changes.withColumn("_version", F.col("_seq")).withColumn("_deleted", F.col("_op") == "d")


def start(stream: DataFrame, handler, checkpoint: str, trigger: str | None = None,
          query_name: str | None = None):
    """Start a ``foreachBatch`` query.

    ``trigger`` is ``None`` to process what is available and stop, or an
    interval such as ``"30 seconds"`` to run continuously.  Checkpoints are
    never deleted, so a stopped or cancelled query resumes where it left off.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()
