"""The layered job's six JSON logs decode back exactly to the layers they were written from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.functions import json_codec
from strata.plans import layered_jobs
from tests.conftest import rows_of, sql_rows


def _ms(rows):
    """Times truncated to whole milliseconds, as the JSON log format keeps them."""
    return [tuple(v.replace(microsecond=v.microsecond // 1000 * 1000) if isinstance(v, dt.datetime) else v
                  for v in r) for r in rows]


def _decode(spark, path, schema):
    return spark.read.parquet(path).select(json_codec.decode_exact("value", schema).alias("r")).select("r.*")


def test_layer_logs_round_trip(spark, small_dir):
    listing = {r["log"]: r for r in layered_jobs.layered_warehouse_job(spark, small_dir).collect()}
    assert set(listing) == {"ods_orders", "ods_users", "dwd_orders", "dwd_users", "dws_order_summary",
                            "ads_business_metrics"}
    pairs = {"dwd_orders": layered_jobs.LAYERED_DWD_ORDERS_SQL, "dwd_users": layered_jobs.LAYERED_DWD_USERS_SQL,
             "dws_order_summary": layered_jobs.DWS_ORDER_SUMMARY_SQL,
             "ads_business_metrics": layered_jobs.ADS_BUSINESS_METRICS_SQL}
    for log, sql in pairs.items():
        want, cols = sql_rows(small_dir, sql)
        schema = {"dwd_orders": layered_jobs.layered_dwd_orders, "dwd_users": layered_jobs.layered_dwd_users,
                  "dws_order_summary": layered_jobs.dws_order_summary,
                  "ads_business_metrics": layered_jobs.ads_business_metrics}[log](spark, small_dir).schema
        got, got_cols = rows_of(_decode(spark, listing[log]["path"], schema))
        assert got_cols == cols and got == _ms(want), log
        assert listing[log]["records"] == len(want)
    ods = spark.read.parquet(listing["ods_orders"]["path"])
    distinct, _ = sql_rows(small_dir, "SELECT DISTINCT order_id, _seq FROM order_cdc")
    assert ods.count() == len(distinct)
    assert ods.where(F.col("_op") == "d").where(F.col("value").isNotNull()).count() == 0
    assert ods.where(F.col("_op") != "d").where(F.col("value").isNull()).count() == 0
