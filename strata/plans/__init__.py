"""Runnable warehouse jobs, each ``job(spark, tables_dir) -> DataFrame``.

* ``changelog_jobs``  current state, merges, compaction, retention, time travel
* ``topic_jobs``      raw ODS topics: decoding, quarantine, defaults, checks
* ``layered_jobs``    the layered design: DWD, DWS, ADS and their logs
* ``unified_jobs``    the unified design: lake rows, views and reports
* ``serving_jobs``    wide table, serving merges and serving audits
* ``stream_jobs``     the same layers kept current under Structured Streaming
"""
