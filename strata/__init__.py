"""strata: a layered, real-time order warehouse on Spark.

Two change logs (orders and users) captured from a shop database become
current-state tables, a cleaned detail layer, a joined wide order table, a
serving table, daily summaries, business metrics and reports.  Every rule is
a DataFrame -> DataFrame function; batch jobs compose them directly and the
streaming jobs call the same functions inside ``foreachBatch``.

Sub-packages:

* ``strata.functions``  column expressions for the business rules and JSON codec
* ``strata.sources``    table readers, topic decoding, keyed logs, lake tables, JDBC
* ``strata.operators``  changelog, layer, metric, quality and audit operators
* ``strata.plans``      runnable jobs: ``job(spark, tables_dir) -> DataFrame``
* ``strata.streaming``  incremental maintenance of the layers under Structured Streaming
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
