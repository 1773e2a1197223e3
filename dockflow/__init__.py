"""dockflow: bike-share station availability analytics on Apache Spark.

The package turns station documents (as indexed from a GeoJSON station feed),
raw index dumps and landed feed responses into typed per-minute snapshots,
system totals, map frames, replay state and marker tables, in batch and with
Structured Streaming.  Every job is a composition of built-in DataFrame
operations so that Catalyst can prune, push down and plan it.

Layout:

* ``dockflow.functions`` - column expressions (time buckets, percent full,
  classes, labels, map positions).
* ``dockflow.sources`` - readers and writers: tables, dumps, feed files, the
  day-partitioned store and frame exports.
* ``dockflow.operators`` - DataFrame -> DataFrame operators (snapshots,
  summaries, replay, runs and spells, audits, lookups).
* ``dockflow.plans`` - complete jobs of ``(spark, root)`` that read the input
  tables under ``root`` and return a result DataFrame.
* ``dockflow.streaming`` - Structured Streaming jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
