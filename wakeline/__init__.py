"""wakeline: vessel position-report analytics on Apache Spark.

The library turns AIS position reports into analysis-ready tables:

* ``sources``   -- readers and writers: captured feed envelopes, topic records,
  the monthly raw table and the derived tables.
* ``functions`` -- column expressions: sentinel handling, lag, time keys,
  status labels, bounding boxes, strict JSON field typing.
* ``operators`` -- reusable table operators: top-one-per-key, keyed upsert,
  latest-non-null aggregation, data-quality checks.
* ``plans``     -- the batch jobs: staging, hourly activity, last position,
  dashboards, table maintenance, scheduled refreshes and analytics.
* ``streaming`` -- Structured Streaming forms of ingest and the summaries.

Every job is a DataFrame plan; Catalyst and AQE choose the physical strategy.
"""

__all__ = ["functions", "operators", "plans", "schemas", "session", "sources", "streaming"]
