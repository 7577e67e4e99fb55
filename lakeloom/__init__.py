"""lakeloom: incremental relational ingestion into a Parquet lake, on Spark.

The library copies tables from JDBC sources (PostgreSQL, MySQL, or any
DataFrame standing in for one) into a raw zone of stamped, hashed batches,
remembers where each table should resume in an append-only run log, and
maintains per-table current and history views that Spark SQL can query.

Layout:

* ``functions`` - column expressions: batch stamps, row hashes, composite
  keys, the source type map, flag and JSON parsing.
* ``operators`` - DataFrame -> DataFrame building blocks: watermark
  filters, precombine and upsert, history and audit derivations, data
  quality checks, partition sizing and approximate statistics.
* ``sources`` - JDBC reads (full, partitioned, pushed down, typed) and lake
  reads (raw zone, declared schema, batch date ranges).
* ``sinks`` - raw batch writes, view snapshots and catalog registration.
* ``plans`` - configuration, the run log, and the extract / transform /
  multi-table pipelines built from the pieces above.
* ``streaming`` - Structured Streaming versions of ingest, current view
  and run monitoring.
* ``jobs`` - ready-made jobs over a folder of tables, one per report or
  pipeline run that a data team schedules.
"""

__version__ = "0.1.0"
