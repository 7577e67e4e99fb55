"""View jobs over the customers raw zone and the purchases table: current and
history views, precombine, upsert, rebuild, registration, scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.stamps import stamp_column_name
from lakeloom.jobs import DEFAULT_RUN_TIME, STAMP, Tables
from lakeloom.jobs.extracts import new_extract
from lakeloom.operators.merge import latest_per_key, precombine as precombine_rows, upsert as upsert_rows
from lakeloom.operators.watermarks import watermark_bounded, watermark_open
from lakeloom.plans.extract import batch_schema
from lakeloom.plans.transform import run_transform, transform_frame
from lakeloom.session import new_work_dir, unique_name
from lakeloom.sinks.catalog import sql_table_name
from lakeloom.sinks.raw import compact_raw
from lakeloom.sinks.views import ViewStore, write_history
from lakeloom.sources.lake import apply_declared_schema, batch_date_range as date_range_filter, read_raw

DB_NAME = "retail_core"
CUSTOMERS = "public.customers"
# Batches at or after this stamp form the change set of the upsert job.
UPSERT_SPLIT = "2024-04-01"
# Extract dates of the batch date range job.
DATE_RANGE = "2024-03-01,2024-03-31"
# Declared schema of the declared-scan job, in postgres type names.
DECLARED_CUSTOMERS = {"customer_id": "bigint", "credit_limit": "double precision", "is_active": "varchar",
                      "loyalty_tier": "varchar"}
# Increments of the latest-purchase job.
FIRST_LWM, FIRST_HWM = "2023-12-31 00:00:00", "2024-04-01 00:00:00"


def transform_current_view(spark: SparkSession, tables_dir: str, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    """Current view of customers from every raw batch, registered in SQL."""
    work = new_work_dir(spark, "views")
    name = sql_table_name(DB_NAME, CUSTOMERS)
    result = run_transform(spark, Tables(spark, tables_dir).customer_batches, f"{work}/current",
                           ["customer_id"], run_time, partition_key=["customer_id"], table_name=name,
                           rebuild=True)
    return ViewStore(spark, f"{work}/current").read()


def transform_history_view(spark: SparkSession, tables_dir: str, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    """Every raw customers row with key and transform stamp, as the history view."""
    work = new_work_dir(spark, "views")
    frame = transform_frame(Tables(spark, tables_dir).customer_batches, ["customer_id"], ["customer_id"],
                            run_time)
    write_history(frame, f"{work}/history", [stamp_column_name("jdbc", "transform")])
    return spark.read.parquet(f"{work}/history")


def precombine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw customers row per key: greatest updated_at, then newest batch."""
    return precombine_rows(Tables(spark, tables_dir).customer_batches, ["customer_id"], ["updated_at", STAMP])


def upsert(spark: SparkSession, tables_dir: str, split: str = UPSERT_SPLIT) -> DataFrame:
    """Merge the newer batches' changes into the older batches' current view."""
    batches = Tables(spark, tables_dir).customer_batches
    target = latest_per_key(batches.where(F.col(STAMP) < F.lit(split)), ["customer_id"], [STAMP])
    changes = latest_per_key(batches.where(F.col(STAMP) >= F.lit(split)), ["customer_id"], [STAMP])
    return upsert_rows(target, changes, ["customer_id"], with_action=True)


def latest_purchase_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's newest purchase, loaded in two increments by updated_at."""
    work = new_work_dir(spark, "latest-purchase")
    store = ViewStore(spark, f"{work}/view")
    cols = ["customer_id", "sale_id", "region", "amount", "sold_at", "updated_at"]
    purchases = Tables(spark, tables_dir).purchases.where(F.col("customer_id").isNotNull()).select(*cols)

    first = watermark_bounded(purchases, "updated_at", "TimestampType", FIRST_LWM, FIRST_HWM)
    seen = Observation(unique_name("first_increment"))
    first = first.observe(seen, F.max("updated_at").cast("string").alias("mark"))
    store.write(precombine_rows(first, ["customer_id"], ["sold_at", "sale_id"]), "increment-1")
    mark = seen.get.get("mark") or FIRST_LWM

    second = watermark_open(purchases, "updated_at", "TimestampType", mark)
    changes = precombine_rows(second, ["customer_id"], ["sold_at", "sale_id"])
    store.write(upsert_rows(store.read().select(*cols), changes, ["customer_id"]), "increment-2")
    return store.read().select(*cols)


def reingest_and_rebuild(spark: SparkSession, tables_dir: str, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    """Reingest customers, replace the raw folder, rebuild the view from it alone."""
    work = new_work_dir(spark, "rebuild")
    run = new_extract(spark, tables_dir, CUSTOMERS, run_time, reingest=True, work_dir=work)
    run.run()
    raw = read_raw(spark, run.table_dir, batch_schema(run.reader.read(spark, run.spec)))
    result = run_transform(spark, raw.drop("hash"), f"{work}/current", ["customer_id"], run_time,
                           partition_key=["customer_id"], table_name=sql_table_name(DB_NAME, CUSTOMERS),
                           rebuild=True)
    return ViewStore(spark, f"{work}/current").read()


def raw_zone_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customers raw zone rewritten with few files per batch folder; its rows read back."""
    out = f"{new_work_dir(spark, 'compact')}/raw/{DB_NAME}/{CUSTOMERS.replace('.', '/')}"
    compact_raw(Tables(spark, tables_dir).customer_batches, out, STAMP)
    return read_raw(spark, out)


def batch_date_range(spark: SparkSession, tables_dir: str, date_range: str = DATE_RANGE) -> DataFrame:
    """Raw customers rows of the batches extracted within a date range."""
    return date_range_filter(Tables(spark, tables_dir).customer_batches, date_range, STAMP)


def parquet_declared_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customers raw zone read with a declared schema, batch column kept."""
    return apply_declared_schema(Tables(spark, tables_dir).customer_batches, DECLARED_CUSTOMERS, "postgres",
                                 keep=(STAMP,))


# Reference SQL (DuckDB dialect) of the jobs above, used to test them.

_NEWEST_BATCH = """(SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY jdbc_extract_time DESC) AS rn
    FROM customer_batches WHERE customer_id IS NOT NULL AND {cond}) WHERE rn = 1)"""

PRECOMBINED_CUSTOMERS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id
                               ORDER BY updated_at DESC NULLS LAST, jdbc_extract_time DESC NULLS LAST) AS rn
  FROM customer_batches WHERE customer_id IS NOT NULL)
WHERE rn = 1
"""

CURRENT_CUSTOMERS_VIEW_SQL = f"""
SELECT *, CAST(customer_id AS VARCHAR) AS partition_key, '2024-07-01_13-05-09' AS jdbc_transform_time
FROM {_NEWEST_BATCH.format(cond="TRUE")}
"""

CUSTOMERS_HISTORY_VIEW_SQL = """
SELECT *, CAST(customer_id AS VARCHAR) AS partition_key, '2024-07-01_13-05-09' AS jdbc_transform_time
FROM customer_batches
"""

UPSERTED_CUSTOMERS_SQL = f"""
WITH t AS {_NEWEST_BATCH.format(cond="jdbc_extract_time < '2024-04-01'")},
     c AS {_NEWEST_BATCH.format(cond="jdbc_extract_time >= '2024-04-01'")}
SELECT c.*, CASE WHEN c.customer_id IN (SELECT customer_id FROM t) THEN 'updated' ELSE 'inserted' END AS action
FROM c
UNION ALL
SELECT t.*, 'kept' FROM t WHERE t.customer_id NOT IN (SELECT customer_id FROM c)
"""

LATEST_PURCHASE_SQL = """
WITH p AS (
  SELECT customer_id, sale_id, region, amount, sold_at, updated_at FROM purchases
  WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL),
i1 AS (SELECT * FROM p WHERE updated_at > TIMESTAMP '2023-12-31 00:00:00'
                         AND updated_at <= TIMESTAMP '2024-04-01 00:00:00'),
i2 AS (SELECT * FROM p WHERE updated_at > (SELECT max(updated_at) FROM i1)),
r1 AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
        ORDER BY sold_at DESC, sale_id DESC) AS rn FROM i1) WHERE rn = 1),
r2 AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
        ORDER BY sold_at DESC, sale_id DESC) AS rn FROM i2) WHERE rn = 1)
SELECT * FROM r2
UNION ALL
SELECT * FROM r1 WHERE customer_id NOT IN (SELECT customer_id FROM r2)
"""

REBUILT_CUSTOMERS_VIEW_SQL = """
SELECT *, '2024-07-01_13-05-09' AS jdbc_extract_time, CAST(customer_id AS VARCHAR) AS partition_key,
       '2024-07-01_13-05-09' AS jdbc_transform_time
FROM customers WHERE updated_at IS NOT NULL
"""

COMPACTED_RAW_ZONE_SQL = "SELECT * FROM customer_batches"

BATCHES_IN_DATE_RANGE_SQL = """
SELECT * FROM customer_batches
WHERE substr(jdbc_extract_time, 1, 10) BETWEEN '2024-03-01' AND '2024-03-31'
"""

DECLARED_CUSTOMERS_SCAN_SQL = """
SELECT CAST(customer_id AS BIGINT) AS customer_id, CAST(credit_limit AS DOUBLE) AS credit_limit,
       CAST(is_active AS VARCHAR) AS is_active, NULL::VARCHAR AS loyalty_tier, jdbc_extract_time
FROM customer_batches
"""
