"""Jobs over the operational tables and the source catalog: watermark
selections, stamps and hashes, keys and names, types, partition layout,
read planning and reference checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.hashing import row_hash_expr
from lakeloom.functions.keys import composite_key_expr
from lakeloom.functions.stamps import format_stamp
from lakeloom.functions.typemap import spark_type_name
from lakeloom.jobs import SOURCE_NAME, Tables
from lakeloom.operators import audits, layout, quality, watermarks
from lakeloom.operators.approx import hot_keys
from lakeloom.operators.columns import lowercase_columns as lowercase
from lakeloom.plans.config import table_specs
from lakeloom.plans.runlog import latest_entry
from lakeloom.sources.catalog import table_types, type_mapping as catalog_type_mapping, typed_scan

# Interval of the bounded watermark job, on sale_id.
BOUNDED_LWM, BOUNDED_HWM = "100000", "400000"
# Low mark of the open watermark job, on updated_at.
OPEN_LWM = "2024-05-01 00:00:00"
# Run time of the batch stamp job.
STAMP_RUN_TIME = "2024-07-01 13:05:09"
# Declared schema of the cast-failure report on accounts, in postgres type names.
DECLARED_ACCOUNTS = {"BranchCode": "integer", "Balance": "numeric(12,2)", "OpenedOn": "date"}
SPLIT_RANGES = 16
HOT_KEY_SHARE = 0.05
READ_PARTITIONS = 4


def watermark_bounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases with 100000 < sale_id <= 400000."""
    return watermarks.watermark_bounded(Tables(spark, tables_dir).purchases, "sale_id", "LongType",
                                        BOUNDED_LWM, BOUNDED_HWM)


def watermark_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers changed after the low mark, no upper end."""
    return watermarks.watermark_open(Tables(spark, tables_dir).customers, "updated_at", "TimestampType", OPEN_LWM)


def watermark_reingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchases row a reingest on updated_at takes."""
    return watermarks.watermark_reingest(Tables(spark, tables_dir).purchases, "updated_at", "TimestampType")


def batch_stamp(spark: SparkSession, tables_dir: str, run_time: str = STAMP_RUN_TIME) -> DataFrame:
    """Purchases with the batch stamp of one run time."""
    return Tables(spark, tables_dir).purchases.withColumn("jdbc_extract_time", F.lit(format_stamp(run_time)))


def row_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unambiguous, NULL-safe content hash per customers row."""
    df = Tables(spark, tables_dir).customers
    return df.select("customer_id", row_hash_expr(df, mode="safe").alias("hash"))


def row_hash_concat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plain-concatenation hash per customers row, kept for older batches."""
    df = Tables(spark, tables_dir).customers
    return df.select("customer_id", row_hash_expr(df, mode="concat").alias("hash"))


def composite_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AccountType, Status and Currency joined with '_', NULLs skipped."""
    return Tables(spark, tables_dir).accounts.select(
        "AccountID", composite_key_expr(["AccountType", "Status", "Currency"]).alias("partition_key"))


def lowercase_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts with every column name lower-cased."""
    return lowercase(Tables(spark, tables_dir).accounts)


def repartition_by_rows(spark: SparkSession, tables_dir: str, rows_per_partition: int = 1000) -> DataFrame:
    """Purchases spread over max(1, n // 1000) partitions."""
    return layout.repartition_by_rows(Tables(spark, tables_dir).purchases, rows_per_partition)


def type_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spark type of every source catalog column."""
    return catalog_type_mapping(Tables(spark, tables_dir).source_catalog)


def jdbc_typed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees with column types taken from the source catalog."""
    t = Tables(spark, tables_dir)
    types = table_types(t.source_catalog, SOURCE_NAME, "public", "employees")
    return typed_scan(t.employees, types)


def declared_cast_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts values that a declared cast would fail on."""
    declared = {c: spark_type_name("postgres", t) for c, t in DECLARED_ACCOUNTS.items()}
    return quality.cast_failures(Tables(spark, tables_dir).accounts, "AccountID", declared)


def jdbc_bounds_from_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced read ranges for the next purchases increment, from its own data."""
    t = Tables(spark, tables_dir)
    spec = table_specs(t.source_configs, SOURCE_NAME, ["public.purchases"])[0]
    state = latest_entry(t.extract_log, spec.source)
    lwm = state.lwm_value if state is not None else spec.lwm_value
    rows = watermarks.watermark_open(t.purchases, "sale_id", "LongType", lwm)
    return layout.bounds_from_data(rows, "sale_id", spec.num_partitions or READ_PARTITIONS)


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns added, removed or retyped between the archive and public purchases."""
    cat = Tables(spark, tables_dir).source_catalog.where(
        (F.col("table_catalog") == SOURCE_NAME) & (F.col("table_name") == "purchases"))
    return quality.schema_drift(cat.where(F.col("table_schema") == "archive"),
                                cat.where(F.col("table_schema") == "public"))


def partition_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How purchases would spread over region partition folders."""
    return layout.partition_skew(Tables(spark, tables_dir).purchases, "region")


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id columns pointing to no existing row across the source tables."""
    t = Tables(spark, tables_dir)
    customers, employees = t.customers, t.employees
    return (audits.orphans(t.purchases, "sale_id", "customer_id", customers, "customer_id", "purchases")
            .unionByName(audits.orphans(t.purchases, "sale_id", "employee_id", employees, "employee_id",
                                        "purchases"))
            .unionByName(audits.orphans(t.accounts, "AccountID", "CustomerID", customers, "customer_id",
                                        "accounts"))
            .unionByName(audits.orphans(employees, "employee_id", "manager_id", employees, "employee_id",
                                        "employees")))


def approx_split_points(spark: SparkSession, tables_dir: str, ranges: int = SPLIT_RANGES) -> DataFrame:
    """sale_id split points for equally sized parallel read ranges."""
    return layout.split_points(Tables(spark, tables_dir).purchases, "sale_id", ranges)


def approx_skewed_keys(spark: SparkSession, tables_dir: str, threshold: float = HOT_KEY_SHARE) -> DataFrame:
    """customer_id values holding at least 5% of purchases."""
    return hot_keys(Tables(spark, tables_dir).purchases, "customer_id", threshold)



# Reference SQL (DuckDB dialect) of the jobs above, used to test them.

BOUNDED_INTERVAL_SQL = "SELECT * FROM purchases WHERE sale_id > 100000 AND sale_id <= 400000"

OPEN_INTERVAL_SQL = "SELECT * FROM customers WHERE updated_at > TIMESTAMP '2024-05-01 00:00:00'"

REINGEST_ROWS_SQL = "SELECT * FROM purchases WHERE updated_at IS NOT NULL"

STAMPED_BATCH_SQL = "SELECT *, '2024-07-01_13-05-09' AS jdbc_extract_time FROM purchases"

ACCOUNT_KEY_SQL = "SELECT AccountID, concat_ws('_', AccountType, Status, Currency) AS partition_key FROM accounts"

LOWERCASED_ACCOUNTS_SQL = """
SELECT AccountID AS accountid, CustomerID AS customerid, AccountType AS accounttype, Currency AS currency,
       Balance AS balance, OpenedOn AS openedon, LastActivity AS lastactivity, Status AS status,
       BranchCode AS branchcode
FROM accounts
"""

TYPED_EMPLOYEES_SQL = """
SELECT employee_id, first_name, last_name, email, department, manager_id, hired_on,
       CAST(salary AS VARCHAR) AS salary, updated_at, terminated_on
FROM employees
"""

CAST_FAILURES_SQL = r"""
SELECT AccountID, 'BranchCode' AS column_name, BranchCode AS value FROM accounts
WHERE BranchCode IS NOT NULL
  AND (NOT regexp_full_match(BranchCode, '\s*[+-]?[0-9]+\s*') OR TRY_CAST(trim(BranchCode) AS INTEGER) IS NULL)
UNION ALL
SELECT AccountID, 'Balance', CAST(Balance AS VARCHAR) FROM accounts
WHERE Balance IS NOT NULL AND TRY_CAST(Balance AS DECIMAL(12,2)) IS NULL
"""

READ_RANGES_SQL = """
WITH st AS (
  SELECT lwm_value FROM extract_log WHERE source = 'retail_core.public.purchases'
  ORDER BY seq DESC LIMIT 1),
r AS (SELECT sale_id FROM purchases
      WHERE sale_id > (SELECT CAST(lwm_value AS BIGINT) FROM st)),
b AS (SELECT min(sale_id) AS lo, max(sale_id) AS hi FROM r),
n AS (SELECT lo, hi, CASE WHEN hi = lo THEN 1 WHEN hi - lo < 4 THEN hi - lo ELSE 4 END AS n FROM b
      WHERE lo IS NOT NULL),
s AS (SELECT lo, hi, n, CAST(trunc(hi / n) AS BIGINT) - CAST(trunc(lo / n) AS BIGINT) AS stride FROM n),
idx AS (SELECT CASE WHEN s.n = 1 OR r.sale_id < s.lo + s.stride THEN 0
                    WHEN r.sale_id >= s.lo + (s.n - 1) * s.stride THEN s.n - 1
                    ELSE (r.sale_id - s.lo) // s.stride END AS partition_index
        FROM r, s),
c AS (SELECT partition_index, count(*) AS row_count FROM idx GROUP BY partition_index)
SELECT CAST(g.i AS INTEGER) AS partition_index, s.lo AS lower_bound, s.hi AS upper_bound,
       coalesce(c.row_count, 0) AS row_count
FROM s, range(s.n) g(i) LEFT JOIN c ON c.partition_index = g.i
"""

PURCHASES_SCHEMA_DRIFT_SQL = """
WITH o AS (SELECT * FROM source_catalog WHERE table_catalog = 'retail_core' AND table_schema = 'archive'
           AND table_name = 'purchases'),
n AS (SELECT * FROM source_catalog WHERE table_catalog = 'retail_core' AND table_schema = 'public'
      AND table_name = 'purchases')
SELECT coalesce(o.column_name, n.column_name) AS column_name,
  CASE WHEN o.column_name IS NULL THEN 'added' WHEN n.column_name IS NULL THEN 'removed'
       ELSE 'type_changed' END AS change,
  o.data_type AS old_type, n.data_type AS new_type
FROM o FULL OUTER JOIN n ON o.column_name = n.column_name
WHERE o.column_name IS NULL OR n.column_name IS NULL
   OR o.data_type IS DISTINCT FROM n.data_type OR o.numeric_precision IS DISTINCT FROM n.numeric_precision
   OR o.numeric_scale IS DISTINCT FROM n.numeric_scale
   OR o.character_maximum_length IS DISTINCT FROM n.character_maximum_length
"""

REGION_FOLDER_SPREAD_SQL = """
SELECT CASE WHEN region = '' THEN NULL ELSE region END AS region, count(*) AS row_count,
       count(*) / (SELECT count(*) FROM purchases)::DOUBLE AS share
FROM purchases GROUP BY CASE WHEN region = '' THEN NULL ELSE region END
"""

ORPHAN_REFERENCES_SQL = """
SELECT 'purchases' AS table_name, sale_id AS row_id, 'customer_id' AS column_name, customer_id AS missing_id
FROM purchases WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
UNION ALL
SELECT 'purchases', sale_id, 'employee_id', employee_id FROM purchases
WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees)
UNION ALL
SELECT 'accounts', AccountID, 'CustomerID', CustomerID FROM accounts
WHERE CustomerID IS NOT NULL AND CustomerID NOT IN (SELECT customer_id FROM customers)
UNION ALL
SELECT 'employees', employee_id, 'manager_id', manager_id FROM employees
WHERE manager_id IS NOT NULL AND manager_id NOT IN (SELECT employee_id FROM employees)
"""
