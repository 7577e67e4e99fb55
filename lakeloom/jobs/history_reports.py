"""Reports over the customers raw zone: history, time travel, audits, batch metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.jobs import CUSTOMER_COLUMNS, STAMP, Tables
from lakeloom.operators import audits, history
from lakeloom.operators.approx import distinct_per_group

# Run time the time-travel job reconstructs the view at.
AS_OF = "2024-03-15_23-59-59"
# Run times the snapshot diff compares.
DIFF_T1, DIFF_T2 = "2024-02-29_23-59-59", "2024-05-31_23-59-59"


def scd2_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 history of customers: one row per content version with validity."""
    return history.scd2_history(Tables(spark, tables_dir).customer_batches, "customer_id", STAMP,
                                CUSTOMER_COLUMNS)


def as_of_snapshot(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The customers view as it stood after a given run time."""
    return history.as_of(Tables(spark, tables_dir).customer_batches, "customer_id", STAMP, as_of)


def changed_rows_between_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed customers version classified against the key's previous one."""
    return history.classify_changes(Tables(spark, tables_dir).customer_batches, "customer_id", STAMP,
                                    CUSTOMER_COLUMNS)


def batch_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw customers batch: versions that were inserts, updates or unchanged repeats."""
    return history.change_summary(Tables(spark, tables_dir).customer_batches, "customer_id", STAMP,
                                  CUSTOMER_COLUMNS)


def snapshot_diff(spark: SparkSession, tables_dir: str, t1: str = DIFF_T1, t2: str = DIFF_T2) -> DataFrame:
    """Customers added or changed between the views at two run times."""
    return history.snapshot_diff(Tables(spark, tables_dir).customer_batches, "customer_id", STAMP,
                                 CUSTOMER_COLUMNS, t1, t2)


def deleted_keys_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers the lake holds that the source no longer has."""
    t = Tables(spark, tables_dir)
    return audits.deleted_keys(t.customer_batches, t.customers, "customer_id", STAMP)


def source_lake_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers missing on either side or differing between source and lake view."""
    t = Tables(spark, tables_dir)
    view = audits.current_content(t.customer_batches, "customer_id", STAMP)
    return audits.reconcile(t.customers, view, "customer_id", CUSTOMER_COLUMNS)


def hash_change_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers new, changed or deleted at the source compared with the lake's
    current view, by content hash: changes found without a watermark."""
    t = Tables(spark, tables_dir)
    view = audits.current_content(t.customer_batches, "customer_id", STAMP)
    return audits.hash_changes(t.customers, view, "customer_id", CUSTOMER_COLUMNS)


def late_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer versions that landed after the watermark had passed them."""
    return audits.late_rows(Tables(spark, tables_dir).customer_batches, "customer_id", STAMP, "updated_at")


def duplicate_batch_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw customer rows landed more than once within a batch."""
    return audits.duplicate_rows(Tables(spark, tables_dir).customer_batches, ["customer_id", STAMP])


def replayed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw batches repeating an earlier batch's content under a new run time."""
    return audits.replayed_batches(Tables(spark, tables_dir).customer_batches, STAMP)


def batch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct keys and greatest watermark per raw customers batch."""
    return Tables(spark, tables_dir).customer_batches.groupBy(STAMP).agg(
        F.count(F.lit(1)).alias("row_count"), F.countDistinct("customer_id").alias("key_count"),
        F.max("updated_at").alias("max_updated_at"))


def approx_distinct_keys_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per raw batch (HyperLogLog++)."""
    return distinct_per_group(Tables(spark, tables_dir).customer_batches, STAMP, "customer_id")


# Reference SQL (DuckDB dialect) of the jobs above, used to test them.

_COLS = ", ".join(CUSTOMER_COLUMNS)
_SAME_AS_PREVIOUS = " AND ".join(f"{c} IS NOT DISTINCT FROM p_{c}" for c in CUSTOMER_COLUMNS)
_VERSIONS = f"""versions AS (
  SELECT {_COLS}, jdbc_extract_time,
    {", ".join(f"lag({c}) OVER w AS p_{c}" for c in CUSTOMER_COLUMNS)},
    lag(jdbc_extract_time) OVER w AS p_time
  FROM (SELECT DISTINCT ON (customer_id, jdbc_extract_time) * FROM customer_batches
        WHERE customer_id IS NOT NULL)
  WINDOW w AS (PARTITION BY customer_id ORDER BY jdbc_extract_time))"""


def _as_of(stamp: str) -> str:
    return f"""(SELECT * EXCLUDE (rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY jdbc_extract_time DESC) AS rn
      FROM customer_batches WHERE customer_id IS NOT NULL AND jdbc_extract_time <= '{stamp}') WHERE rn = 1)"""


SCD2_HISTORY_SQL = f"""
WITH {_VERSIONS},
starts AS (SELECT * FROM versions WHERE p_time IS NULL OR NOT ({_SAME_AS_PREVIOUS}))
SELECT {_COLS}, jdbc_extract_time AS valid_from,
  lead(jdbc_extract_time) OVER (PARTITION BY customer_id ORDER BY jdbc_extract_time) AS valid_to,
  lead(jdbc_extract_time) OVER (PARTITION BY customer_id ORDER BY jdbc_extract_time) IS NULL AS is_current
FROM starts
"""

AS_OF_VIEW_SQL = f"SELECT * FROM {_as_of(AS_OF)}"

VERSION_CHANGES_SQL = f"""
WITH {_VERSIONS}
SELECT customer_id, jdbc_extract_time,
  CASE WHEN p_time IS NULL THEN 'insert' WHEN {_SAME_AS_PREVIOUS} THEN 'unchanged' ELSE 'update' END
    AS change_type,
  CASE WHEN p_time IS NULL THEN []::VARCHAR[] ELSE list_filter([
    {", ".join(f"CASE WHEN {c} IS DISTINCT FROM p_{c} THEN '{c}' END" for c in CUSTOMER_COLUMNS)}
  ], lambda x: x IS NOT NULL) END AS changed_columns
FROM versions
"""

BATCH_CHANGE_SUMMARY_SQL = f"""
WITH {_VERSIONS},
kinds AS (
  SELECT jdbc_extract_time,
    CASE WHEN p_time IS NULL THEN 'insert' WHEN {_SAME_AS_PREVIOUS} THEN 'unchanged' ELSE 'update' END AS k
  FROM versions)
SELECT jdbc_extract_time, count(*) AS versions, count(*) FILTER (WHERE k = 'insert') AS inserts,
  count(*) FILTER (WHERE k = 'update') AS updates, count(*) FILTER (WHERE k = 'unchanged') AS unchanged
FROM kinds GROUP BY jdbc_extract_time
"""

VIEW_DIFF_SQL = f"""
WITH o AS {_as_of(DIFF_T1)}, n AS {_as_of(DIFF_T2)}
SELECT n.customer_id,
  CASE WHEN o.customer_id IS NULL THEN 'added' ELSE 'changed' END AS status,
  o.updated_at AS old_updated_at, n.updated_at AS new_updated_at
FROM n LEFT JOIN o ON n.customer_id = o.customer_id
WHERE o.customer_id IS NULL OR NOT ({" AND ".join(f"n.{c} IS NOT DISTINCT FROM o.{c}" for c in CUSTOMER_COLUMNS)})
"""

DELETED_KEYS_SQL = """
SELECT customer_id, max(jdbc_extract_time) AS last_extract_time FROM customer_batches
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
"""

RECONCILIATION_SQL = f"""
WITH v AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY jdbc_extract_time DESC) AS rn
  FROM customer_batches WHERE customer_id IS NOT NULL) WHERE rn = 1)
SELECT coalesce(s.customer_id, v.customer_id) AS customer_id,
  CASE WHEN v.customer_id IS NULL THEN 'missing_in_lake' WHEN s.customer_id IS NULL THEN 'missing_in_source'
       ELSE 'differs' END AS status
FROM customers s FULL OUTER JOIN v ON s.customer_id = v.customer_id
WHERE s.customer_id IS NULL OR v.customer_id IS NULL
   OR NOT ({" AND ".join(f"s.{c} IS NOT DISTINCT FROM v.{c}" for c in CUSTOMER_COLUMNS)})
"""

LATE_VERSIONS_SQL = """
WITH v AS (SELECT DISTINCT ON (customer_id, jdbc_extract_time) customer_id, jdbc_extract_time, updated_at
           FROM customer_batches WHERE customer_id IS NOT NULL),
b AS (SELECT jdbc_extract_time, max(updated_at) AS m FROM customer_batches GROUP BY jdbc_extract_time),
pr AS (SELECT jdbc_extract_time, max(m) OVER (ORDER BY jdbc_extract_time
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_mark FROM b)
SELECT v.customer_id, v.jdbc_extract_time, v.updated_at, pr.prior_mark
FROM v JOIN pr ON v.jdbc_extract_time = pr.jdbc_extract_time
WHERE v.updated_at <= pr.prior_mark
"""

DUPLICATE_ROWS_SQL = f"""
SELECT customer_id, jdbc_extract_time, count(*) AS copies FROM customer_batches
GROUP BY {_COLS}, jdbc_extract_time HAVING count(*) > 1
"""

REPLAYED_BATCHES_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM customer_batches),
sets AS (SELECT jdbc_extract_time AS t, count(*) AS n FROM r GROUP BY jdbc_extract_time),
pairs AS (SELECT a.t AS a, b.t AS b, a.n FROM sets a JOIN sets b ON a.n = b.n AND b.t < a.t),
matched AS (
  SELECT p.a, p.b, count(*) AS m FROM pairs p
  JOIN r ra ON ra.jdbc_extract_time = p.a
  JOIN r rb ON rb.jdbc_extract_time = p.b AND {" AND ".join(f"ra.{c} IS NOT DISTINCT FROM rb.{c}" for c in CUSTOMER_COLUMNS)}
  GROUP BY p.a, p.b)
SELECT pairs.a AS jdbc_extract_time, pairs.b AS replay_of, pairs.n AS row_count
FROM pairs JOIN matched ON pairs.a = matched.a AND pairs.b = matched.b
WHERE matched.m = pairs.n
"""

BATCH_METRICS_SQL = """
SELECT jdbc_extract_time, count(*) AS row_count, count(DISTINCT customer_id) AS key_count,
       max(updated_at) AS max_updated_at
FROM customer_batches GROUP BY jdbc_extract_time
"""
