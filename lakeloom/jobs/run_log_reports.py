"""Jobs over the extract run log: state, stuck runs, history, volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloom.jobs import Tables
from lakeloom.plans import runlog

# Reference time of the stuck-runs report.
STUCK_AS_OF = "2024-07-01 00:00:00"


def run_log_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's latest run-log row, typed."""
    return runlog.latest_state(Tables(spark, tables_dir).extract_log)


def stuck_runs_report(spark: SparkSession, tables_dir: str, as_of: str = STUCK_AS_OF) -> DataFrame:
    """Sources whose last run never logged success, and for how long."""
    return runlog.stuck_runs(Tables(spark, tables_dir).extract_log, as_of)


def run_history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-source attempts, successes, failures, rows landed and run span."""
    return runlog.run_history(Tables(spark, tables_dir).extract_log)


def watermark_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful increments whose low mark moved backwards."""
    return runlog.watermark_regressions(Tables(spark, tables_dir).extract_log)


def extract_volume_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily landed rows and successful runs per source."""
    return runlog.volume_by_day(Tables(spark, tables_dir).extract_log)


def extract_volume_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose landed counts depart from the source's learned normal."""
    return runlog.volume_anomalies(Tables(spark, tables_dir).extract_log)


# Reference SQL (DuckDB dialect) of the jobs above, used to test them.

_ROW_COUNT = ("CASE WHEN regexp_full_match(json_extract_string(extract_metadata, '$.row_count'), '-?[0-9]+') "
              "THEN CAST(json_extract_string(extract_metadata, '$.row_count') AS BIGINT) END")
_LOG_TIME = "TRY_STRPTIME(updated_at, '%Y-%m-%d %H:%M:%S')"

LATEST_STATE_SQL = f"""
SELECT source, seq, lwm_value, CASE WHEN hwm_value = '-1' THEN NULL ELSE hwm_value END AS hwm_value,
  hwm_col_name, hwm_column_type, extract_type, {_LOG_TIME} AS updated_at,
  extract_successful = 'Y' AS successful, {_ROW_COUNT} AS row_count
FROM (SELECT *, row_number() OVER (PARTITION BY source ORDER BY seq DESC) AS rn FROM extract_log)
WHERE rn = 1
"""

STUCK_RUNS_SQL = f"""
WITH last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source ORDER BY seq DESC) AS rn FROM extract_log)
  WHERE rn = 1 AND extract_successful = 'N'),
ok AS (
  SELECT source, max({_LOG_TIME}) AS last_success FROM extract_log WHERE extract_successful = 'Y'
  GROUP BY source)
SELECT l.source, l.seq, l.lwm_value, l.hwm_value, {_LOG_TIME.replace('updated_at', 'l.updated_at')} AS stuck_since,
  ok.last_success,
  (epoch_us(TIMESTAMP '2024-07-01 00:00:00') - epoch_us({_LOG_TIME.replace('updated_at', 'l.updated_at')}))
    / 3600000000.0 AS hours_stuck
FROM last l LEFT JOIN ok ON l.source = ok.source
"""

RUN_HISTORY_SQL = f"""
WITH runs AS (SELECT DISTINCT ON (source, seq) * FROM extract_log)
SELECT source,
  count(*) FILTER (WHERE extract_successful = 'N') AS attempts,
  count(*) FILTER (WHERE extract_successful = 'Y') AS successes,
  count(*) FILTER (WHERE extract_successful = 'N') - count(*) FILTER (WHERE extract_successful = 'Y') AS failures,
  CAST(sum({_ROW_COUNT}) FILTER (WHERE extract_successful = 'Y') AS BIGINT) AS rows_landed,
  count(*) FILTER (WHERE extract_successful = 'Y' AND {_ROW_COUNT} = 0) AS empty_runs,
  min({_LOG_TIME}) AS first_run, max({_LOG_TIME}) AS last_run
FROM runs GROUP BY source
"""

LOW_MARK_REGRESSIONS_SQL = """
WITH runs AS (
  SELECT DISTINCT ON (source, seq) * FROM extract_log
  WHERE extract_type = 'PE' AND extract_successful = 'Y'),
p AS (
  SELECT source, seq, hwm_column_type, lwm_value,
    lag(lwm_value) OVER (PARTITION BY source ORDER BY seq) AS previous_lwm FROM runs)
SELECT source, seq, hwm_column_type, previous_lwm, lwm_value FROM p
WHERE previous_lwm IS NOT NULL AND CASE
  WHEN hwm_column_type IN ('IntegerType', 'LongType')
    THEN TRY_CAST(trim(lwm_value) AS DECIMAL(38,0)) < TRY_CAST(trim(previous_lwm) AS DECIMAL(38,0))
  WHEN hwm_column_type IN ('FloatType', 'DoubleType')
    THEN TRY_CAST(trim(lwm_value) AS DOUBLE) < TRY_CAST(trim(previous_lwm) AS DOUBLE)
  WHEN hwm_column_type = 'DecimalType'
    THEN TRY_CAST(trim(lwm_value) AS DECIMAL(38,10)) < TRY_CAST(trim(previous_lwm) AS DECIMAL(38,10))
  WHEN hwm_column_type = 'DateType'
    THEN TRY_CAST(trim(lwm_value) AS DATE) < TRY_CAST(trim(previous_lwm) AS DATE)
  WHEN hwm_column_type = 'TimestampType'
    THEN TRY_CAST(trim(lwm_value) AS TIMESTAMP) < TRY_CAST(trim(previous_lwm) AS TIMESTAMP)
  END
"""

DAILY_VOLUME_SQL = f"""
WITH runs AS (SELECT DISTINCT ON (source, seq) * FROM extract_log WHERE extract_successful = 'Y')
SELECT source, CAST({_LOG_TIME} AS DATE) AS day, count(*) AS runs, CAST(sum({_ROW_COUNT}) AS BIGINT) AS rows_landed
FROM runs GROUP BY source, CAST({_LOG_TIME} AS DATE)
"""
