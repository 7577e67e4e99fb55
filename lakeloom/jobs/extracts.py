"""Extract jobs of the ``retail_core`` source: increments, full loads, reingest,
multi-table ingest, backfill and validated landing.

The operational tables in the folder stand in for the database (the same
pipelines take a :class:`lakeloom.sources.readers.JdbcTableReader`), the
folder's ``extract_log`` seeds the run log, and everything the jobs land
goes to a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.stamps import parse_run_time
from lakeloom.jobs import DEFAULT_RUN_TIME, SOURCE_NAME, Tables
from lakeloom.operators.quality import quarantine_rules
from lakeloom.plans.backfill import backfill, chunks_frame
from lakeloom.plans.config import table_specs
from lakeloom.plans.extract import ExtractRun, batch_schema, raw_table_dir
from lakeloom.plans.freshness import freshness
from lakeloom.plans.ingest import ingest_source, outcomes_frame
from lakeloom.plans.runlog import RunLog
from lakeloom.session import new_work_dir, unique_name
from lakeloom.sources.readers import FolderTableReader, ValidatingReader

# Tables of one source ingested concurrently.
PARALLEL_TABLES = 4
# Start mark of the purchases backfill.
BACKFILL_START = "2023-12-31 00:00:00"


def table_spec(spark: SparkSession, tables_dir: str, table_name: str, source_name: str = SOURCE_NAME):
    specs = table_specs(Tables(spark, tables_dir).source_configs, source_name, [table_name])
    if not specs:
        raise KeyError(f"{source_name} has no table {table_name!r}")
    return specs[0]


def new_extract(spark: SparkSession, tables_dir: str, table_name: str, run_time=DEFAULT_RUN_TIME,
                reingest: bool = False, work_dir: str | None = None) -> ExtractRun:
    """An extract run of one configured table with the folder's run log as history."""
    work = work_dir or new_work_dir(spark, "extract")
    spec = table_spec(spark, tables_dir, table_name)
    log = RunLog(spark, f"{work}/run_log", seed=Tables(spark, tables_dir).extract_log)
    return ExtractRun(spark, spec, FolderTableReader(tables_dir), f"{work}/raw", log, run_time,
                      reingest=reingest, log_time=parse_run_time(run_time))


def _run_and_read(run: ExtractRun) -> DataFrame:
    """Run the extract and return its batch as stored in the raw zone.

    Reading the lake back (rather than the source again) costs one Parquet
    scan of the new batch folder, a partition filter away from the rest.
    """
    result = run.run()
    schema = batch_schema(run.reader.read(run.spark, run.spec))
    if result.row_count == 0:
        return run.spark.createDataFrame([], schema)
    return run.stored(schema)


def extract_incremental(spark: SparkSession, tables_dir: str, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    """Incremental purchases extract above the stored sale_id mark; the landed batch."""
    return _run_and_read(new_extract(spark, tables_dir, "public.purchases", run_time))


def extract_incremental_by_time(spark: SparkSession, tables_dir: str, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    """Incremental customers extract above the stored updated_at mark; the landed batch."""
    return _run_and_read(new_extract(spark, tables_dir, "public.customers", run_time))


def extract_full(spark: SparkSession, tables_dir: str, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    """Full employees extract replacing the raw folder; the folder's rows afterwards."""
    return _run_and_read(new_extract(spark, tables_dir, "public.employees", run_time))


def extract_reingest(spark: SparkSession, tables_dir: str, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    """Reingest of accounts ignoring stored marks; the landed batch."""
    return _run_and_read(new_extract(spark, tables_dir, "public.accounts", run_time, reingest=True))


def multi_table_ingest(spark: SparkSession, tables_dir: str, run_time=DEFAULT_RUN_TIME,
                       extract_tables: str = "*", max_parallel_tables: int = PARALLEL_TABLES) -> DataFrame:
    """Extract then transform every table of retail_core; one status row per table."""
    t = Tables(spark, tables_dir)
    work = new_work_dir(spark, "ingest")
    log = RunLog(spark, f"{work}/run_log", seed=t.extract_log)
    outcomes = ingest_source(spark, t.source_configs, SOURCE_NAME, FolderTableReader(tables_dir), work, log,
                             run_time, extract_tables=extract_tables, max_parallel_tables=max_parallel_tables)
    return outcomes_frame(spark, outcomes)


def view_freshness_report(spark: SparkSession, tables_dir: str, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    """Ingest retail_core into a fresh lake, then report how far each view trails its raw zone."""
    t = Tables(spark, tables_dir)
    work = new_work_dir(spark, "freshness")
    log = RunLog(spark, f"{work}/run_log", seed=t.extract_log)
    ingest_source(spark, t.source_configs, SOURCE_NAME, FolderTableReader(tables_dir), work, log, run_time,
                  max_parallel_tables=PARALLEL_TABLES)
    return freshness(spark, work, table_specs(t.source_configs, SOURCE_NAME), log)


def backfill_by_day(spark: SparkSession, tables_dir: str, start_mark: str = BACKFILL_START) -> DataFrame:
    """Purchases history in daily updated_at chunks, each chunk a logged run."""
    work = new_work_dir(spark, "backfill")
    spec = table_spec(spark, tables_dir, "public.purchases")
    log = RunLog(spark, f"{work}/run_log")
    source = Tables(spark, tables_dir).purchases
    chunks = backfill(spark, source, f"{spec.source}#backfill", "updated_at", raw_table_dir(f"{work}/raw", spec),
                      log, start_mark, dt.timedelta(days=1), tuple(spec.extract_s3_partitions))
    return chunks_frame(spark, chunks)


def validate_and_quarantine(spark: SparkSession, tables_dir: str, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    """Validate purchases before landing: clean rows land, the rest go to quarantine.

    Returns one row per (sale_id, reason) of the quarantined rows, read back
    from the quarantine folder.
    """
    work = new_work_dir(spark, "validate")
    spec = replace(table_spec(spark, tables_dir, "public.purchases"), extract_type="FE")
    partition = spec.extract_s3_partitions[0] if spec.extract_s3_partitions else "region"
    rules = quarantine_rules("updated_at", partition, "attributes")
    reader = ValidatingReader(FolderTableReader(tables_dir), rules)
    run = ExtractRun(spark, spec, reader, f"{work}/raw", RunLog(spark, f"{work}/run_log"), run_time,
                     log_time=parse_run_time(run_time))
    plan = run.begin()
    counted = Observation(unique_name("quarantined"))
    quarantine_dir = f"{work}/quarantine/{spec.source}/{run.stamp_column}={plan.stamp}"
    (reader.rejected(spark, spec).observe(counted, F.count(F.lit(1)).alias("n"))
     .write.mode("overwrite").parquet(quarantine_dir))
    run.land()
    run.notes = {"quarantined": counted.get["n"]}
    run.commit()
    return spark.read.parquet(quarantine_dir).select("sale_id", F.explode("reasons").alias("reason"))


# Reference SQL (DuckDB dialect) of the quarantine reasons, used to test them.
QUARANTINE_REASONS_SQL = r"""
SELECT sale_id, 'null_watermark' AS reason FROM purchases WHERE updated_at IS NULL
UNION ALL
SELECT sale_id, 'blank_partition_value' FROM purchases WHERE region IS NULL OR regexp_matches(region, '^\s*$')
UNION ALL
SELECT sale_id, 'bad_json' FROM purchases
WHERE attributes IS NOT NULL
  AND NOT CASE WHEN json_valid(attributes) THEN json_type(attributes) = 'OBJECT' ELSE false END
"""
