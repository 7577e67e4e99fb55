"""Multi-table ingest: extract then transform every selected table of a source.

Tables run one after another in one Spark application, each a resumable
extract (:mod:`lakeloom.plans.extract`) followed, when the source
configuration has a transform entry for it, by a current-view refresh
(:mod:`lakeloom.plans.transform`).  A failing table is reported with status
``N`` and the run moves on; its ``N`` log row makes the next run retry it.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakeloom.functions.parsing import TRUE_FLAGS
from lakeloom.functions.stamps import parse_run_time
from lakeloom.plans.config import TableSpec, table_specs, transform_entries
from lakeloom.plans.extract import ExtractRun
from lakeloom.plans.runlog import RunLog
from lakeloom.plans.transform import parse_schema_json, run_transform
from lakeloom.sinks import fs
from lakeloom.sinks.catalog import sql_table_name
from lakeloom.sources.lake import read_raw

LOG = logging.getLogger(__name__)

STATUS_SCHEMA = "table_name string, status string, row_count bigint, lwm_value string, hwm_value string"


@dataclass(frozen=True)
class TableOutcome:
    table_name: str
    status: str
    row_count: int
    lwm_value: str | None
    hwm_value: str | None
    error: str | None = None
    view_table: str | None = None


def _flag(text: str | None) -> bool:
    return text is not None and text.strip().lower() in TRUE_FLAGS


def ingest_source(spark: SparkSession, configs: DataFrame, source_name: str, reader, lake_root: str,
                  run_log: RunLog, run_time: str | dt.datetime, extract_tables="*",
                  reingest: bool = False, max_parallel_tables: int = 1) -> list[TableOutcome]:
    """Ingest the requested tables of ``source_name``; one outcome per table.

    With ``max_parallel_tables`` above 1, tables run as concurrent Spark jobs
    from a thread pool (one application, the scheduler shares the executors),
    which keeps a large cluster busy when a source has many small tables.
    Outcomes keep the configuration's table order.
    """
    lake_root = lake_root.rstrip("/")
    specs = table_specs(configs, source_name, extract_tables)
    transforms = transform_entries(configs, source_name)

    def one(spec: TableSpec) -> TableOutcome:
        return _ingest_table(spark, spec, transforms.get(spec.table_name), reader, lake_root, run_log, run_time,
                             reingest)

    if max_parallel_tables <= 1 or len(specs) <= 1:
        return [one(spec) for spec in specs]
    with ThreadPoolExecutor(max_workers=max_parallel_tables) as pool:
        return list(pool.map(one, specs))


def _ingest_table(spark: SparkSession, spec: TableSpec, entry: dict | None, reader, lake_root: str,
                  run_log: RunLog, run_time: str | dt.datetime, reingest: bool) -> TableOutcome:
    run = ExtractRun(spark, spec, reader, f"{lake_root}/raw", run_log, run_time, reingest=reingest,
                     log_time=parse_run_time(run_time))
    try:
        result = run.run()
    except Exception as exc:  # one table's failure never stops the others
        LOG.warning("extract of %s failed: %s", spec.table_name, exc)
        plan = run.plan
        lwm = plan.lwm if plan else spec.lwm_value
        hwm = (plan.hwm if plan else spec.hwm_value) or "-1"
        return TableOutcome(spec.table_name, "N", -1, lwm, hwm, error=str(exc))
    view_table = None
    if entry and entry.get("record_key") and fs.has_data_files(spark, run.table_dir):
        try:
            raw = read_raw(spark, run.table_dir)
            base = f"{lake_root}/views/{spec.source_name}/{spec.table_name.replace('.', '/')}"
            view_table = sql_table_name(spec.db_name, spec.table_name)
            run_transform(
                spark, raw, f"{base}/current", [entry["record_key"]], run_time,
                partition_key=entry.get("partition_key"), history_root=f"{base}/history",
                delta=_flag(entry.get("delta")), date_range=entry.get("date_range"),
                declared_schema=parse_schema_json(entry.get("schema_json")), db_engine=spec.db_engine,
                table_name=view_table)
        except Exception as exc:
            LOG.warning("transform of %s failed: %s", spec.table_name, exc)
            return TableOutcome(spec.table_name, "N", -1, result.lwm_value, result.hwm_value,
                                error=f"transform: {exc}")
    return TableOutcome(spec.table_name, "Y", result.row_count, result.lwm_value, result.hwm_value,
                        view_table=view_table)


def outcomes_frame(spark: SparkSession, outcomes: list[TableOutcome]) -> DataFrame:
    """The per-table status report (one small row per table)."""
    rows = [(o.table_name, o.status, o.row_count, o.lwm_value, o.hwm_value) for o in outcomes]
    return spark.createDataFrame(rows, STATUS_SCHEMA)
