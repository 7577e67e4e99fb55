"""Freshness of a lake: how far each table's current view trails its raw zone.

Everything here is metadata: batch folder names, snapshot markers and one
run-log row per table, so the report costs the same for a gigabyte and for
a petabyte of data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloom.functions.stamps import stamp_column_name, stamp_to_time
from lakeloom.plans.config import TableSpec
from lakeloom.plans.extract import raw_table_dir
from lakeloom.plans.runlog import RunLog
from lakeloom.sinks import fs
from lakeloom.sinks.views import ViewStore

FRESHNESS_SCHEMA = ("table_name string, newest_batch string, view_covers string, last_success string, "
                    "lag_hours double, stale boolean")


def newest_batch(spark: SparkSession, table_dir: str, stamp_column: str = "jdbc_extract_time") -> str | None:
    """The newest batch stamp of a raw table, from its folder names."""
    prefix = f"{stamp_column}="
    stamps = [n[len(prefix):] for n in fs.list_dirs(spark, table_dir) if n.startswith(prefix)]
    return max(stamps) if stamps else None


def view_root(lake_root: str, spec: TableSpec) -> str:
    """Where multi-table ingest keeps a table's current view."""
    return f"{lake_root.rstrip('/')}/views/{spec.source_name}/{spec.table_name.replace('.', '/')}/current"


def freshness(spark: SparkSession, lake_root: str, specs: list[TableSpec], run_log: RunLog,
              source_type: str = "jdbc") -> DataFrame:
    """One row per table: newest landed batch, batch the view covers, lag, last success."""
    stamp_col = stamp_column_name(source_type, "extract")
    rows = []
    for spec in specs:
        newest = newest_batch(spark, raw_table_dir(f"{lake_root.rstrip('/')}/raw", spec), stamp_col)
        snap = ViewStore(spark, view_root(lake_root, spec)).latest()
        covers = snap.covered_stamp if snap is not None else None
        success = run_log.latest_success(spec.source)
        lag = None
        if newest and covers:
            lag = (stamp_to_time(newest) - stamp_to_time(covers)).total_seconds() / 3600.0
        stale = newest is not None and (covers is None or covers < newest)
        rows.append((spec.table_name, newest, covers, success.updated_at if success else None, lag, stale))
    return spark.createDataFrame(rows, FRESHNESS_SCHEMA)
