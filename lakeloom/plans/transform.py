"""Transform: raw batches into the current view and the history view.

* Current view: one row per record key, the row of the newest batch
  winning (batch stamps sort as time), column names lower-cased, plus
  ``partition_key`` and the transform stamp.  Each refresh is a new
  snapshot (see :mod:`lakeloom.sinks.views`).  A refresh reads only the
  batches newer than those the previous snapshot covered and upserts them;
  a rebuild reads every batch.
* History view: every raw row, all versions and copies, with the same
  added columns, replacing the previous history folder.

Rows with a NULL record key are rejected (left out and counted).
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.functions.hashing import HASH_COLUMN
from lakeloom.functions.keys import PARTITION_KEY, composite_key_expr
from lakeloom.functions.stamps import format_stamp, stamp_column_name
from lakeloom.functions.widening import conform, merged_schema
from lakeloom.operators.columns import lowercase_columns
from lakeloom.operators.merge import all_not_null, latest_per_key, upsert
from lakeloom.session import unique_name
from lakeloom.sinks.catalog import register_table
from lakeloom.sinks.views import ViewStore, write_history
from lakeloom.sources.lake import apply_declared_schema, batch_date_range

LOG = logging.getLogger(__name__)


def transform_frame(raw: DataFrame, record_key: Sequence[str], partition_key: Sequence[str] | None,
                    run_time: str | dt.datetime, source_type: str = "jdbc") -> DataFrame:
    """Lower-case names and add ``partition_key`` and the transform stamp.

    The key columns are named as in the source; they are lower-cased along
    with the columns.  Without a configured partition key, the record key
    columns form it.
    """
    lowered = lowercase_columns(raw)
    key_cols = [c.lower() for c in (partition_key or record_key)]
    present = [c for c in key_cols if c in lowered.columns]
    if len(present) < len(key_cols):
        # A configured key column the table lacks is NULL on every row, and
        # the composite key skips NULLs.
        LOG.warning("partition key columns not in the table: %s", sorted(set(key_cols) - set(present)))
    key = composite_key_expr(present) if present else F.lit("")
    return (lowered.withColumn(PARTITION_KEY, key)
            .withColumn(stamp_column_name(source_type, "transform"), F.lit(format_stamp(run_time))))


def current_view_frame(raw: DataFrame, record_key: Sequence[str], partition_key: Sequence[str] | None,
                       run_time: str | dt.datetime, order_by: Sequence[str] | None = None,
                       source_type: str = "jdbc") -> DataFrame:
    """One row per record key from raw batches, newest batch first.

    ``order_by`` defaults to the extract stamp; rows of one key and one
    stamp are copies, so any of them serves.
    """
    keys = [k.lower() for k in record_key]
    order = [c.lower() for c in (order_by or [stamp_column_name(source_type, "extract")])]
    frame = transform_frame(raw, record_key, partition_key, run_time, source_type)
    return latest_per_key(frame, keys, order)


@dataclass(frozen=True)
class TransformResult:
    snapshot: str | None
    history: str | None
    table: str | None
    rejected_null_keys: int
    mode: str


def run_transform(spark: SparkSession, raw: DataFrame, view_root: str, record_key: Sequence[str],
                  run_time: str | dt.datetime, partition_key: Sequence[str] | None = None,
                  history_root: str | None = None, delta: bool = False, date_range: str | None = None,
                  declared_schema: dict[str, str] | None = None, db_engine: str = "postgres",
                  table_name: str | None = None, rebuild: bool = False,
                  source_type: str = "jdbc") -> TransformResult:
    """Refresh (or rebuild) a table's current view, and its history view.

    ``raw`` is the table's raw zone as read by
    :func:`lakeloom.sources.lake.read_raw`.  Steps: optional batch date
    range, optional declared schema, reject NULL keys, newest batch per key,
    upsert into the previous snapshot (or rebuild), write a new snapshot
    partitioned by transform stamp, register it as ``table_name``.
    """
    extract_col = stamp_column_name(source_type, "extract")
    transform_col = stamp_column_name(source_type, "transform")
    raw = batch_date_range(raw, date_range, extract_col)
    if declared_schema:
        # A declared schema narrows the read: undeclared data columns are
        # dropped; the batch stamp and the content hash are kept.
        raw = apply_declared_schema(raw, declared_schema, db_engine, keep=(extract_col, HASH_COLUMN))
    keys = [k.lower() for k in record_key]
    store = ViewStore(spark, view_root)
    previous = None if rebuild else store.latest()

    history = None
    if delta and history_root:
        write_history(transform_frame(raw, record_key, partition_key, run_time, source_type),
                      history_root, [transform_col])
        history = history_root

    def batches_until(stamp: str | None) -> int:
        return whole.where(F.col(extract_col) <= F.lit(stamp)).select(extract_col).distinct().count()

    # A backfilled batch has an older stamp, and a reingest takes batches away;
    # either changes how many there are, and then the view is built anew.
    whole = raw
    incremental = (previous is not None and previous.covered_stamp is not None
                   and previous.batches == batches_until(previous.covered_stamp))
    if incremental:
        # Only batches the previous snapshot has not seen; a partition filter.
        raw = raw.where(F.col(extract_col) > F.lit(previous.covered_stamp))
    metrics = Observation(unique_name("transform_metrics"))
    checked = raw.observe(metrics, F.count(F.when(~all_not_null(list(record_key)), 1)).alias("rejected"),
                          F.max(extract_col).alias("covered"))
    frame = transform_frame(checked, record_key, partition_key, run_time, source_type)
    changes = latest_per_key(frame, keys, [extract_col])
    if incremental:
        # Materialise the change set here, so the observation sees every new
        # row exactly once before the upsert reads it.
        changes = changes.checkpoint(eager=True)
        # The source may have gained, lost or widened columns since the last refresh.
        target = store.read()
        columns = merged_schema([target.schema, changes.schema])
        view, mode = upsert(conform(target, columns), conform(changes, columns), keys), "refresh"
    else:
        view, mode = changes, "rebuild"

    def snapshot_meta() -> dict:
        got = metrics.get
        covered = got.get("covered")
        if incremental and (covered is None or covered < previous.covered_stamp):
            covered = previous.covered_stamp
        return {"covered_stamp": covered, "batches": batches_until(covered), "rejected_null_keys": int(got.get("rejected") or 0)}

    snap = store.write(view, format_stamp(run_time), [transform_col], meta=snapshot_meta)
    table = None
    if table_name:
        schema = T.StructType.fromJson(json.loads(snap.schema_json))
        register_table(spark, table_name, snap.path, schema, [transform_col])
        table = table_name
    return TransformResult(snap.path, history, table, snapshot_meta()["rejected_null_keys"], mode)


def read_view(spark: SparkSession, view_root: str) -> DataFrame | None:
    return ViewStore(spark, view_root).read()


def parse_schema_json(text: str | None) -> dict[str, str] | None:
    if not text:
        return None
    return json.loads(text)
