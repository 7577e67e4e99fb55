"""Making a lake smaller on purpose: expiring old batches and erasing keys.

Both replace only the batches that hold a row to remove, in place and safe to
stop (:mod:`lakeloom.sinks.rewrite`); running either again changes nothing.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators.merge import all_not_null
from lakeloom.session import ensure_checkpoint_dir
from lakeloom.sinks import fs
from lakeloom.sinks.rewrite import finish_rewrite, partition_columns_of, replace_batches
from lakeloom.sinks.views import ViewStore
from lakeloom.sources.lake import read_batches, restore_exact

LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class Removal:
    """What a run took out of one folder."""

    rows: int
    batches: int
    keys: int = 0


def _remove(folder: str, stamp_column: str, stored: DataFrame, gone: DataFrame, kept: DataFrame) -> Removal:
    """Replace the batches that hold rows of ``gone`` by their rows in ``kept``."""
    # One small row per batch.
    counts = {r[0]: r["n"] for r in gone.groupBy(stamp_column).agg(F.count(F.lit(1)).alias("n")).collect()}
    kept = kept.where(F.col(stamp_column).isin(list(counts)))
    replace_batches(kept, folder, stamp_column, counts, partition_columns_of(stored))
    LOG.info("removed %d rows from %d batches of %s", sum(counts.values()), len(counts), folder)
    return Removal(sum(counts.values()), len(counts))


def expire_batches(spark: SparkSession, folder: str, keys: Sequence[str], keep_from: str,
                   stamp_column: str = "jdbc_extract_time") -> Removal:
    """Drop the versions that were superseded before the batch time ``keep_from``.

    Kept are all rows from ``keep_from`` on and each key's newest version before
    it, so every view as of ``keep_from`` or later stays as it was.  Rows with a
    NULL key belong to no version and stay.
    """
    ensure_checkpoint_dir(spark)
    finish_rewrite(spark, folder)
    stored = read_batches(spark, folder)
    old = restore_exact(stored).where(F.col(stamp_column) < F.lit(keep_from))
    keyed = old.where(all_not_null(keys))
    newest = keyed.groupBy(*keys).agg(F.max(stamp_column).alias(stamp_column)).checkpoint()
    superseded = keyed.select(*keys, stamp_column).join(newest, [*keys, stamp_column], "left_anti")
    kept = (keyed.join(newest, [*keys, stamp_column], "left_semi").select(*old.columns)
            .unionByName(old.where(~all_not_null(keys))))
    return _remove(folder, stamp_column, stored, superseded, kept)


def erase_missing_keys(spark: SparkSession, folder: str, key: str, existing: DataFrame,
                       stamp_column: str = "jdbc_extract_time") -> Removal:
    """Erase from a folder of batches every row whose key ``existing`` no longer has.

    Serves raw zones, history views and view snapshots alike; rows with a NULL
    key stay.
    """
    ensure_checkpoint_dir(spark)
    finish_rewrite(spark, folder)
    if not fs.has_data_files(spark, folder):
        return Removal(0, 0)
    stored = read_batches(spark, folder)
    rows = restore_exact(stored)
    erased = (rows.select(key).where(F.col(key).isNotNull()).distinct()
              .join(existing.select(key), key, "left_anti").checkpoint())
    removed = _remove(folder, stamp_column, stored, rows.select(key, stamp_column).join(erased, key, "left_semi"),
                      rows.join(erased, key, "left_anti").select(*rows.columns))
    keys = erased.count()
    LOG.info("erased %d keys from %s", keys, folder)
    return Removal(removed.rows, removed.batches, keys)


def erase_from_view(spark: SparkSession, view_root: str, key: str, existing: DataFrame,
                    stamp_column: str = "jdbc_transform_time") -> Removal:
    """Erase the missing keys from a current view and all of its older snapshots.

    Readers get a clean snapshot first; then the older ones are cleaned in place.
    """
    store = ViewStore(spark, view_root)
    latest = store.latest()
    if latest is None:
        return Removal(0, 0)
    older = store.committed()
    view = store.read()
    gone = view.where(F.col(key).isNotNull()).join(existing.select(key), key, "left_anti")
    if not gone.isEmpty():
        clean = view.where(F.col(key).isNull()).unionByName(
            view.join(existing.select(key).distinct(), key, "left_semi").select(*view.columns))
        store.write_after(latest, clean, [stamp_column])
    results = [erase_missing_keys(spark, path, key, existing, stamp_column) for path in older]
    return Removal(sum(r.rows for r in results), sum(r.batches for r in results), max(r.keys for r in results))
