"""Audits of the raw zone and of the lake against its sources.

* late rows - versions landed after the watermark had already passed them;
* duplicate rows - identical rows landed more than once within a batch;
* replayed batches - batches repeating an earlier batch's content;
* deleted keys and reconciliation - lake keys the source no longer has, and
  content that differs between source and current view;
* orphan references - foreign-key values pointing to no row;
* hash changes - keys new, changed or deleted at the source, by content hash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.functions.hashing import row_hash_expr
from lakeloom.operators.history import same_content
from lakeloom.operators.merge import latest_per_key
from lakeloom.session import ensure_checkpoint_dir


def late_rows(batches: DataFrame, key: str, stamp: str, mark: str) -> DataFrame:
    """Versions whose mark is at or below the greatest mark of all earlier batches.

    Per-batch maxima are aggregated first (one small row per batch), turned
    into a running "prior mark" over batches, and joined back; the raw rows
    are never sorted globally.
    """
    versions = batches.select(key, stamp, mark).where(F.col(key).isNotNull()).dropDuplicates([key, stamp])
    per_batch = batches.groupBy(stamp).agg(F.max(mark).alias("__batch_max"))
    w = Window.orderBy(stamp).rowsBetween(Window.unboundedPreceding, -1)
    # One small row per batch.
    prior = per_batch.select(stamp, F.max("__batch_max").over(w).alias("prior_mark"))
    joined = versions.join(prior, stamp, "inner")
    return (joined.where(F.col(mark).isNotNull() & F.col("prior_mark").isNotNull()
                         & (F.col(mark) <= F.col("prior_mark")))
            .select(key, stamp, mark, "prior_mark"))


def duplicate_rows(batches: DataFrame, report: Sequence[str]) -> DataFrame:
    """Groups of identical rows (all columns, NULL equal) occurring more than once.

    Identical rows share the ``report`` columns (key and stamp), so those
    pairs that occur more than once are found first, shuffling two columns
    with map-side combining; only rows of such pairs are then grouped by every
    column.  The raw zone is never shuffled whole.
    """
    repeated = (batches.groupBy(*report).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
                .drop("__n"))
    candidates = batches.join(repeated, list(report), "left_semi")
    counted = candidates.groupBy(*batches.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1).select(*report, "copies")


def replayed_batches(batches: DataFrame, stamp: str) -> DataFrame:
    """Pairs (A, B): batch A's distinct rows equal batch B's, B earlier.

    Each batch's distinct-row set gets a fingerprint (number of distinct row
    hashes plus their sum), computed from (stamp, 64-bit row hash) pairs so
    whole rows are not shuffled.  Only batches with equal fingerprints are
    compared, and each candidate pair is verified exactly, row by row, on the
    candidate batches alone: a hash collision can cost time, never a wrong
    answer.
    """
    ensure_checkpoint_dir(batches.sparkSession)
    content = [c for c in batches.columns if c != stamp]
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in content])
    hashes = batches.select(stamp, row_hash.alias("__h")).distinct()
    prints = hashes.groupBy(stamp).agg(F.count(F.lit(1)).alias("n"),
                                       F.sum(F.col("__h").cast("decimal(38,0)")).alias("fp"))
    a = prints.select(F.col(stamp).alias("a"), "n", "fp")
    b = prints.select(F.col(stamp).alias("b"), "n", "fp")
    # Candidates and the candidate batches' rows are materialised once each:
    # the exact comparison and the set sizes both read them.
    candidates = (a.join(b, ["n", "fp"]).where(F.col("b") < F.col("a")).select("a", "b", "n")
                  .checkpoint(eager=True))
    involved = candidates.select(F.col("a").alias(stamp)).union(candidates.select(F.col("b").alias(stamp)))
    rows = (batches.join(involved.distinct(), stamp, "left_semi").dropDuplicates()
            .checkpoint(eager=True))
    # Exact check: a candidate fails when some row of A has no equal row in B.
    a_rows = rows.join(candidates.select("a", "b"), rows[stamp] == F.col("a"))
    b_rows = rows.select(F.col(stamp).alias("__b"), *[F.col(f"`{c}`").alias(f"__r_{c}") for c in content])
    cond = [F.col("b") == F.col("__b")] + [F.col(f"`{c}`").eqNullSafe(F.col(f"__r_{c}")) for c in content]
    missing = a_rows.join(b_rows, cond, "left_anti").select("a", "b").distinct()
    # Sizes of the exact distinct-row sets: A within B and |A| == |B| means A == B.
    sizes = rows.groupBy(stamp).agg(F.count(F.lit(1)).alias("size"))
    size_a = sizes.select(F.col(stamp).alias("a"), F.col("size").alias("size_a"))
    size_b = sizes.select(F.col(stamp).alias("b"), F.col("size").alias("size_b"))
    confirmed = (candidates.join(missing, ["a", "b"], "left_anti")
                 .join(size_a, "a").join(size_b, "b")
                 .where(F.col("size_a") == F.col("size_b")))
    return confirmed.select(F.col("a").alias(stamp), F.col("b").alias("replay_of"),
                            F.col("size_a").cast("bigint").alias("row_count"))


def deleted_keys(lake: DataFrame, source: DataFrame, key: str, stamp: str) -> DataFrame:
    """Keys the lake holds that the source no longer has, with their last batch."""
    held = lake.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(stamp).alias("last_extract_time"))
    return held.join(source.select(key).where(F.col(key).isNotNull()), key, "left_anti")


def reconcile(source: DataFrame, lake_view: DataFrame, key: str, content: Sequence[str]) -> DataFrame:
    """Keys missing on either side, or present on both with different content."""
    s = source.select(key, F.struct(*[F.col(c) for c in content]).alias("s"))
    v = lake_view.select(key, F.struct(*[F.col(c) for c in content]).alias("v"))
    joined = s.join(v, key, "full_outer")
    same = same_content([F.col("s")[c] for c in content], [F.col("v")[c] for c in content])
    status = (F.when(F.col("v").isNull(), F.lit("missing_in_lake"))
              .when(F.col("s").isNull(), F.lit("missing_in_source"))
              .when(~same, F.lit("differs")))
    return joined.select(key, status.alias("status")).where(F.col("status").isNotNull())


def orphans(child: DataFrame, row_id: str, column: str, parent: DataFrame, parent_key: str,
            table_name: str) -> DataFrame:
    """Rows of ``child`` whose non-NULL ``column`` matches no ``parent_key``.

    The parent side is reduced to its keys, which Spark broadcasts when they
    are few; otherwise AQE splits a skewed child in the shuffled join.
    """
    refs = child.select(F.col(row_id).alias("row_id"), F.col(column).alias("missing_id")).where(
        F.col("missing_id").isNotNull())
    keys = parent.select(F.col(parent_key).alias("missing_id"))
    missing = refs.join(keys, "missing_id", "left_anti")
    return missing.select(F.lit(table_name).alias("table_name"), F.col("row_id").cast("bigint"),
                          F.lit(column).alias("column_name"), F.col("missing_id").cast("bigint"))


def current_content(batches: DataFrame, key: str, stamp: str) -> DataFrame:
    """Current view of raw batches without added columns: newest batch per key."""
    return latest_per_key(batches, [key], [stamp])


def hash_changes(source: DataFrame, lake_view: DataFrame, key: str, content: Sequence[str]) -> DataFrame:
    """Keys that are new, changed or deleted at the source, judged by content hash.

    Each side is reduced to (key, hash) before the join, so only keys and
    64-character hashes are shuffled, not whole rows, and a changed row is
    found even when no watermark column moved.
    """
    s = source.where(F.col(key).isNotNull()).select(key, row_hash_expr(source, content).alias("h_source"))
    v = lake_view.where(F.col(key).isNotNull()).select(key, row_hash_expr(lake_view, content).alias("h_lake"))
    joined = s.join(v, key, "full_outer")
    change = (F.when(F.col("h_lake").isNull(), F.lit("new"))
              .when(F.col("h_source").isNull(), F.lit("deleted"))
              .when(F.col("h_source") != F.col("h_lake"), F.lit("changed")))
    return joined.select(key, change.alias("change"), "h_source", "h_lake").where(F.col("change").isNotNull())
