"""History over raw batches: versions, type-2 history, time travel, diffs.

A *version* is one (key, batch stamp) of the raw zone; copies of it (files
written twice) are identical and count once.  Versions of a key are ordered
by stamp, which sorts as time.  All derivations here shuffle once on the
record key and then work within each key's sorted versions, so their cost
grows with the data, and a key's size is bounded by the number of batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.operators.merge import latest_per_key


def same_content(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """All pairs equal, NULL equal to NULL; text compared exactly."""
    cond = F.lit(True)
    for a, b in zip(left, right):
        cond = cond & a.eqNullSafe(b)
    return cond


def _versions_with_previous(batches: DataFrame, key: str, stamp: str, content: Sequence[str]) -> DataFrame:
    """Each version once, with the previous version's stamp and content.

    Copies sort next to each other (same key and stamp), so a row whose
    predecessor has the same stamp is a copy and is dropped; the previous
    distinct version's content is then the predecessor's either way.
    """
    w = Window.partitionBy(key).orderBy(F.col(stamp))
    prev_struct = F.lag(F.struct(*[F.col(c) for c in content])).over(w)
    prev_stamp = F.lag(F.col(stamp)).over(w)
    framed = batches.where(F.col(key).isNotNull()).select(
        *batches.columns, prev_stamp.alias("__prev_stamp"), prev_struct.alias("__prev"))
    return framed.where(F.col("__prev_stamp").isNull() | (F.col("__prev_stamp") != F.col(stamp)))


def classify_changes(batches: DataFrame, key: str, stamp: str, content: Sequence[str]) -> DataFrame:
    """Every version as ``insert``, ``update`` or ``unchanged`` with changed columns."""
    v = _versions_with_previous(batches, key, stamp, content)
    first = F.col("__prev_stamp").isNull()
    diffs = [F.when(~F.col(c).eqNullSafe(F.col("__prev")[c]), F.lit(c)) for c in content]
    changed = F.filter(F.array(*diffs), lambda x: x.isNotNull())
    return v.select(
        key, stamp,
        F.when(first, F.lit("insert")).when(F.size(changed) > 0, F.lit("update"))
        .otherwise(F.lit("unchanged")).alias("change_type"),
        F.when(first, F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"))


def scd2_history(batches: DataFrame, key: str, stamp: str, content: Sequence[str]) -> DataFrame:
    """Type-2 history: one row per content change with its validity interval.

    A version equal in content to the key's previous version starts no new
    row; ``valid_to`` is the next row's ``valid_from``, NULL for the current.
    """
    v = _versions_with_previous(batches, key, stamp, content)
    cur = [F.col(c) for c in content]
    prev = [F.col("__prev")[c] for c in content]
    starts = v.where(F.col("__prev_stamp").isNull() | ~same_content(cur, prev))
    w = Window.partitionBy(key).orderBy(F.col(stamp))
    valid_to = F.lead(F.col(stamp)).over(w)
    return starts.select(*content, F.col(stamp).alias("valid_from"), valid_to.alias("valid_to")) \
        .withColumn("is_current", F.col("valid_to").isNull())


def as_of(batches: DataFrame, key: str, stamp: str, as_of_stamp: str) -> DataFrame:
    """The view as it stood after run ``as_of_stamp``: newest version at or before it.

    The stamp filter is a partition filter on a partitioned raw zone.
    """
    return latest_per_key(batches.where(F.col(stamp) <= F.lit(as_of_stamp)), [key], [stamp])


def snapshot_diff(batches: DataFrame, key: str, stamp: str, content: Sequence[str], t1: str, t2: str,
                  compare: str = "updated_at") -> DataFrame:
    """Keys added or changed between the views as of ``t1`` and ``t2``.

    Both views come from one pass and one shuffle: per key, ``max_by`` picks
    the row of the newest stamp at or before each cutoff (rows past a cutoff
    have a NULL ordering value and are ignored).  The aggregate combines
    partially on the map side, so a hot key adds no skew.
    """
    row = F.struct(*[F.col(c) for c in content])
    s = F.col(stamp)
    picked = (batches.where(F.col(key).isNotNull() & (s <= F.lit(t2)))
              .groupBy(key)
              .agg(F.max_by(row, F.when(s <= F.lit(t1), s)).alias("old"), F.max_by(row, s).alias("new")))
    same = same_content([F.col("new")[c] for c in content], [F.col("old")[c] for c in content])
    status = F.when(F.col("old").isNull(), F.lit("added")).when(~same, F.lit("changed"))
    return (picked.select(key, status.alias("status"), F.col("old")[compare].alias(f"old_{compare}"),
                          F.col("new")[compare].alias(f"new_{compare}"))
            .where(F.col("status").isNotNull()))


def change_summary(batches: DataFrame, key: str, stamp: str, content: Sequence[str]) -> DataFrame:
    """Per batch: how many versions were inserts, updates and unchanged repeats."""
    changes = classify_changes(batches, key, stamp, content)
    kind = F.col("change_type")
    return changes.groupBy(stamp).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(kind == "insert", 1)).alias("inserts"),
        F.count(F.when(kind == "update", 1)).alias("updates"),
        F.count(F.when(kind == "unchanged", 1)).alias("unchanged"))
