"""Keyed reduction and merge: precombine, upsert and the current view.

These replace what a table format's upsert does, with plain Spark plans:

* :func:`latest_per_key` keeps one row per key, the greatest by an ordering.
  It is a ``row_number() == 1`` window, which Spark plans as a
  ``WindowGroupLimit``: each map task keeps only its local top row per key
  before the shuffle, so a hot key (one customer with a third of all rows)
  sends at most one row per map task instead of all of its rows.
* :func:`upsert` merges a change set into a keyed target with plain joins on
  the key alone.  Spark broadcasts the changes' keys when they are few, so a
  daily refresh leaves a large view unshuffled, and shuffles both sides
  otherwise.  Keys are unique on both sides, so no join can skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACTION = "action"


def all_not_null(columns: Sequence[str]) -> Column:
    cond = F.col(columns[0]).isNotNull()
    for c in columns[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


def _desc(order: Sequence[str | Column]) -> list[Column]:
    cols = []
    for o in order:
        cols.append(F.col(o).desc_nulls_last() if isinstance(o, str) else o)
    return cols


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   drop_null_keys: bool = True) -> DataFrame:
    """One row per key: the first by ``order`` (names sort descending, NULLs last).

    Rows still tied after ``order`` must be identical copies for the result
    to be deterministic; callers add tie-breaking columns otherwise.
    """
    if drop_null_keys:
        df = df.where(all_not_null(keys))
    w = Window.partitionBy(*keys).orderBy(*_desc(order))
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def precombine(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Reduce incoming rows to one per key before an upsert.

    The greatest ``order_by`` tuple wins (NULL lowest).  Rows with a NULL key
    are dropped: they cannot be matched to a stored row.
    """
    return latest_per_key(df, keys, list(order_by))


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str], with_action: bool = False) -> DataFrame:
    """Merge ``changes`` into ``target``: changed keys are replaced, new ones inserted.

    Both frames must hold the same columns and at most one row per key
    (precombine the changes first).  Nothing is deleted.  With
    ``with_action`` an ``action`` column says ``updated``, ``inserted`` or
    ``kept``.  The result's columns follow ``target``'s order.
    """
    keys = list(keys)
    columns = target.columns
    missing = set(columns) ^ set(changes.columns)
    if missing:
        raise ValueError(f"target and changes differ in columns: {sorted(missing)}")
    change_keys = changes.select(*keys)
    kept = target.join(change_keys, keys, "left_anti")
    if not with_action:
        return kept.unionByName(changes)
    replaced = target.select(*keys).join(change_keys, keys, "left_semi").withColumn("__replaced", F.lit(True))
    applied = changes.join(replaced, keys, "left").withColumn(
        ACTION, F.when(F.col("__replaced"), F.lit("updated")).otherwise(F.lit("inserted")))
    return kept.withColumn(ACTION, F.lit("kept")).unionByName(applied.select(*columns, ACTION))
