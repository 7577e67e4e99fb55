"""Column-name operators."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame


class ColumnNameCollision(ValueError):
    """Two column names became equal after normalisation."""


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its lower-case form, keeping order and values.

    Fails instead of returning rows when two names would collide, since a
    silent collision would make one column unreachable by name.
    """
    lowered = [c.lower() for c in df.columns]
    clashes = sorted(n for n, k in Counter(lowered).items() if k > 1)
    if clashes:
        raise ColumnNameCollision(f"columns collide after lower-casing: {clashes}")
    return df.toDF(*lowered)


def select_in_order(df: DataFrame, names: list[str]) -> DataFrame:
    """Select by name, so partition columns read back at the end line up again."""
    return df.select(*names)
