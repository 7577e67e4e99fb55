"""Composite keys built from several columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTITION_KEY = "partition_key"


def composite_key_expr(columns: Sequence[str], separator: str = "_") -> Column:
    """Join the columns' texts with ``separator``.

    NULL values are skipped together with their separator; empty strings are
    kept, so ``("", "open", "USD")`` gives ``_open_USD`` and all-NULL gives an
    empty string.  Text is neither trimmed nor case-folded.
    """
    if not columns:
        raise ValueError("composite key needs at least one column")
    return F.concat_ws(separator, *[F.col(c).cast("string") for c in columns])


def add_composite_key(df: DataFrame, columns: Sequence[str], name: str = PARTITION_KEY,
                      separator: str = "_") -> tuple[DataFrame, str]:
    """Add the composite key column; returns the frame and its name."""
    return df.withColumn(name, composite_key_expr(columns, separator)), name
