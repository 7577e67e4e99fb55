"""Removing what identifies people from tables that are shared."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIDDEN = "*"


def reference(secret: str, key: Column) -> Column:
    """A stand-in for a key that nobody can compute without the secret; equal keys have equal ones, NULL has none."""
    return F.sha2(F.concat(F.lit(f"{secret}:"), key.cast("string")), 256)


def hide_small_groups(df: DataFrame, columns: Sequence[str], least: int) -> DataFrame:
    """Put ``*`` in all ``columns`` of rows whose combination of them occurs fewer than ``least`` times.

    NULL counts as a value of its own.
    """
    rare = (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") < least)
            .select(*[F.col(c).alias(f"__{c}") for c in columns], F.lit(True).alias("__rare")))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in columns])
    return df.join(rare, same, "left").select(*[
        F.when(F.col("__rare"), F.lit(HIDDEN)).otherwise(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns])
