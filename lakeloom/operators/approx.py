"""Approximate statistics for monitoring and planning.

Each is a single pass whose per-task state is a small sketch that Spark
merges: HyperLogLog++ for distinct counts, quantile summaries for split
points, and a frequent-items summary for hot keys.  None of them shuffles
rows or gathers a group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_per_group(df: DataFrame, group: str, column: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL ``column`` values per ``group`` (HLL++)."""
    return df.groupBy(group).agg(F.approx_count_distinct(column, rsd).cast("double").alias("approx_keys"))


def hot_keys(df: DataFrame, column: str, threshold: float = 0.05, support: float | None = None) -> DataFrame:
    """Keys holding at least ``threshold`` of all rows, with their share.

    A frequent-items pass (support a little under the threshold) yields at
    most ``1/support`` candidates, a superset of the keys above the support.
    Their exact counts then come from a filtered aggregate against a
    broadcast of that short candidate list.
    """
    support = support if support is not None else threshold * 0.8
    candidates = (df.select(column).where(F.col(column).isNotNull()).freqItems([column], support)
                  .select(F.explode(f"{column}_freqItems").alias(column))
                  .where(F.col(column).isNotNull()).distinct())
    total = df.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    if not total:
        return df.sparkSession.createDataFrame([], f"{column} bigint, share double")
    counts = (df.select(column).join(F.broadcast(candidates), column, "left_semi")
              .groupBy(column).agg(F.count(F.lit(1)).alias("c")))
    return (counts.select(column, (F.col("c") / F.lit(total)).cast("double").alias("share"))
            .where(F.col("share") >= F.lit(threshold)))


__all__ = ["distinct_per_group", "hot_keys"]
