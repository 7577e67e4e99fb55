"""Column profiles of a table, to choose record keys, watermarks and partition columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: gaps, exact distinct values, the most frequent value's rows, least and greatest value.

    Values are compared in their own type and then written as text.  Least and
    greatest values come from one pass without a shuffle; the values themselves
    are counted before they are shuffled, so a very common one costs no more
    than a rare one.
    """
    def text(name: str):
        return F.col(f"`{name}`").cast("string")

    ranges = df.agg(F.count(F.lit(1)).alias("row_count"), F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(f"`{c}`").isNull()).alias("null_count"),
                 F.min(f"`{c}`").cast("string").alias("min_value"), F.max(f"`{c}`").cast("string").alias("max_value"))
        for c in df.columns]).alias("columns")).select("row_count", F.inline("columns"))
    values = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), text(c).alias("value"))
                                          for c in df.columns]))).where(F.col("value").isNotNull())
    counts = (values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"), F.max("n").alias("top_count")))
    none = F.lit(0).cast("bigint")
    return ranges.join(counts, "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name", "row_count", "null_count",
        F.coalesce("distinct_count", none).alias("distinct_count"), F.coalesce("top_count", none).alias("top_count"),
        "min_value", "max_value")
