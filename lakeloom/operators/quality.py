"""Data quality: quarantine rules, declared-cast failures, schema drift."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.parsing import is_json_object


def quarantine_rules(watermark: str, partition_column: str, json_column: str | None) -> list[tuple[str, Column]]:
    """The standard pre-landing rules as ``(reason, failing-condition)`` pairs."""
    rules = [
        ("null_watermark", F.col(watermark).isNull()),
        ("blank_partition_value",
         F.col(partition_column).isNull() | F.col(partition_column).cast("string").rlike(r"^\s*$")),
    ]
    if json_column:
        rules.append(("bad_json", F.col(json_column).isNotNull() & ~is_json_object(F.col(json_column))))
    return rules


def with_reasons(df: DataFrame, rules: Sequence[tuple[str, Column]], name: str = "reasons") -> DataFrame:
    """Add an array of the reasons whose rule fails; empty when the row is clean."""
    reasons = F.filter(F.array(*[F.when(cond, F.lit(reason)) for reason, cond in rules]),
                       lambda r: r.isNotNull())
    return df.withColumn(name, reasons)


def split_clean(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with a ``reasons`` array)."""
    tagged = with_reasons(df, rules)
    clean = tagged.where(F.size("reasons") == 0).drop("reasons")
    bad = tagged.where(F.size("reasons") > 0)
    return clean, bad


def cast_failures(df: DataFrame, key: str, declared: Mapping[str, str]) -> DataFrame:
    """Rows and columns whose non-NULL value cannot be cast to its declared type.

    One row per failing (key, column) with the original value as text.
    """
    checks = [
        F.when(F.col(f"`{c}`").isNotNull() & F.col(f"`{c}`").try_cast(t).isNull(),
               F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")))
        for c, t in declared.items()
    ]
    failing = df.select(F.col(key), F.filter(F.array(*checks), lambda x: x.isNotNull()).alias("f"))
    return (failing.where(F.size("f") > 0).select(key, F.explode("f").alias("x"))
            .select(key, "x.column_name", "x.value"))


def schema_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Columns added, removed or retyped between two catalog snapshots."""
    attrs = ["data_type", "numeric_precision", "numeric_scale", "character_maximum_length"]
    o = old.select("column_name", F.struct(*attrs).alias("o")).dropDuplicates(["column_name"])
    n = new.select("column_name", F.struct(*attrs).alias("n")).dropDuplicates(["column_name"])
    joined = o.join(n, "column_name", "full_outer")
    same = F.lit(True)
    for a in attrs:
        same = same & F.col("o")[a].eqNullSafe(F.col("n")[a])
    change = (F.when(F.col("o").isNull(), F.lit("added")).when(F.col("n").isNull(), F.lit("removed"))
              .when(~same, F.lit("type_changed")))
    return (joined.select("column_name", change.alias("change"), F.col("o.data_type").alias("old_type"),
                          F.col("n.data_type").alias("new_type"))
            .where(F.col("change").isNotNull()))
