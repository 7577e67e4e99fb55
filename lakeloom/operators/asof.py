"""As-of join: each event with the version of its entity that was known at the time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Keys with at least this share of all events are spread over several tasks.
HOT_SHARE = 0.01
# Tasks that one such key is spread over.
SPREAD = 32


def stamp_time(stamp: Column) -> Column:
    """A batch stamp (``yyyy-MM-dd_HH-mm-ss``) as a time; NULL when it is none."""
    text = F.concat(F.substring(stamp, 1, 10), F.lit(" "), F.translate(F.substring(stamp, 12, 8), "-", ":"))
    return text.try_cast("timestamp_ntz")


def as_of_join(events: DataFrame, versions: DataFrame, key: str, event_time: str, stamp_column: str,
               attributes: Sequence[str], version_name: str = "version_time") -> DataFrame:
    """Every event once, with ``attributes`` of its key's newest version landed by then.

    ``versions`` are batch rows: one version per key and stamp, possibly in
    several identical copies.  Events without a key, and those before their
    key's first version, keep NULL attributes.

    Each version is turned into the interval in which it was the newest, so the
    join is an equality on the key plus a range that at most one version meets.
    An event's key may be very common (or NULL): the events of such keys are
    dealt over ``SPREAD`` groups and only their few versions are repeated for each.
    """
    found = events.select(key).where(F.col(key).isNotNull()).freqItems([key], HOT_SHARE).first()
    hot = [value for value in (found[0] or []) if value is not None] if found else []  # at most 1 / HOT_SHARE

    def is_hot() -> Column:
        return F.coalesce(F.col(key).isin(hot), F.lit(False)) if hot else F.lit(False)

    by_key = Window.partitionBy(key).orderBy("__from")
    spread = F.when(is_hot(), F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    intervals = (versions.where(F.col(key).isNotNull())
                 .select(key, stamp_time(F.col(stamp_column)).alias("__from"),
                         F.col(stamp_column).alias(version_name), *attributes)
                 .where(F.col("__from").isNotNull())
                 .dropDuplicates([key, "__from"])
                 .withColumn("__until", F.lead("__from").over(by_key))
                 .withColumn("__group", F.explode(spread))
                 .withColumnRenamed(key, "__key"))
    dealt = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in events.columns]), F.lit(SPREAD)).cast("int")
    grouped = events.withColumn("__group", F.when(F.col(key).isNull() | is_hot(), dealt).otherwise(F.lit(0)))
    e, v = grouped.alias("e"), intervals.alias("v")
    at = F.col(f"e.{event_time}")
    known = ((F.col(f"e.{key}") == F.col("v.__key")) & (F.col("e.__group") == F.col("v.__group"))
             & (at >= F.col("v.__from")) & (F.col("v.__until").isNull() | (at < F.col("v.__until"))))
    return e.join(v, known, "left").select(
        *[F.col(f"e.`{c}`") for c in events.columns], *[F.col(f"v.`{c}`") for c in [*attributes, version_name]])
