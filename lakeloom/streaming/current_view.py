"""A current view kept up to date from a stream of raw batch rows.

Every micro-batch adds its newest row per key to one Parquet table, in a folder
of its own, so a replayed micro-batch overwrites itself.  Reading the view
takes the newest row per key of that table: a row that arrives after a newer
version of its key never wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeloom.functions.keys import PARTITION_KEY, composite_key_expr
from lakeloom.operators.columns import lowercase_columns
from lakeloom.operators.merge import latest_per_key
from lakeloom.sinks import fs

MICRO_BATCH = "micro_batch"


def merge_batches(view_root: str, keys: Sequence[str], order: str = "jdbc_extract_time",
                  partition_key: Sequence[str] | None = None):
    """A ``foreachBatch`` function adding each micro-batch to the view; rows with a NULL key are left out."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        newest = latest_per_key(lowercase_columns(batch), [k.lower() for k in keys], [order.lower()])
        key = composite_key_expr([c.lower() for c in (partition_key or keys)])
        newest.withColumn(PARTITION_KEY, key).write.mode("overwrite").parquet(f"{view_root}/{MICRO_BATCH}={batch_id}")

    return merge


def start_current_view(stream: DataFrame, view_root: str, checkpoint: str, keys: Sequence[str],
                       order: str = "jdbc_extract_time", partition_key: Sequence[str] | None = None,
                       processing_time: str | None = None):
    """Start maintaining the view; without ``processing_time`` it stops once all rows at hand are in."""
    writer = (stream.writeStream.foreachBatch(merge_batches(view_root, keys, order, partition_key))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(processingTime=processing_time) if processing_time
            else writer.trigger(availableNow=True)).start()


def read_current_view(spark: SparkSession, view_root: str, keys: Sequence[str],
                      order: str = "jdbc_extract_time") -> DataFrame | None:
    """The newest row per key, None before the first micro-batch."""
    if not fs.has_data_files(spark, view_root):
        return None
    return latest_per_key(spark.read.parquet(view_root).drop(MICRO_BATCH), [k.lower() for k in keys], [order.lower()])
