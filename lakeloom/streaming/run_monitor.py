"""Continuous per-source extract state from an appended run log.

A streaming aggregation keeps, per source, the log row with the greatest
``seq`` (``max`` over a struct led by ``seq``): its state lives in Spark's
state store and survives restarts through the checkpoint, and a row with a
smaller ``seq`` arriving later cannot replace it.  Every micro-batch writes
the state table, one row per source, as a new snapshot for alerting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.parsing import json_row_count_expr, log_time_expr
from lakeloom.sinks.views import ViewStore

STATE_COLUMNS = ["source", "seq", "successful", "row_count", "updated_at"]


def latest_by_source(log_stream: DataFrame) -> DataFrame:
    """Streaming aggregate: each source's greatest-seq row, typed."""
    latest = F.max(F.struct(
        F.col("seq"),
        (F.col("extract_successful") == "Y").alias("successful"),
        json_row_count_expr(F.col("extract_metadata")).alias("row_count"),
        log_time_expr(F.col("updated_at")).alias("updated_at"),
    )).alias("s")
    return log_stream.groupBy("source").agg(latest).select("source", "s.*")


def write_state(view_root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Few files, yet each part of the state is worked out by a task of its own.
        ViewStore(batch.sparkSession, view_root).write(batch.hint("rebalance"), f"b{batch_id:012d}")

    return write


def start_monitor(log_stream: DataFrame, view_root: str, checkpoint: str, available_now: bool = True,
                  processing_time: str | None = None):
    writer = (latest_by_source(log_stream).writeStream.outputMode("complete")
              .foreachBatch(write_state(view_root)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time else \
        writer.trigger(availableNow=available_now) if available_now else writer
    return writer.start()
