"""Continuous landing of source rows into the raw zone.

Each micro-batch becomes one raw batch: stamped, hashed and written to its
own batch folder.  The stamp a micro-batch uses is recorded under the raw
folder (``_stream_batches/<batch id>``) before its data is written, so when
Spark replays a micro-batch after a crash or restart it reuses the stamp and
overwrites the same folder: no row is lost (progress is in the streaming
checkpoint) and none lands twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.hashing import add_row_hash
from lakeloom.functions.stamps import STAMP_FORMAT, format_stamp
from lakeloom.sinks import fs
from lakeloom.sinks.raw import write_batch

BATCH_MARKERS = "_stream_batches"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class BatchStamps:
    """Durable micro-batch id -> stamp assignments, strictly increasing."""

    def __init__(self, spark: SparkSession, root: str, clock: Callable[[], dt.datetime] = _now):
        self.spark = spark
        self.dir = f"{root.rstrip('/')}/{BATCH_MARKERS}"
        self.clock = clock

    def stamp_for(self, batch_id: int) -> str:
        marker = f"{self.dir}/{batch_id:020d}"
        existing = fs.read_text(self.spark, marker)
        if existing:
            return existing.strip()
        names = fs.list_files(self.spark, self.dir)
        last = fs.read_text(self.spark, f"{self.dir}/{max(names)}") if names else None
        now = self.clock()
        if last:
            floor = dt.datetime.strptime(last.strip(), STAMP_FORMAT) + dt.timedelta(seconds=1)
            now = max(now, floor)
        stamp = format_stamp(now)
        fs.write_text(self.spark, marker, stamp)
        return stamp


def land_batches(raw_dir: str, partition_columns: Sequence[str] = (), stamp_column: str = "jdbc_extract_time",
                 clock: Callable[[], dt.datetime] = _now):
    """A ``foreachBatch`` function landing each micro-batch as a raw batch."""

    def land(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stamp = BatchStamps(spark, raw_dir, clock).stamp_for(batch_id)
        source_columns = list(batch.columns)
        write_batch(batch, raw_dir, stamp_column, stamp, partition_columns,
                    prepare=lambda d: add_row_hash(d.withColumn(stamp_column, F.lit(stamp)), source_columns))

    return land


def start_ingest(stream: DataFrame, raw_dir: str, checkpoint: str, partition_columns: Sequence[str] = (),
                 available_now: bool = True, processing_time: str | None = None,
                 clock: Callable[[], dt.datetime] = _now):
    """Start the landing query; returns the ``StreamingQuery``."""
    writer = (stream.writeStream.foreachBatch(land_batches(raw_dir, partition_columns, clock=clock))
              .option("checkpointLocation", checkpoint))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
