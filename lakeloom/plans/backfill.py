"""Backfill: load history in fixed time chunks, each a logged run.

Chunk ``k`` reads ``(m_k, m_k + step]`` of the mark column and then moves
the mark to ``m_k + step``, until the mark passes the greatest value.  Each
chunk is its own run in the log (``N`` before, ``Y`` with its row count
after) and its own batch folder, stamped with the chunk's end.  A few chunks
land at the same time, but their successes are logged in order: a stopped
backfill resumes from the last logged mark, and a chunk that had landed
without being logged replaces its folder instead of adding a copy.

The source is read once: its rows are first dealt into a folder per chunk, so
that a chunk reads its own rows only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.hashing import add_row_hash
from lakeloom.functions.stamps import format_stamp, parse_run_time
from lakeloom.operators.watermarks import watermark_bounded
from lakeloom.plans.runlog import RunLog
from lakeloom.session import new_work_dir
from lakeloom.sinks import fs
from lakeloom.sinks.raw import rebalanced, write_batch

TS_FORMAT = "%Y-%m-%d %H:%M:%S"
MARK_TYPE = "TimestampType"
CHUNK = "__chunk"


@dataclass(frozen=True)
class Chunk:
    start: dt.datetime
    end: dt.datetime
    row_count: int


def _chunk_of(mark: Column, start: dt.datetime, step: dt.timedelta) -> Column:
    """The number of the chunk that a mark after ``start`` is in, by wall clock."""
    micros = lambda days, hours, minutes: ((days * 24 + hours) * 60 + minutes).cast("long") * 60_000_000
    low = ((start.hour * 60 + start.minute) * 60 + start.second) * 1_000_000 + start.microsecond
    since = (micros(F.datediff(mark, F.lit(start.date())), F.hour(mark), F.minute(mark))
             + (F.date_part(F.lit("SECOND"), mark) * 1_000_000).cast("long") - low - 1)
    width = step // dt.timedelta(microseconds=1)
    return ((since - since % width) / width).cast("int")


def _dealt(source: DataFrame, mark_column: str, start: dt.datetime, end: dt.datetime, step: dt.timedelta) -> str:
    """Write the rows after ``start`` up to ``end`` into a folder per chunk; returns where."""
    folder = new_work_dir(source.sparkSession, "chunks")
    rows = watermark_bounded(source, mark_column, MARK_TYPE, str(start), str(end))
    rows = rows.withColumn(CHUNK, _chunk_of(F.col(mark_column), start, step))
    rebalanced(rows, [CHUNK], salt_buckets=1).write.partitionBy(CHUNK).parquet(folder)
    return folder


def backfill(spark: SparkSession, source: DataFrame, source_id: str, mark_column: str, table_dir: str,
             run_log: RunLog, start_mark: str, step: dt.timedelta = dt.timedelta(days=1),
             partition_columns: tuple[str, ...] = (), parallel_chunks: int = 8,
             stamp_column: str = "jdbc_extract_time", max_chunks: int | None = None) -> list[Chunk]:
    """Land ``source`` chunk by chunk from ``start_mark`` (or the logged mark)."""
    state, success = run_log.latest(source_id), run_log.latest_success(source_id)
    first_seq = state.seq + 1 if state else 1
    mark = parse_run_time(success.lwm_value if success is not None and success.lwm_value else start_mark)
    top = source.agg(F.max(mark_column)).first()[0]
    starts = []
    while top is not None and mark < top and (max_chunks is None or len(starts) < max_chunks):
        starts.append(mark)
        mark += step
    columns = list(source.columns)
    dealt = _dealt(source, mark_column, starts[0], mark, step) if starts else None

    def log(seq: int, low: dt.datetime, high: dt.datetime | None, end: dt.datetime, row_count: int) -> None:
        run_log.log(source_id, seq, low.strftime(TS_FORMAT), high and high.strftime(TS_FORMAT), mark_column, MARK_TYPE,
                    "PE", successful=row_count >= 0, metadata={"row_count": row_count, "batch": format_stamp(end)})

    def land(numbered: tuple[int, dt.datetime]) -> Chunk:
        i, start = numbered
        end = start + step
        log(first_seq + 2 * i, start, end, end, -1)
        folder = f"{dealt}/{CHUNK}={i}"
        rows = (spark.read.schema(source.schema).parquet(folder) if fs.exists(spark, folder)
                else spark.createDataFrame([], source.schema))
        batch = write_batch(
            rows, table_dir, stamp_column, format_stamp(end), partition_columns,
            prepare=lambda df: add_row_hash(df.withColumn(stamp_column, F.lit(format_stamp(end))), columns))
        return Chunk(start, end, batch.row_count)

    def landed() -> Iterator[Chunk]:
        # The first chunk lands alone: it settles the folder's schema for the others.
        numbered = list(enumerate(starts))
        yield from map(land, numbered[:1])
        with ThreadPoolExecutor(max_workers=parallel_chunks) as pool:
            yield from pool.map(land, numbered[1:])

    done: list[Chunk] = []
    for i, chunk in enumerate(landed()):
        log(first_seq + 2 * i + 1, chunk.end, None, chunk.end, chunk.row_count)
        done.append(chunk)
    return done


def chunks_frame(spark: SparkSession, chunks: list[Chunk]) -> DataFrame:
    rows = [(c.start, c.end, c.row_count) for c in chunks]
    return spark.createDataFrame(rows, "chunk_start timestamp_ntz, chunk_end timestamp_ntz, row_count bigint")
