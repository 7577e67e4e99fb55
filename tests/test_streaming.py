"""Streaming jobs: exactly-once landing across restarts, a current view that
ignores late arrivals, and a run monitor, with rows arriving out of order."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeloom.functions.hashing import add_row_hash
from lakeloom.operators.merge import latest_per_key
from lakeloom.plans.runlog import latest_state
from lakeloom.sinks.views import ViewStore
from lakeloom.sources.lake import read_raw, read_table
from lakeloom.streaming.current_view import merge_batches, read_current_view, start_current_view
from lakeloom.streaming.ingest import BatchStamps, start_ingest
from lakeloom.streaming.run_monitor import STATE_COLUMNS, start_monitor, write_state


def split_into_files(df, folder, name, parts, order_col, descending=False):
    """Write ``df`` as ``parts`` files, in the order they should arrive."""
    os.makedirs(folder, exist_ok=True)
    order = F.col(order_col).desc() if descending else F.col(order_col)
    ranked = df.withColumn("__b", F.ntile(parts).over(Window.orderBy(order)))
    paths = []
    for i in range(1, parts + 1):
        staging = tempfile.mkdtemp(prefix="lakeloom-split-")
        ranked.where(F.col("__b") == i).drop("__b").coalesce(1).write.mode("overwrite").parquet(f"{staging}/o")
        part = next(n for n in os.listdir(f"{staging}/o") if n.endswith(".parquet"))
        path = os.path.join(folder, f"{name}_{i:03d}.parquet")
        os.rename(f"{staging}/o/{part}", path)
        paths.append(path)
    return paths


def stream_of(spark, folder, name, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("pathGlobFilter", f"{name}_*.parquet").parquet(folder))


def test_ingest_lands_each_row_once_across_restarts(spark, tiny):
    source = read_table(spark, tiny, "purchases")
    work = tempfile.mkdtemp(prefix="lakeloom-stream-")
    incoming = f"{work}/incoming"
    staged = tempfile.mkdtemp(prefix="lakeloom-stage-")
    files = split_into_files(source, staged, "purchases", 4, "sale_id", descending=True)
    os.makedirs(incoming)
    clock = iter(dt.datetime(2024, 7, 1, 0, 0, s) for s in range(100))
    for batch in (files[:2], files[2:]):
        for f in batch:
            os.rename(f, os.path.join(incoming, os.path.basename(f)))
        q = start_ingest(stream_of(spark, incoming, "purchases", source.schema), f"{work}/raw",
                         f"{work}/ckpt", ["region"], clock=lambda: next(clock))
        q.awaitTermination()
    raw = read_raw(spark, f"{work}/raw")
    assert raw.count() == source.count() == raw.select("sale_id").distinct().count()
    expected = add_row_hash(source, list(source.columns)).select("sale_id", "hash")
    assert raw.select("sale_id", "hash").exceptAll(expected).count() == 0
    assert raw.select("jdbc_extract_time").distinct().count() == 4


def test_batch_stamps_are_durable_and_increasing(spark):
    root = tempfile.mkdtemp(prefix="lakeloom-stamps-")
    same_second = dt.datetime(2024, 7, 1, 12, 0, 0)
    stamps = BatchStamps(spark, root, clock=lambda: same_second)
    a, b = stamps.stamp_for(0), stamps.stamp_for(1)
    assert a < b
    assert BatchStamps(spark, root, clock=lambda: same_second).stamp_for(0) == a


def test_current_view_ignores_late_older_rows(spark, tiny):
    batches = read_table(spark, tiny, "customer_batches")
    expected = latest_per_key(batches, ["customer_id"], ["jdbc_extract_time"]).withColumn(
        "partition_key", F.col("customer_id").cast("string"))
    work = tempfile.mkdtemp(prefix="lakeloom-stream-view-")
    split_into_files(batches, f"{work}/in", "customer_batches", 5, "jdbc_extract_time", descending=True)
    stream = stream_of(spark, f"{work}/in", "customer_batches", batches.schema)
    start_current_view(stream, f"{work}/view", f"{work}/ckpt", ["customer_id"]).awaitTermination()
    merge_batches(f"{work}/view", ["customer_id"])(batches.limit(50), 0)  # a replay replaces its own rows only
    merge_batches(f"{work}/view", ["customer_id"])(batches, 0)
    view = read_current_view(spark, f"{work}/view", ["customer_id"])
    assert view.count() == expected.count()
    assert view.select(*expected.columns).exceptAll(expected).count() == 0


def test_run_monitor_keeps_greatest_seq(spark, tiny):
    log = read_table(spark, tiny, "extract_log")
    work = tempfile.mkdtemp(prefix="lakeloom-stream-log-")
    split_into_files(log, f"{work}/in", "extract_log", 3, "seq", descending=True)
    q = start_monitor(stream_of(spark, f"{work}/in", "extract_log", log.schema), f"{work}/state", f"{work}/ckpt")
    q.awaitTermination()
    got = ViewStore(spark, f"{work}/state").read().select(*STATE_COLUMNS)
    expected = latest_state(log).select(*STATE_COLUMNS)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_state_is_worked_out_by_many_tasks(spark, tmp_path):
    def task(batches):
        for batch in batches:
            yield batch.assign(task=TaskContext.get().taskAttemptId())

    write_state(str(tmp_path))(spark.range(0, 40, 1, 4).mapInPandas(task, "id long, task long"), 0)
    state = ViewStore(spark, str(tmp_path)).read()
    assert state.count() == 40
    assert state.select("task").distinct().count() == 4


def test_replayed_micro_batch_lands_once(spark, tiny):
    from lakeloom.streaming.ingest import land_batches

    source = read_table(spark, tiny, "purchases")
    raw = tempfile.mkdtemp(prefix="lakeloom-replay-") + "/raw"
    first = land_batches(raw, ["region"], clock=lambda: dt.datetime(2024, 7, 1, 0, 0, 0))
    replay = land_batches(raw, ["region"], clock=lambda: dt.datetime(2024, 7, 1, 5, 0, 0))
    first(source, 7)
    replay(source, 7)  # Spark re-runs an uncommitted micro-batch with the same id
    landed = read_raw(spark, raw)
    assert landed.count() == source.count()
    assert [r[0] for r in landed.select("jdbc_extract_time").distinct().collect()] == ["2024-07-01_00-00-00"]
