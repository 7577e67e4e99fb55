"""Streaming jobs over a folder of tables.

Each job reads one table of the folder as a file stream, runs its streaming
query until every available file is processed (``availableNow``), and
returns the result as stored.  Checkpoints and outputs go to a fresh folder
under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.jobs import SOURCE_NAME, STAMP, Tables
from lakeloom.plans.config import table_specs
from lakeloom.session import new_work_dir
from lakeloom.sinks import fs
from lakeloom.sinks.views import ViewStore
from lakeloom.sources.lake import read_raw
from lakeloom.streaming.current_view import read_current_view, start_current_view
from lakeloom.streaming.ingest import start_ingest
from lakeloom.streaming.run_monitor import STATE_COLUMNS, start_monitor



def table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A file stream over ``<tables_dir>/<name>.parquet``, a folder of files or one file.

    A stream reads folders only, so a single file is picked by its exact name.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    stream = spark.readStream.schema(Tables(spark, tables_dir).__getattr__(name).schema)
    if fs.is_dir(spark, path):
        return stream.parquet(path)
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def stream_ingest_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases landed continuously, each row once with its hash and micro-batch stamp."""
    work = new_work_dir(spark, "stream-ingest")
    spec = table_specs(Tables(spark, tables_dir).source_configs, SOURCE_NAME, ["public.purchases"])[0]
    stream = table_stream(spark, tables_dir, "purchases")
    query = start_ingest(stream, f"{work}/raw", f"{work}/checkpoint", spec.extract_s3_partitions)
    query.awaitTermination()
    source = Tables(spark, tables_dir).purchases
    raw = read_raw(spark, f"{work}/raw")
    return raw.select(*source.columns, STAMP, "hash")


def stream_current_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers current view maintained from a stream of raw batch rows."""
    work = new_work_dir(spark, "stream-view")
    stream = table_stream(spark, tables_dir, "customer_batches")
    query = start_current_view(stream, f"{work}/view", f"{work}/checkpoint", ["customer_id"])
    query.awaitTermination()
    view = read_current_view(spark, f"{work}/view", ["customer_id"])
    if view is None:
        columns = [c.lower() for c in stream.columns] + ["partition_key"]
        return spark.createDataFrame([], Tables(spark, tables_dir).customer_batches.schema).withColumn(
            "partition_key", F.lit(None).cast("string")).select(*columns)
    return view


def stream_run_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's latest extract state, maintained from a stream of log rows."""
    work = new_work_dir(spark, "stream-monitor")
    stream = table_stream(spark, tables_dir, "extract_log")
    query = start_monitor(stream, f"{work}/state", f"{work}/checkpoint")
    query.awaitTermination()
    return ViewStore(spark, f"{work}/state").read().select(*STATE_COLUMNS)
