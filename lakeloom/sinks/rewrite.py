"""Replacing stored batches in place, safe to stop at any point.

The rows to keep are first written to ``<folder>/_rewrite`` and a small plan
file then names the batches they replace.  From there on every step can be
repeated: each batch folder is overwritten with its kept rows, and the plan is
marked done.  Before the plan exists the batches are untouched; after it
exists, :func:`finish_rewrite` completes what a stopped run left.  While a batch
is being replaced, readers may find it empty.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.sinks import fs
from lakeloom.sinks.raw import EXACT_PREFIX, MAX_RECORDS_PER_FILE, rebalanced, with_exact_copies

PENDING = "_rewrite"
# Batch folders written at the same time.
PARALLEL_BATCHES = 8


def partition_columns_of(batches: DataFrame) -> list[str]:
    """The user partition columns of a folder, as its data files tell them."""
    return [c[len(EXACT_PREFIX):] for c in batches.columns if c.startswith(EXACT_PREFIX)]


def replace_batches(kept: DataFrame, folder: str, stamp_column: str, stamps: Iterable[str],
                    partition_columns: Iterable[str] = ()) -> None:
    """Leave only the rows ``kept`` in the batches ``stamps`` of ``folder``.

    ``kept`` may be read from the same batches; it holds rows of no others.  A
    batch without kept rows ends up empty.
    """
    spark, folder = kept.sparkSession, folder.rstrip("/")
    finish_rewrite(spark, folder)
    stamps = sorted(stamps)
    if not stamps:
        return
    (rebalanced(kept, [stamp_column], salt_buckets=1).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy(stamp_column).parquet(f"{folder}/{PENDING}/rows"))
    plan = {"stamp_column": stamp_column, "stamps": stamps, "partition_columns": list(partition_columns),
            "schema": kept.schema.json()}
    fs.write_text(spark, f"{folder}/{PENDING}/plan.json", json.dumps(plan))
    finish_rewrite(spark, folder)


def finish_rewrite(spark: SparkSession, folder: str) -> bool:
    """Complete a replacement that was planned; True when there was one."""
    pending = f"{folder.rstrip('/')}/{PENDING}"
    text = fs.read_text(spark, f"{pending}/plan.json")
    if not text:
        return False
    plan = json.loads(text)
    stamp_column, partition_columns = plan["stamp_column"], plan["partition_columns"]
    schema = T.StructType.fromJson(json.loads(plan["schema"]))
    kept = spark.read.schema(schema).parquet(f"{pending}/rows").select(*schema.names)

    def write_one(stamp: str) -> None:
        rows = with_exact_copies(kept.where(F.col(stamp_column) == F.lit(stamp)).drop(stamp_column),
                                 partition_columns)
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .option("maxRecordsPerFile", str(MAX_RECORDS_PER_FILE)).partitionBy(*partition_columns)
         .parquet(f"{folder.rstrip('/')}/{stamp_column}={stamp}"))

    with ThreadPoolExecutor(max_workers=PARALLEL_BATCHES) as pool:
        list(pool.map(write_one, plan["stamps"]))
    fs.write_text(spark, f"{pending}/plan.json", "")
    # The copy has served; leave no rows behind in it.
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{pending}/rows")
    return True
