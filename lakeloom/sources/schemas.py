"""The schemas that a raw zone's batches were landed with.

Each distinct schema is kept once, as one small file under
``<table_dir>/_schemas``, so a reader knows every column of a zone with
thousands of batches without opening their files.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from lakeloom.sinks import fs

SCHEMAS = "_schemas"
_ENTRY = "schema-"  # then the position in landing order and a digest


def landed_schemas(spark: SparkSession, table_dir: str) -> list[T.StructType]:
    """Every distinct schema landed in the zone, oldest first."""
    folder = f"{table_dir.rstrip('/')}/{SCHEMAS}"
    return [T.StructType.fromJson(json.loads(fs.read_text(spark, f"{folder}/{name}")))
            for name in fs.list_files(spark, folder)]


def remember_schema(spark: SparkSession, table_dir: str, schema: T.StructType) -> None:
    """Keep the schema of a landed batch's data files, unless it is known."""
    plain = T.StructType([T.StructField(f.name, f.dataType) for f in schema.fields])
    text = plain.json()
    digest = hashlib.sha256(text.encode()).hexdigest()[:16]
    folder = f"{table_dir.rstrip('/')}/{SCHEMAS}"
    known = fs.list_files(spark, folder)
    if not any(name.endswith(f"{digest}.json") for name in known):
        fs.write_text(spark, f"{folder}/{_ENTRY}{len(known):06d}-{digest}.json", text)


def adopt_zone(spark: SparkSession, table_dir: str) -> None:
    """Before the first batch that keeps its schema: keep that of the batches already there."""
    if not fs.exists(spark, f"{table_dir}/{SCHEMAS}") and fs.has_data_files(spark, table_dir):
        found = spark.read.option("basePath", table_dir).option("mergeSchema", "true").parquet(table_dir)
        folders = {name.split("=")[0] for name in fs.list_dirs(spark, table_dir) if "=" in name}
        remember_schema(spark, table_dir, T.StructType([f for f in found.schema.fields if f.name not in folders]))
