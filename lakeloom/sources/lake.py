"""Lake reads: the raw zone, declared schemas and batch date ranges.

The raw zone of a table is Parquet partitioned by batch stamp, then by
user columns.  User partition columns are restored from the exact copies
the writer keeps in the data files, so ``""`` stays distinct from NULL and
``"007"`` stays text.  Filters on the stamp column are partition filters, so
folders of other batches are never listed or opened.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.functions.typemap import parse_spark_type, spark_type_name
from lakeloom.functions.widening import conform, merged_schema
from lakeloom.sinks import fs
from lakeloom.sources.schemas import landed_schemas

ALL_BATCHES = "*"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


EXACT_PREFIX = "__src_"


def restore_exact(df: DataFrame) -> DataFrame:
    """Replace folder-derived partition columns by their exact data-file copies."""
    copies = [c for c in df.columns if c.startswith(EXACT_PREFIX)]
    if not copies:
        return df
    originals = {c[len(EXACT_PREFIX):] for c in copies}
    out = []
    for c in df.columns:
        if c in originals:
            continue
        if c.startswith(EXACT_PREFIX):
            out.append(F.col(f"`{c}`").alias(c[len(EXACT_PREFIX):]))
        else:
            out.append(F.col(f"`{c}`"))
    return df.select(*out)


def read_raw(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """All raw batches under ``path`` with partition columns restored exactly.

    Partition columns come back in their source position with their source
    values; the batch stamp comes last.  Batches may differ in their columns: one
    that only some have is NULL in the others, and one whose type changed has
    the type that holds every value.  ``schema``, when given, fixes the column
    types (and order) of the result.
    """
    path = path.rstrip("/")
    df = restore_exact(read_batches(spark, path))
    return df if schema is None else conform(df, schema)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All batches as stored: exact copies and folder values of partition columns side by side."""
    reader = spark.read.option("basePath", path)
    landed = landed_schemas(spark, path)
    if not landed:
        return reader.option("mergeSchema", "true").parquet(path)
    merged = merged_schema(landed)
    became_text = [f.name for f in merged.fields if isinstance(f.dataType, T.StringType)
                   and any(f.name in s.names and s[f.name].dataType != f.dataType for s in landed)]
    if not became_text:
        # The Parquet reader itself widens numbers, decimals and dates: one scan.
        return reader.schema(merged).parquet(path)
    # Only a cast turns a number into text: read the batches of each schema apart.
    names = [name for name in fs.list_dirs(spark, path) if "=" in name]
    with ThreadPoolExecutor(max_workers=16) as pool:
        found = pool.map(lambda name: _file_schema(spark, f"{path}/{name}"), names)
        folders: dict[str, list[str]] = {}
        for name, batch_schema in zip(names, found):
            if batch_schema is not None:
                folders.setdefault(batch_schema.json(), []).append(f"{path}/{name}")
    parts = [reader.schema(T.StructType.fromJson(json.loads(text))).parquet(*batch) for text, batch in folders.items()]
    whole = merged_schema([merged, *[part.schema for part in parts]])
    whole = T.StructType([f for f in whole.fields if f.name in merged.names]
                         + [f for f in whole.fields if f.name not in merged.names])
    return reduce(DataFrame.unionByName, [conform(part, whole) for part in parts])


def _file_schema(spark: SparkSession, batch_dir: str) -> T.StructType | None:
    """The columns in the data files of one batch, None without files."""
    if not fs.has_data_files(spark, batch_dir):
        return None
    return spark.read.option("recursiveFileLookup", "true").parquet(batch_dir).schema


def declared_columns(declared: Mapping[str, str], db_engine: str) -> list[tuple[str, str]]:
    """``[(column, spark_type)]`` of a ``{column: source_type}`` declaration."""
    return [(name, spark_type_name(db_engine, source_type)) for name, source_type in declared.items()]


def _cast_expr(name: str, spark_type: str, present: set[str], safe: bool) -> Column:
    if name not in present:
        return F.lit(None).cast(spark_type).alias(name)
    col = F.col(f"`{name}`")
    return (col.try_cast(spark_type) if safe else col.cast(spark_type)).alias(name)


def apply_declared_schema(df: DataFrame, declared: Mapping[str, str], db_engine: str,
                          keep: tuple[str, ...] = (), safe: bool = False) -> DataFrame:
    """Cast declared columns, add absent ones as NULL, drop the rest.

    Casting is explicit (a reader schema does not convert Parquet types), and
    strict by default: a non-NULL value that cannot be cast fails the read.
    ``safe=True`` turns such values into NULL instead.  Columns in ``keep``
    (batch stamp, partition columns) pass through unchanged.
    """
    present = set(df.columns)
    cols = [_cast_expr(n, t, present, safe) for n, t in declared_columns(declared, db_engine)]
    cols += [F.col(f"`{k}`") for k in keep if k in present and k not in declared]
    return df.select(*cols)


def parse_date_range(date_range: str | None) -> tuple[dt.date, dt.date] | None:
    """``"start,end"`` (inclusive dates) or ``"*"``/None for every batch."""
    if date_range is None or date_range.strip() in ("", ALL_BATCHES):
        return None
    start, end = (p.strip() for p in date_range.split(","))
    return dt.date.fromisoformat(start), dt.date.fromisoformat(end)


def batch_date_condition(stamp_column: str, date_range: str | None) -> Column | None:
    """Batches whose stamp date (first 10 characters) lies in the range.

    Written as a text range on the stamp itself, which Spark can use as a
    partition filter and against Parquet statistics, plus the exact
    date-prefix test for any stamp the range alone would misjudge.
    """
    bounds = parse_date_range(date_range)
    if bounds is None:
        return None
    start, end = bounds
    c = F.col(stamp_column)
    after_end = (end + dt.timedelta(days=1)).isoformat()
    prefix = F.substring(c, 1, 10)
    return ((c >= F.lit(start.isoformat())) & (c < F.lit(after_end))
            & (prefix >= F.lit(start.isoformat())) & (prefix <= F.lit(end.isoformat())))


def batch_date_range(df: DataFrame, date_range: str | None, stamp_column: str = "jdbc_extract_time") -> DataFrame:
    """Keep only batches whose extract date lies in ``date_range``."""
    cond = batch_date_condition(stamp_column, date_range)
    return df if cond is None else df.where(cond)


__all__ = [
    "read_table", "read_raw", "apply_declared_schema", "declared_columns", "batch_date_range",
    "batch_date_condition", "parse_date_range", "parse_spark_type",
]
