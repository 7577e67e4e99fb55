"""Catalog registration: make lake folders queryable by name in Spark SQL."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def sql_table_name(db_name: str, table: str, suffix: str | None = None) -> str:
    """``<db>_<table>[_<suffix>]`` with dots turned to ``_``, lower-cased."""
    name = f"{db_name}_{table}" + (f"_{suffix}" if suffix else "")
    return re.sub(r"[^0-9a-zA-Z_]", "_", name.replace(".", "_")).lower()


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_table(spark: SparkSession, name: str, path: str, schema: T.StructType,
                   partition_columns: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Create (or re-point) table ``name`` over the Parquet folder ``path``.

    Partition folders already on disk are discovered immediately
    (``recoverPartitions``); registering again replaces the definition and
    is harmless.  Partition columns are listed last, as Spark reads them.
    """
    data = T.StructType([f for f in schema.fields if f.name not in partition_columns])
    parts = T.StructType([schema[c] for c in partition_columns])
    columns = _ddl(T.StructType(data.fields + parts.fields))
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    partition_clause = (f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_columns)})"
                        if partition_columns else "")
    escaped = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE `{name}` ({columns}) USING parquet {partition_clause} LOCATION '{escaped}'")
    if partition_columns:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def register_view(spark: SparkSession, name: str, path: str) -> DataFrame:
    """A temporary view over a snapshot folder, for session-scoped use."""
    df = spark.read.parquet(path)
    df.createOrReplaceTempView(name)
    return df
