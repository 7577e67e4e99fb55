"""The load zone: finished tables for applications and analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeloom.sinks.raw import MAX_RECORDS_PER_FILE


def write_load_table(df: DataFrame, lake_root: str, name: str) -> DataFrame:
    """Write ``df`` as ``<lake_root>/load/<name>``, replacing its earlier content; returns the stored table.

    ``df`` must not be read from the table it replaces.
    """
    path = f"{lake_root.rstrip('/')}/load/{name}"
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .option("maxRecordsPerFile", str(MAX_RECORDS_PER_FILE)).parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path)
