"""Raw-zone writes: one stamped batch per extract run.

Layout: ``<table_dir>/<stamp_column>=<stamp>/<col>=<value>/part-*.parquet``.

* A full extract or reingest overwrites the whole table folder: afterwards
  it holds exactly the new batch.
* An incremental extract writes only its own batch folder, overwriting it.
  A retry after a crash reuses the crashed batch's stamp, so its files are
  replaced instead of landing a second copy.

Counts and the greatest mark value are collected with ``observe`` while the
batch is written, so the source is read once per run and the metrics
describe exactly the rows that landed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.session import unique_name
from lakeloom.sources.schemas import adopt_zone, remember_schema

# Upper bound on rows per output file; keeps files of a hot partition splittable.
MAX_RECORDS_PER_FILE = 5_000_000
# Write tasks per partition folder: each folder gets at most this many files
# from one write, while a folder holding most rows still spreads over tasks.
SALT_BUCKETS = 8
# Data-file copy of a partition column's exact value (see with_exact_copies).
EXACT_PREFIX = "__src_"


def with_exact_copies(df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    """Keep an exact copy of each user partition column inside the data files.

    A folder name cannot tell an empty string from NULL, and ``007`` reads
    back as a number; the copy (written in the column's own position) keeps
    the value and type, while the folder still drives partition pruning.
    :func:`lakeloom.sources.lake.read_raw` swaps the copies back in.
    """
    if not partition_columns:
        return df
    cols = [F.col(f"`{c}`").alias(f"{EXACT_PREFIX}{c}") if c in partition_columns else F.col(f"`{c}`")
            for c in df.columns]
    return df.select(*cols, *[F.col(f"`{c}`") for c in partition_columns])


def data_schema(df: DataFrame, folder_columns: Sequence[str]) -> T.StructType:
    """The columns that a write partitioned by ``folder_columns`` puts into its files."""
    return T.StructType([f for f in df.schema.fields if f.name not in folder_columns])


@dataclass(frozen=True)
class BatchMetrics:
    row_count: int
    max_mark: str | None


def rebalanced(df: DataFrame, columns: Sequence[str], salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Rebalance by ``columns`` plus a deterministic salt.

    The salt (a hash of the whole row, so a retried task routes every row the
    same way) spreads one folder's rows over up to ``salt_buckets`` tasks;
    AQE then coalesces small pieces and splits large ones.  Without columns
    the rows are simply rebalanced by size.  Writes that already span many
    folders (several batches at once) pass ``salt_buckets=1``: their folders
    spread the work, and a salt would only multiply the files.
    """
    cols = [c for c in columns if c in df.columns]
    if not cols:
        return df.hint("rebalance")
    if salt_buckets <= 1:
        return df.hint("rebalance", *cols)
    salt = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(salt_buckets))
    return df.withColumn("__salt", salt).hint("rebalance", *cols, "__salt").drop("__salt")


def write_batch(df: DataFrame, table_dir: str, stamp_column: str, stamp: str,
                partition_columns: Sequence[str] = (), replace_table: bool = False,
                mark_column: str | None = None, rebalance: bool = True,
                prepare: Callable[[DataFrame], DataFrame] | None = None) -> BatchMetrics:
    """Write one batch and return what landed.

    ``prepare`` turns the rows into the stored batch (adds the stamp, which
    must equal ``stamp``, and the hash).  With ``rebalance`` the rows are
    first rebalanced, by the partition columns when there are any: one
    shuffle after which AQE sizes the write tasks, splitting a hot value (one
    region with a third of all rows) or a skewed read range across tasks, so
    ``prepare`` (hashing is the costly part) and the write run in parallel
    and each task writes few folders.
    """
    table_dir = table_dir.rstrip("/")
    if rebalance:
        df = rebalanced(df, partition_columns)
    if prepare is not None:
        df = prepare(df)
    partition_columns = [c for c in partition_columns if c in df.columns and c != stamp_column]
    observation = Observation(unique_name(f"batch_{stamp_column}_{stamp}"))
    metrics: list[Column] = [F.count(F.lit(1)).alias("row_count")]
    if mark_column:
        metrics.append(F.max(F.col(mark_column)).cast("string").alias("max_mark"))
    observed = with_exact_copies(df.observe(observation, *metrics), partition_columns)
    spark = df.sparkSession
    if not replace_table:
        adopt_zone(spark, table_dir)
    # Static, whatever the session says: what was there before must not stay.
    writer_opts = {"maxRecordsPerFile": str(MAX_RECORDS_PER_FILE), "partitionOverwriteMode": "static"}
    if replace_table:
        (observed.write.mode("overwrite").options(**writer_opts)
         .partitionBy(stamp_column, *partition_columns).parquet(table_dir))
    else:
        target = f"{table_dir}/{stamp_column}={stamp}"
        (observed.drop(stamp_column).write.mode("overwrite").options(**writer_opts)
         .partitionBy(*partition_columns).parquet(target))
    remember_schema(spark, table_dir, data_schema(observed, [stamp_column, *partition_columns]))
    got = observation.get
    return BatchMetrics(int(got.get("row_count", 0)), got.get("max_mark"))


def compact_raw(raw: DataFrame, out_dir: str, stamp_column: str, partition_columns: Sequence[str] = ()) -> None:
    """Rewrite a raw zone into ``out_dir`` with few, well-sized files per folder.

    ``raw`` is the zone as read by :func:`lakeloom.sources.lake.read_raw`.  The
    rows are rebalanced by the partition folders (AQE sizes the tasks and
    splits a hot folder), so each folder gets a handful of files instead of
    one per micro-batch or per chunk.  The result is written to a new folder:
    nothing is deleted, and switching readers to it is the caller's choice.
    """
    cols = [stamp_column, *[c for c in partition_columns if c in raw.columns and c != stamp_column]]
    data = with_exact_copies(rebalanced(raw, cols, salt_buckets=1), cols[1:])
    (data.write.mode("errorifexists").option("maxRecordsPerFile", str(MAX_RECORDS_PER_FILE))
     .partitionBy(*cols).parquet(out_dir))
    remember_schema(raw.sparkSession, out_dir, data_schema(data, cols))
