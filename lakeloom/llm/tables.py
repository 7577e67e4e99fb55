"""Reading the corpus tables and storing intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.session import new_work_dir

# What separates words: blanks and ASCII control spaces.
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
# Whether a query's shuffle files go when it ends, not when its plan is collected as garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# How many bytes of rows a Python function is handed at once.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str, batch_bytes: int | None = None) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then neither recompute it nor depend on executors that may
    be lost.  What was shuffled for it is freed at once.  ``batch_bytes`` bounds
    the batches that Python functions get meanwhile, which executors hold twice.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    settings = {FREE_SHUFFLES: "true"} | ({BATCH_BYTES: str(batch_bytes)} if batch_bytes else {})
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_PATTERN), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often it is used."""
    return F.transform(F.array(value), body)[0]
