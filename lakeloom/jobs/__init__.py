"""Ready-made jobs over a folder of tables.

Each job takes a ``SparkSession`` and the folder holding the tables as
``<name>.parquet`` (the operational tables, the raw zone, the run log, the
source configuration and catalog) and returns a DataFrame.  Jobs that land
data write under a fresh folder inside the session's shared checkpoint
folder and return what they landed, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloom.sources.lake import read_table

# The operational database the shipped configuration describes.
SOURCE_NAME = "retail_core"
DB_ENGINE = "postgres"
# Default run time of jobs that stamp batches.
DEFAULT_RUN_TIME = "2024-07-01 13:05:09"

CUSTOMER_COLUMNS = ["customer_id", "full_name", "email", "customer_segment", "account_type", "country_code",
                    "created_at", "updated_at", "is_active", "credit_limit", "notes"]
STAMP = "jdbc_extract_time"


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).purchases``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)
