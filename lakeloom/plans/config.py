"""Source configuration: flattening, run requests, validation, extract plans.

A source configuration row describes one database (engine, port, name,
secret), its ``default_arguments`` and a list of table entries.  Table
settings fall back to the defaults of the same name only when they are
NULL: a setting written as ``0``, ``false`` or empty is a real setting and
wins.  Everything here is a Spark expression over the configuration table,
so thousands of sources validate in one job.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.parsing import csv_list_expr, flag_expr, int_or_null
from lakeloom.operators.watermarks import EXTRACT_TYPES, MARK_TYPES, OPEN_MARK

# Settings a table entry may inherit from the source's default_arguments.
DEFAULTED_SETTINGS = ("num_partitions", "fetchsize", "extract_type", "repartition_dataframe")
SUPPORTED_SOURCE_TYPES = ("jdbc",)
SUPPORTED_ENGINES = ("postgres", "mysql")

FLAT_COLUMNS = [
    "source_name", "db_engine", "db_name", "db_port", "table_name", "partition_column", "lower_bound",
    "upper_bound", "num_partitions", "fetchsize", "extract_type", "hwm_col_name", "hwm_column_type",
    "lwm_value", "hwm_value", "repartition_dataframe", "extract_s3_partitions",
]


def _setting(name: str) -> Column:
    table_value = F.col("t").getField(name)
    if name in DEFAULTED_SETTINGS:
        return F.coalesce(table_value, F.col("default_arguments").getField(name))
    return table_value


def _open_as_null(text: Column) -> Column:
    return F.when(text == F.lit(OPEN_MARK), F.lit(None).cast("string")).otherwise(text)


def table_entries(configs: DataFrame) -> DataFrame:
    """One row per table entry with the source columns and the raw entry ``t``."""
    return configs.select("source_name", "source_type", "db_engine", "db_name", "db_port",
                          "default_arguments", F.explode("tables").alias("t"))


def flatten_config(configs: DataFrame) -> DataFrame:
    """One typed settings row per table entry of every source."""
    entries = table_entries(configs)
    return entries.select(
        "source_name", "db_engine", "db_name", "db_port",
        F.col("t.table_name").alias("table_name"),
        _setting("partition_column").alias("partition_column"),
        _setting("lower_bound").alias("lower_bound"),
        _setting("upper_bound").alias("upper_bound"),
        int_or_null(_setting("num_partitions")).alias("num_partitions"),
        int_or_null(_setting("fetchsize")).alias("fetchsize"),
        _setting("extract_type").alias("extract_type"),
        _setting("hwm_col_name").alias("hwm_col_name"),
        _setting("hwm_column_type").alias("hwm_column_type"),
        _setting("lwm_value").alias("lwm_value"),
        _open_as_null(_setting("hwm_value")).alias("hwm_value"),
        flag_expr(_setting("repartition_dataframe")).alias("repartition_dataframe"),
        csv_list_expr(_setting("extract_s3_partitions")).alias("extract_s3_partitions"),
    )


def parse_request(extract_tables: str | Iterable[str]) -> list[str] | None:
    """Table names a run request selects; None means every table (``*``)."""
    items = [extract_tables] if isinstance(extract_tables, str) else list(extract_tables)
    names: list[str] = []
    for item in items:
        for part in str(item).split(","):
            part = part.strip()
            if part == "*":
                return None
            if part and part not in names:
                names.append(part)
    return names


def run_request_tables(configs: DataFrame, source_name: str, extract_tables: str | Iterable[str]) -> DataFrame:
    """The configured tables of ``source_name`` that a run request selects.

    Names match whole and case-sensitively; unknown names select nothing.
    """
    names = parse_request(extract_tables)
    entries = table_entries(configs.where(F.col("source_name") == source_name))
    if names is not None:
        entries = entries.where(F.col("t.table_name").isin(names))
    return entries.select("source_name", F.col("t.table_name").alias("table_name"))


def config_problems(configs: DataFrame) -> DataFrame:
    """Every configuration entry a run would reject, with a fixed reason."""
    sources = configs.select(
        "source_name", F.lit(None).cast("string").alias("table_name"),
        F.array(
            F.when(~F.coalesce(F.col("source_type").isin(*SUPPORTED_SOURCE_TYPES), F.lit(False)),
                   F.lit("source_type")),
            F.when(~F.coalesce(F.col("db_engine").isin(*SUPPORTED_ENGINES), F.lit(False)),
                   F.lit("db_engine")),
        ).alias("reasons"))
    entries = table_entries(configs)
    extract_type = _setting("extract_type")
    mark_name = _setting("hwm_col_name")
    tables = entries.select(
        "source_name", F.col("t.table_name").alias("table_name"),
        F.array(
            F.when(~F.coalesce(extract_type.isin(*EXTRACT_TYPES), F.lit(False)), F.lit("extract_type")),
            F.when(~F.coalesce(_setting("hwm_column_type").isin(*MARK_TYPES), F.lit(False)),
                   F.lit("hwm_column_type")),
            F.when(F.coalesce(extract_type == F.lit("PE"), F.lit(False))
                   & (mark_name.isNull() | (F.trim(mark_name) == F.lit(""))), F.lit("hwm_col_name")),
        ).alias("reasons"))
    both = sources.unionByName(tables)
    return (both.select("source_name", "table_name", F.explode(F.filter("reasons", lambda r: r.isNotNull()))
                        .alias("reason")))


def extract_plan(configs: DataFrame, latest_state: DataFrame) -> DataFrame:
    """Extract type and interval each valid table's next run reads.

    ``latest_state`` is :func:`lakeloom.plans.runlog.latest_state` of the run
    log.  FE uses the configured marks; PE resumes from the source's latest
    log row (N or Y alike) when there is one.
    """
    flat = flatten_config(configs).where(
        F.col("extract_type").isin(*EXTRACT_TYPES) & F.col("hwm_column_type").isin(*MARK_TYPES))
    flat = flat.withColumn("source", F.concat_ws(".", "db_name", "table_name"))
    state = latest_state.select(F.col("source"), F.col("lwm_value").alias("log_lwm"),
                                F.col("hwm_value").alias("log_hwm"), F.lit(True).alias("has_log"))
    joined = flat.join(state, "source", "left")
    from_log = (F.col("extract_type") == "PE") & F.coalesce(F.col("has_log"), F.lit(False))
    return joined.select(
        "source_name", "table_name", "source", "extract_type", "hwm_col_name", "hwm_column_type",
        F.when(from_log, F.col("log_lwm")).otherwise(F.col("lwm_value")).alias("lwm_value"),
        F.when(from_log, F.col("log_hwm")).otherwise(F.col("hwm_value")).alias("hwm_value"),
        from_log.alias("from_log"))


@dataclass(frozen=True)
class TableSpec:
    """The flattened settings of one table entry, on the driver."""

    source_name: str
    db_engine: str
    db_name: str
    db_port: str | None
    table_name: str
    partition_column: str | None
    lower_bound: str | None
    upper_bound: str | None
    num_partitions: int | None
    fetchsize: int | None
    extract_type: str | None
    hwm_col_name: str | None
    hwm_column_type: str | None
    lwm_value: str | None
    hwm_value: str | None
    repartition_dataframe: bool | None
    extract_s3_partitions: tuple[str, ...]

    @property
    def source(self) -> str:
        """Run-log identity: ``<db_name>.<table_name>``."""
        return f"{self.db_name}.{self.table_name}"

    @property
    def short_name(self) -> str:
        return self.table_name.split(".")[-1]

    @classmethod
    def from_row(cls, row) -> "TableSpec":
        d = row.asDict()
        d["extract_s3_partitions"] = tuple(d.get("extract_s3_partitions") or ())
        return cls(**{f.name: d.get(f.name) for f in fields(cls)})


def table_specs(configs: DataFrame, source_name: str,
                extract_tables: str | Iterable[str] = "*") -> list[TableSpec]:
    """Specs of the tables a run request selects (one small row per table)."""
    names = parse_request(extract_tables)
    flat = flatten_config(configs.where(F.col("source_name") == source_name))
    if names is not None:
        flat = flat.where(F.col("table_name").isin(names))
    return [TableSpec.from_row(r) for r in flat.collect()]


def transform_entries(configs: DataFrame, source_name: str) -> dict[str, dict]:
    """Transform settings per table name of one source."""
    rows = (configs.where(F.col("source_name") == source_name)
            .select(F.explode_outer("transform_tables").alias("x")).where(F.col("x").isNotNull())
            .select("x.*").collect())
    return {r.table_name: r.asDict() for r in rows}
