"""Source configuration files: one YAML file (or dictionary) per source database.

A file names the source, its ``extract`` settings (connection, ``default_arguments``
and a mapping ``tables`` from table name to settings) and, optionally, a
``transform`` section with a mapping ``tables`` of its own::

    source_name: shop
    source_type: jdbc
    extract:
      db_engine: postgres
      db_name: shop
      default_arguments: {extract_type: FE, num_partitions: 4}
      tables:
        public.orders: {extract_type: PE, lwm_value: 0}
    transform:
      tables:
        public.orders: {record_key: order_id}

A file that no run could use is refused with a reason; the others still count.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PLAN_SCHEMA = """source_name string, table_name string, extract_type string, num_partitions string, lwm_value string,
    hwm_value string, run_transform boolean, record_key string, partition_key array<string>, raw_path string"""


class ConfigRefused(ValueError):
    """A configuration that no run could use."""


def parse_config(text: str) -> dict:
    """The dictionary in a configuration file; without a YAML reader, only JSON syntax is understood."""
    try:
        from yaml import YAMLError, safe_load
    except ImportError:
        YAMLError, safe_load = ValueError, json.loads
    try:
        config = safe_load(text)
    except YAMLError as exc:
        raise ConfigRefused(f"unreadable: {exc}".splitlines()[0]) from exc
    if not isinstance(config, dict):
        raise ConfigRefused("not a mapping")
    return config


def _text(value: object) -> str | None:
    """A setting as text, however it was written: ``4`` and ``'4'`` are the same."""
    if value is None or isinstance(value, str):
        return value
    return str(value).lower() if isinstance(value, bool) else str(value)


def _section(parent: Mapping, name: str) -> Mapping:
    section = parent.get(name) or {}
    if not isinstance(section, Mapping):
        raise ConfigRefused(f"{name} is not a mapping")
    return section


def planned_tables(config: Mapping) -> list[dict]:
    """The runs that one configuration asks for, a row per table under ``extract``."""
    if config.get("source_type") != "jdbc":
        raise ConfigRefused(f"source_type {config.get('source_type')!r} is not supported")
    extract = _section(config, "extract")
    if not config.get("source_name") or not extract.get("db_name"):
        raise ConfigRefused("source_name and db_name are needed")
    defaults = _section(extract, "default_arguments")
    transforms = _section(_section(config, "transform"), "tables")
    tables = _section(extract, "tables")
    rows = []
    for name in tables:
        settings = _section(tables, name)
        transform = _section(transforms, name)
        keys = transform.get("partition_key")
        rows.append({
            "source_name": _text(config["source_name"]), "table_name": _text(name),
            "extract_type": _text(settings.get("extract_type", defaults.get("extract_type"))),
            "num_partitions": _text(settings.get("num_partitions", defaults.get("num_partitions"))),
            "lwm_value": _text(settings.get("lwm_value")), "hwm_value": _text(settings.get("hwm_value")),
            "run_transform": "transform" in config, "record_key": _text(transform.get("record_key")),
            "partition_key": [keys] if isinstance(keys, str) else keys,
            "raw_path": f"{config['source_name']}/{extract['db_name']}/{str(name).replace('.', '/')}/"})
    return rows


def plan_of_dictionaries(spark: SparkSession, configs: Iterable[Mapping]) -> DataFrame:
    """The run plan of configurations at hand; raises :class:`ConfigRefused` at the first unusable one."""
    return spark.createDataFrame([row for config in configs for row in planned_tables(config)], PLAN_SCHEMA)


def read_config_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file of a folder, read one by one: its planned tables, or why it was refused.

    A row per file: ``path``, ``tables`` (NULL when refused) and ``refused`` (NULL when accepted).
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, text in zip(batch["path"], batch["value"]):
                try:
                    out.append((path, planned_tables(parse_config(text)), None))
                except ConfigRefused as exc:
                    out.append((path, None, str(exc)))
            yield pd.DataFrame(out, columns=["path", "tables", "refused"])

    row = ", ".join(f"{name}: {dtype}" for name, dtype in (c.split() for c in PLAN_SCHEMA.split(",")))
    files = spark.read.text(folder, wholetext=True).select(F.col("_metadata.file_path").alias("path"), "value")
    return files.mapInPandas(read, f"path string, tables array<struct<{row}>>, refused string")


def run_plan(files: DataFrame) -> DataFrame:
    """One row per table that the accepted files configure."""
    return files.select(F.inline("tables"))


def refused_files(files: DataFrame) -> DataFrame:
    """The refused files with their reasons."""
    return files.where(F.col("refused").isNotNull()).select("path", "refused")
