"""As-of joins with very common keys, configuration files, time ranges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeloom.operators.asof import as_of_join
from lakeloom.plans.config_files import (ConfigRefused, parse_config, plan_of_dictionaries, planned_tables,
                                         read_config_files, refused_files, run_plan)
from lakeloom.session import new_work_dir
from lakeloom.sinks import fs


def test_as_of_join_against_plain_python(spark):
    versions = [(1, "2024-01-02_00-00-00", "a"), (1, "2024-01-02_00-00-00", "a"), (1, "2024-01-04_12-30-00", None),
                (2, "2024-01-03_00-00-00", "b"), (None, "2024-01-01_00-00-00", "nobody")]
    sales = [(i, key, dt.datetime(2024, 1, 1) + dt.timedelta(hours=6 * (i % 20)))
             for i, key in enumerate([1] * 400 + [2] * 5 + [3] * 5 + [None] * 40)]
    sales.append((1000, 1, dt.datetime(2024, 1, 4, 12, 30)))  # exactly at a version's time
    got = as_of_join(spark.createDataFrame(sales, "sale int, k int, at timestamp_ntz"),
                     spark.createDataFrame(versions, "k int, stamp string, name string"), "k", "at", "stamp", ["name"])
    expected = []
    for sale, key, at in sales:
        known = [v for v in versions if key is not None and v[0] == key and v[1] <= at.strftime("%Y-%m-%d_%H-%M-%S")]
        newest = max(known, key=lambda v: v[1]) if known else (None, None, None)
        expected.append((sale, key, at, newest[2], newest[1]))
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)


def test_one_common_key_is_spread_over_tasks(spark):
    events = spark.range(20_000).select(F.lit(1).alias("k"), "id", F.lit("2024-02-01").cast("timestamp_ntz").alias("at"))
    versions = spark.createDataFrame([(1, "2024-01-02_00-00-00", "a")], "k int, stamp string, name string")
    with_settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in with_settings}
    try:
        for name, value in with_settings.items():
            spark.conf.set(name, value)
        joined = as_of_join(events, versions, "k", "at", "stamp", ["name"])
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 20_000 and max(sizes) < 10_000


CONFIG = {
    "source_name": "shop", "source_type": "jdbc",
    "extract": {"db_name": "shop_db", "default_arguments": {"extract_type": "FE", "num_partitions": "4"},
                "tables": {"public.orders": {"extract_type": "PE", "num_partitions": 0, "lwm_value": "7"}, "notes": None}},
    "transform": {"tables": {"public.orders": {"record_key": "order_id", "partition_key": ["a", "b"]}}}}


def test_files_and_dictionaries_give_the_same_plan(spark):
    folder = new_work_dir(spark, "config-files")
    text = """
source_name: shop
source_type: jdbc
extract:
  db_name: shop_db
  default_arguments: {extract_type: FE, num_partitions: '4'}
  tables:
    public.orders: {extract_type: PE, num_partitions: 0, lwm_value: '7'}
    notes:
transform:
  tables:
    public.orders:
      record_key: order_id
      partition_key: [a, b]
"""
    for name, content in {"shop": text, "api": "source_type: api", "broken": "a: [", "list": "- 1"}.items():
        fs.write_text(spark, f"{folder}/{name}.yml", content)
    files = read_config_files(spark, folder)
    from_dictionary = sorted(map(tuple, plan_of_dictionaries(spark, [CONFIG]).collect()))
    assert sorted(map(tuple, run_plan(files).collect())) == from_dictionary
    assert from_dictionary == [
        ("shop", "notes", "FE", "4", None, None, True, None, None, "shop/shop_db/notes/"),
        ("shop", "public.orders", "PE", "0", "7", None, True, "order_id", ["a", "b"], "shop/shop_db/public/orders/")]
    reasons = {r.path.rsplit("/", 1)[-1]: r.refused for r in refused_files(files).collect()}
    assert set(reasons) == {"api.yml", "broken.yml", "list.yml"}
    assert "api" in reasons["api.yml"] and reasons["broken.yml"].startswith("unreadable")


def test_unusable_configurations_are_refused():
    for config in ({}, {"source_type": "JDBC"}, {"source_type": "jdbc"}, CONFIG | {"extract": ["x"]}):
        with pytest.raises(ConfigRefused):
            planned_tables(config)
    with pytest.raises(ConfigRefused):
        parse_config("just text")
