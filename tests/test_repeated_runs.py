"""Runs that repeat, stop or arrive late neither lose nor double a row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeloom.functions.parsing import is_json_object, json_row_count_expr
from lakeloom.operators.watermarks import watermark_open
from lakeloom.plans.config import TableSpec
from lakeloom.plans.transform import run_transform
from lakeloom.session import new_work_dir
from lakeloom.sinks.views import ViewStore
from lakeloom.sources.lake import read_raw
from lakeloom.streaming.jobs import table_stream

SPEC = TableSpec("shop", "postgres", "shop", "5432", "sales", None, None, None, None, None, "PE",
                 "id", "LongType", "0", "-1", False, ())


class Rows:
    """A source of the ids from 1 to ``last``."""

    def __init__(self, last: int):
        self.last = last

    def read(self, spark, spec, *_):
        return spark.range(1, self.last + 1)


def test_added_column_is_read(spark):
    path = new_work_dir(spark, "added")
    spark.range(1).write.parquet(f"{path}/jdbc_extract_time=2024-07-01_00-00-00")
    spark.range(1, 2).withColumn("more", F.lit("x")).write.parquet(f"{path}/jdbc_extract_time=2024-07-02_00-00-00")
    assert {r["id"]: r["more"] for r in read_raw(spark, path).collect()} == {0: None, 1: "x"}


def test_refresh_takes_in_a_backfilled_batch(spark):
    root = new_work_dir(spark, "backfilled")

    def batch(keys, stamp):
        return spark.createDataFrame([(k, stamp) for k in keys], "id long, jdbc_extract_time string")

    late = batch([1, 2], "2024-07-02_00-00-00")
    run_transform(spark, late, root, ["id"], "2024-07-03 00:00:00")
    run_transform(spark, late.union(batch([2, 3], "2024-07-01_00-00-00")), root, ["id"], "2024-07-04 00:00:00")
    view = {r["id"]: r["jdbc_extract_time"][:10] for r in ViewStore(spark, root).read().collect()}
    assert view == {1: "2024-07-02", 2: "2024-07-02", 3: "2024-07-01"}


def test_float_mark_equals_its_own_text(spark):
    rows = spark.sql("SELECT CAST(x AS float) AS mark FROM VALUES (0.1), (0.7) AS t(x)")
    assert watermark_open(rows, "mark", "FloatType", "0.7").count() == 0


def test_only_one_whole_object_is_json(spark):
    texts = ['{"row_count": 5}', '{"row_count": 5}]', '{"row_count": 5}] x', '{"row_count": 5}}', '{"row_count": 5} x', "[]", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(is_json_object(F.col("t")), json_row_count_expr(F.col("t")))
    assert [tuple(r) for r in rows.collect()] == [(True, 5)] + [(False, None)] * 6


@pytest.mark.parametrize("parts", [1, 3])
def test_stream_reads_a_file_or_a_folder(spark, tmp_path, parts):
    rows = spark.range(30).repartition(parts)
    if parts > 1:
        rows.write.parquet(f"{tmp_path}/sales.parquet")
    else:
        rows.toPandas().to_parquet(tmp_path / "sales.parquet")
        rows.toPandas().to_parquet(tmp_path / "sales_old.parquet")
    query = (table_stream(spark, str(tmp_path), "sales").writeStream.format("memory").queryName(f"read_{parts}")
             .option("checkpointLocation", f"{tmp_path}/log").trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table(f"read_{parts}").count() == 30
