"""Raw zones whose columns change, batches replaced in place, keys erased."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeloom.functions.hashing import add_row_hash
from lakeloom.plans.retention import erase_from_view, erase_missing_keys, expire_batches
from lakeloom.plans.transform import read_view, run_transform
from lakeloom.session import new_work_dir
from lakeloom.sinks import rewrite
from lakeloom.sinks.raw import write_batch
from lakeloom.sinks.views import ViewStore
from lakeloom.sources.lake import read_raw

STAMP = "jdbc_extract_time"
FIRST, SECOND, THIRD = "2024-01-01_00-00-00", "2024-01-02_00-00-00", "2024-01-03_00-00-00"


def land(rows, zone, stamp, partition_columns=()):
    write_batch(rows, zone, STAMP, stamp, partition_columns,
                prepare=lambda df: add_row_hash(df.withColumn(STAMP, F.lit(stamp)), rows.columns))


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_added_dropped_and_widened_columns_keep_every_value(spark):
    lake = new_work_dir(spark, "columns")
    zone, view = f"{lake}/raw", f"{lake}/view"
    land(spark.createDataFrame([(1, 5, "a"), (2, 6, "b")], "id int, n int, old string"), zone, FIRST)
    run_transform(spark, read_raw(spark, zone), view, ["id"], FIRST)
    land(spark.createDataFrame([(2, 2**40, "x"), (3, None, None)], "id int, n bigint, new string"), zone, SECOND)
    assert run_transform(spark, read_raw(spark, zone), view, ["id"], SECOND).mode == "refresh"
    raw = read_raw(spark, zone)
    assert dict(raw.dtypes)["n"] == "bigint"
    assert rows_of(raw, "id", "n", "old", "new") == [
        (1, 5, "a", None), (2, 2**40, None, "x"), (2, 6, "b", None), (3, None, None, None)]
    assert rows_of(read_view(spark, view), "id", "n", "old", "new") == [
        (1, 5, "a", None), (2, 2**40, None, "x"), (3, None, None, None)]


@pytest.mark.parametrize("before,after,kept", [
    ("float", "double", "double"), ("int", "double", "double"), ("decimal(5,2)", "decimal(9,1)", "decimal(10,2)"),
    ("int", "decimal(5,2)", "decimal(12,2)"), ("date", "timestamp_ntz", "timestamp_ntz"), ("int", "string", "string"),
    ("boolean", "int", "string")])
def test_batches_of_different_types_read_as_the_wider_one(spark, before, after, kept):
    values = {"float": "1.5", "double": "2.25", "int": "7", "decimal(5,2)": "123.45", "decimal(9,1)": "12345678.9",
              "date": "2024-01-01", "timestamp_ntz": "2024-01-02 03:04:05.678901", "string": "007", "boolean": "true"}
    zone = f"{new_work_dir(spark, 'types')}/raw"
    for stamp, dtype in ((FIRST, before), (SECOND, after)):
        land(spark.createDataFrame([(values[dtype],)], "t string").select(F.col("t").cast(dtype).alias("v")), zone, stamp)
    raw = read_raw(spark, zone)
    assert raw.schema["v"].dataType.simpleString() == kept
    expected = spark.createDataFrame([(values[before], values[after])], "a string, b string").select(
        F.explode(F.array(F.col("a").cast(before).cast(kept), F.col("b").cast(after).cast(kept))).alias("v"))
    assert rows_of(raw, "v") == rows_of(expected, "v")
    assert rows_of(raw.where(F.col(STAMP) == SECOND), "v") == rows_of(expected.offset(1), "v")


def test_batches_landed_before_schemas_were_kept_still_count(spark):
    zone = f"{new_work_dir(spark, 'adopted')}/raw"
    spark.createDataFrame([(1, "a")], "id int, gone string").write.parquet(f"{zone}/{STAMP}={FIRST}")
    land(spark.createDataFrame([(2,)], "id int"), zone, SECOND)
    assert rows_of(read_raw(spark, zone), "id", "gone") == [(1, "a"), (2, None)]


def versions(spark, zone):
    land(spark.createDataFrame([(1, "a"), (2, "a"), (2, "a"), (None, "n")], "id int, part string"), zone, FIRST, ["part"])
    land(spark.createDataFrame([(1, ""), (3, None)], "id int, part string"), zone, SECOND, ["part"])
    land(spark.createDataFrame([(1, "007")], "id int, part string"), zone, THIRD, ["part"])


def test_expiry_keeps_the_newest_version_before_the_date(spark):
    zone = f"{new_work_dir(spark, 'expiry')}/raw"
    versions(spark, zone)
    removal = expire_batches(spark, zone, ["id"], THIRD)
    assert (removal.rows, removal.batches) == (1, 1)
    kept = [(1, "", SECOND), (1, "007", THIRD), (2, "a", FIRST), (2, "a", FIRST), (3, None, SECOND), (None, "n", FIRST)]
    assert rows_of(read_raw(spark, zone), "id", "part", STAMP) == kept
    assert expire_batches(spark, zone, ["id"], THIRD).rows == 0
    assert rows_of(read_raw(spark, zone), "id", "part", STAMP) == kept


@pytest.mark.parametrize("written", [0, 1])
def test_a_stop_midway_loses_no_kept_row(spark, monkeypatch, written):
    zone = f"{new_work_dir(spark, 'stopped')}/raw"
    versions(spark, zone)
    existing = spark.createDataFrame([(2,), (3,)], "id int")
    calls = []

    def stop(df, columns):
        calls.append(1)
        if len(calls) > written:
            raise RuntimeError("the process is stopped here")
        return real(df, columns)

    real = rewrite.with_exact_copies
    monkeypatch.setattr(rewrite, "PARALLEL_BATCHES", 1)
    monkeypatch.setattr(rewrite, "with_exact_copies", stop)
    with pytest.raises(RuntimeError):
        erase_missing_keys(spark, zone, "id", existing)
    monkeypatch.undo()
    erase_missing_keys(spark, zone, "id", existing)
    assert rows_of(read_raw(spark, zone), "id", "part", STAMP) == [
        (2, "a", FIRST), (2, "a", FIRST), (3, None, SECOND), (None, "n", FIRST)]


def test_erased_keys_are_in_no_view_history_or_older_snapshot(spark):
    lake = new_work_dir(spark, "erased")
    zone, view, history = f"{lake}/raw", f"{lake}/view", f"{lake}/history"
    versions(spark, zone)
    for stamp in (FIRST, SECOND, THIRD):
        batches = read_raw(spark, zone).where(F.col(STAMP) <= stamp)
        run_transform(spark, batches, view, ["id"], stamp, history_root=history, delta=True)
    existing = spark.createDataFrame([(2,), (3,)], "id int")
    erased = erase_missing_keys(spark, zone, "id", existing)
    assert (erased.keys, erased.rows) == (1, 3)
    erase_missing_keys(spark, history, "id", existing, "jdbc_transform_time")
    erase_from_view(spark, view, "id", existing)
    store = ViewStore(spark, view)
    assert rows_of(store.read(), "id") == [(2,), (3,)]
    assert len(store.committed()) == 4  # three refreshes and the corrected copy
    everything = spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true").parquet(lake)
    assert everything.where("id = 1").count() == 0
    assert spark.read.parquet(f"{zone}/_rewrite/rows").count() == 0
    assert rows_of(spark.read.parquet(history), "id") == [(2,), (2,), (3,), (None,)]
    assert run_transform(spark, read_raw(spark, zone), view, ["id"], THIRD).snapshot
    assert rows_of(store.read(), "id") == [(2,), (3,)]
