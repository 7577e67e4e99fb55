"""Incremental refresh of a current view equals a rebuild from every batch."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from lakeloom.plans.transform import run_transform
from lakeloom.sinks.views import ViewStore
from lakeloom.sources.lake import read_raw, read_table


def test_refresh_matches_rebuild(spark, tiny):
    batches = read_table(spark, tiny, "customer_batches")
    root = tempfile.mkdtemp(prefix="lakeloom-refresh-")
    raw_dir = f"{root}/raw"
    stamps = sorted(r[0] for r in batches.select("jdbc_extract_time").distinct().collect())
    cut = stamps[len(stamps) // 2]
    batches.where(F.col("jdbc_extract_time") <= cut).write.partitionBy("jdbc_extract_time").parquet(raw_dir)

    first = run_transform(spark, read_raw(spark, raw_dir), f"{root}/view", ["customer_id"], "2024-07-01 00:00:00")
    assert first.mode == "rebuild"

    batches.where(F.col("jdbc_extract_time") > cut).write.mode("append").partitionBy(
        "jdbc_extract_time").parquet(raw_dir)
    second = run_transform(spark, read_raw(spark, raw_dir), f"{root}/view", ["customer_id"], "2024-07-02 00:00:00")
    assert second.mode == "refresh"
    refreshed = ViewStore(spark, f"{root}/view").read()

    rebuilt = run_transform(spark, read_raw(spark, raw_dir), f"{root}/rebuilt", ["customer_id"],
                            "2024-07-02 00:00:00", rebuild=True)
    full = ViewStore(spark, f"{root}/rebuilt").read()
    assert rebuilt.mode == "rebuild"
    keep = [c for c in full.columns if c != "jdbc_transform_time"]
    assert refreshed.count() == full.count() == batches.select("customer_id").distinct().count()
    assert refreshed.select(*keep).exceptAll(full.select(*keep)).count() == 0


def test_refresh_reads_only_new_batch_folders(spark, tiny):
    root = tempfile.mkdtemp(prefix="lakeloom-prune-")
    read_table(spark, tiny, "customer_batches").write.partitionBy("jdbc_extract_time").parquet(f"{root}/raw")
    raw = read_raw(spark, f"{root}/raw").where(F.col("jdbc_extract_time") > F.lit("2024-06-01"))
    plan = raw._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(jdbc_extract_time" in plan and "> 2024-06-01" in plan


def test_compaction_keeps_rows_and_cuts_files(spark, tiny):
    import glob

    from lakeloom.sinks.raw import compact_raw

    root = tempfile.mkdtemp(prefix="lakeloom-compact-")
    batches = read_table(spark, tiny, "customer_batches")
    # Many small files per batch folder, as a run of small micro-batches leaves behind.
    batches.repartition(12).write.partitionBy("jdbc_extract_time").parquet(f"{root}/raw")
    compact_raw(read_raw(spark, f"{root}/raw"), f"{root}/compact", "jdbc_extract_time")
    before = len(glob.glob(f"{root}/raw/*/*.parquet"))
    after = len(glob.glob(f"{root}/compact/*/*.parquet"))
    assert after < before
    back = read_raw(spark, f"{root}/compact").select(*batches.columns)
    assert back.count() == batches.count() and back.exceptAll(batches).count() == 0


def test_declared_schema_narrows_the_view(spark, tiny):
    root = tempfile.mkdtemp(prefix="lakeloom-declared-")
    read_table(spark, tiny, "customer_batches").write.partitionBy("jdbc_extract_time").parquet(f"{root}/raw")
    run_transform(spark, read_raw(spark, f"{root}/raw"), f"{root}/view", ["customer_id"], "2024-07-01 00:00:00",
                  declared_schema={"customer_id": "bigint", "credit_limit": "double precision"})
    view = ViewStore(spark, f"{root}/view").read()
    assert view.columns == ["customer_id", "credit_limit", "jdbc_extract_time", "partition_key",
                            "jdbc_transform_time"]
    assert dict(view.dtypes)["credit_limit"] == "double"
