"""Physical plans: filters reach the scan, batch ranges prune folders, keyed
reductions limit before the shuffle, small upserts broadcast, no Python UDFs."""

from __future__ import annotations

import tempfile

from lakeloom.jobs import  source_reports
from lakeloom.operators.merge import latest_per_key, upsert
from lakeloom.sources.lake import batch_date_range, read_raw, read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_watermark_filter_is_pushed_to_the_scan(spark, sf001):
    plan = plan_of(source_reports.watermark_bounded(spark, sf001))
    assert "PushedFilters: [IsNotNull(sale_id), GreaterThan(sale_id,100000), LessThanOrEqual(sale_id,400000)]" in plan


def test_batch_date_range_prunes_partition_folders(spark, tiny):
    path = tempfile.mkdtemp(prefix="lakeloom-raw-") + "/t"
    read_table(spark, tiny, "customer_batches").write.partitionBy("jdbc_extract_time").parquet(path)
    df = batch_date_range(read_raw(spark, path), "2024-03-01,2024-03-31")
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(jdbc_extract_time" in plan
    assert ">= 2024-03-01" in plan
    expected = read_table(spark, tiny, "customer_batches").where(
        "substr(jdbc_extract_time, 1, 10) BETWEEN '2024-03-01' AND '2024-03-31'").count()
    assert df.count() == expected


def test_latest_per_key_limits_before_the_shuffle(spark, sf001):
    df = latest_per_key(read_table(spark, sf001, "customer_batches"), ["customer_id"], ["jdbc_extract_time"])
    text = df._jdf.queryExecution().toString()
    assert "Partial" in text and "WindowGroupLimit" in text, text


def test_upsert_of_few_changes_leaves_the_target_unshuffled(spark, sf001):
    target = read_table(spark, sf001, "customers")
    changes = target.limit(10)
    merged = upsert(target, changes, ["customer_id"])
    plan = plan_of(merged)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert merged.count() == target.count()
