"""Jobs without a single SQL answer: backfill, multi-table ingest,
quarantine, approximate statistics, the type map and volume anomalies."""

from __future__ import annotations

import datetime as dt
import tempfile

import duckdb
from pyspark.sql import functions as F
from lakeloom.jobs import extracts, history_reports, run_log_reports, source_reports
from lakeloom.plans.backfill import backfill
from lakeloom.plans.runlog import LOG_SCHEMA, RunLog
from lakeloom.sources.lake import read_raw, read_table
from tests.compare import assert_same


def test_backfill_lands_every_row_once_and_resumes(spark, tiny):
    purchases = read_table(spark, tiny, "purchases")
    root = tempfile.mkdtemp(prefix="lakeloom-backfill-")
    log = RunLog(spark, f"{root}/log")
    first = backfill(spark, purchases, "s.public.purchases", "updated_at", f"{root}/raw", log,
                     "2023-12-31 00:00:00", partition_columns=("region",), max_chunks=3)
    assert len(first) == 3
    rest = backfill(spark, purchases, "s.public.purchases", "updated_at", f"{root}/raw", log,
                    "2023-12-31 00:00:00", partition_columns=("region",))
    chunks = first + rest
    starts = [c.start for c in chunks]
    assert starts == sorted(starts) and len(set(starts)) == len(starts)
    assert all(b.start == a.end for a, b in zip(chunks, chunks[1:]))
    expected = purchases.where(F.col("updated_at") > F.lit("2023-12-31 00:00:00").cast("timestamp_ntz")).count()
    assert sum(c.row_count for c in chunks) == expected
    raw = read_raw(spark, f"{root}/raw")
    assert raw.count() == expected == raw.select("sale_id").distinct().count()
    per_chunk = log.frame().groupBy("extract_successful").count().collect()
    assert {r.extract_successful: r["count"] for r in per_chunk} == {"N": len(chunks), "Y": len(chunks)}


def test_backfill_reads_its_source_once(spark, tmp_path):
    start = dt.datetime(2024, 1, 1, 6)
    marks = [start, start + dt.timedelta(microseconds=1), start + dt.timedelta(days=1),
             start + dt.timedelta(days=1, microseconds=1), start + dt.timedelta(days=3), None]
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    source = spark.createDataFrame(list(enumerate(marks)), "id long, at timestamp_ntz").mapInPandas(count, "id long, at timestamp_ntz")
    chunks = backfill(spark, source, "s.t", "at", f"{tmp_path}/raw", RunLog(spark, f"{tmp_path}/log"), str(start))
    assert [c.row_count for c in chunks] == [2, 1, 1]
    assert read.value == 2 * len(marks)  # for the greatest mark, and for all chunks
    stamps = {r["id"]: r["jdbc_extract_time"] for r in read_raw(spark, f"{tmp_path}/raw").collect()}
    assert stamps == {1: "2024-01-02_06-00-00", 2: "2024-01-02_06-00-00", 3: "2024-01-03_06-00-00", 4: "2024-01-04_06-00-00"}


def test_backfill_job_rows_add_up(spark, tiny):
    df = extracts.backfill_by_day(spark, tiny)
    total = read_table(spark, tiny, "purchases").where("updated_at > timestamp_ntz'2023-12-31 00:00:00'").count()
    assert df.agg(F.sum("row_count")).first()[0] == total
    assert df.where(F.col("chunk_end") != F.col("chunk_start") + F.expr("INTERVAL 1 DAY")).count() == 0


def test_multi_table_ingest_reports_every_table(spark, sf001):
    out = {r.table_name: r for r in extracts.multi_table_ingest(spark, sf001).collect()}
    assert set(out) == {"public.accounts", "public.customers", "public.employees", "public.purchases"}
    assert all(r.status == "Y" for r in out.values())
    single = extracts.extract_incremental(spark, sf001).count()
    assert out["public.purchases"].row_count == single
    assert out["public.employees"].row_count == read_table(spark, sf001, "employees").count()
    assert spark.catalog.tableExists("retail_core_public_customers")


def test_quarantine_reasons_match_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(extracts.validate_and_quarantine(spark, folder), folder, extracts.QUARANTINE_REASONS_SQL)


def test_split_points_meet_the_rank_bound(spark, sf001):
    splits = {r.k: r.split for r in source_reports.approx_split_points(spark, sf001).collect()}
    ids = sorted(r.sale_id for r in read_table(spark, sf001, "purchases").select("sale_id").collect())
    n = len(ids)
    assert sorted(splits) == list(range(1, 16))
    assert [splits[k] for k in range(1, 16)] == sorted(splits.values())
    for k, value in splits.items():
        rank = ids.index(value) + 1
        assert abs(rank - k * n / 16) <= 0.01 * n


def test_distinct_estimates_within_five_percent(spark, sf001):
    est = {r.jdbc_extract_time: r.approx_keys for r in
           history_reports.approx_distinct_keys_per_batch(spark, sf001).collect()}
    exact = {r.jdbc_extract_time: r.key_count for r in history_reports.batch_metrics(spark, sf001).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v


def test_hot_keys_found_exactly(spark, sf001):
    got = {r.customer_id: r.share for r in source_reports.approx_skewed_keys(spark, sf001).collect()}
    rows = duckdb.sql(f"""
        SELECT customer_id, count(*) / (SELECT count(*) FROM '{sf001}/purchases.parquet')::DOUBLE AS share
        FROM '{sf001}/purchases.parquet' WHERE customer_id IS NOT NULL GROUP BY 1""").fetchall()
    must = {k for k, s in rows if s >= 0.05}
    never = {k for k, s in rows if s < 0.04}
    assert must <= set(got) and not (set(got) & never)
    exact = dict(rows)
    for k, s in got.items():
        assert abs(s - exact[k]) <= 0.1 * exact[k]


def test_volume_anomaly_flags_a_spike(spark):
    # Made-up run log: a steady source with one run landing fifty times its usual volume.
    rows = []
    for i in range(1, 21):
        count = 5000 if i == 15 else 100 + (i % 3)
        day = dt.datetime(2024, 1, 1) + dt.timedelta(days=i)
        rows.append(("db.t", 2 * i, "-1", str(i), "id", "LongType", "PE", day.strftime("%Y-%m-%d %H:%M:%S"), "Y",
                     f'{{"row_count": {count}}}'))
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    flagged = [(r.seq, r.direction) for r in run_log_reports.runlog.volume_anomalies(log).collect()]
    assert flagged == [(30, "high")]
    few = log.where("seq <= 6")  # three runs are no normal yet
    assert [r.direction for r in run_log_reports.runlog.volume_anomalies(few).collect()] == ["not judged"] * 3


def _expected_batch(spark, folder, table, source, column, mark_type, lwm_config, reingest=False, full=False):
    """Brute force: marks read straight from the log, then filter, stamp and hash."""
    rows = read_table(spark, folder, table)
    log = read_table(spark, folder, "extract_log").where(F.col("source") == source).orderBy(F.col("seq").desc())
    last = log.limit(1).collect()
    lwm, hwm = (last[0].lwm_value, last[0].hwm_value) if last else (lwm_config, "-1")
    if full:
        picked = rows
    elif reingest:
        picked = rows.where(F.col(column).isNotNull())
    else:
        typ = rows.schema[column].dataType.simpleString()
        cond = F.col(column) > F.lit(lwm).cast(typ)
        if hwm != "-1":
            cond = cond & (F.col(column) <= F.lit(hwm).cast(typ))
        picked = rows.where(cond)
    stamped = picked.withColumn("jdbc_extract_time", F.lit("2024-07-01_13-05-09"))
    from lakeloom.functions.hashing import add_row_hash
    return add_row_hash(stamped, rows.columns)


def _same_rows(a, b):
    assert a.columns == b.columns
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0


def test_extract_jobs_land_exactly_the_interval(spark, sf001, odd):
    for folder in (sf001, odd):
        _same_rows(extracts.extract_incremental(spark, folder),
                   _expected_batch(spark, folder, "purchases", "retail_core.public.purchases", "sale_id",
                                   "LongType", "0"))
        _same_rows(extracts.extract_incremental_by_time(spark, folder),
                   _expected_batch(spark, folder, "customers", "retail_core.public.customers", "updated_at",
                                   "TimestampType", "2023-12-31 00:00:00"))
        _same_rows(extracts.extract_full(spark, folder),
                   _expected_batch(spark, folder, "employees", "", "employee_id", "LongType", "0", full=True))
        _same_rows(extracts.extract_reingest(spark, folder),
                   _expected_batch(spark, folder, "accounts", "", "AccountID", "LongType", "0", reingest=True))


def test_hash_changes_agree_with_full_row_reconciliation(spark, sf001, odd):
    mapping = {"missing_in_lake": "new", "missing_in_source": "deleted", "differs": "changed"}
    for folder in (sf001, odd):
        by_hash = {(r.customer_id, r.change) for r in history_reports.hash_change_capture(spark, folder).collect()}
        by_rows = {(r.customer_id, mapping[r.status])
                   for r in history_reports.source_lake_reconciliation(spark, folder).collect()}
        assert by_hash == by_rows


def test_parallel_ingest_matches_sequential(spark, tiny):
    seq = sorted(tuple(r) for r in extracts.multi_table_ingest(spark, tiny, max_parallel_tables=1).collect())
    par = sorted(tuple(r) for r in extracts.multi_table_ingest(spark, tiny, max_parallel_tables=4).collect())
    assert seq == par


def test_view_freshness_after_ingest(spark, sf001):
    rows = {r.table_name: r for r in extracts.view_freshness_report(spark, sf001).collect()}
    assert set(rows) == {"public.accounts", "public.customers", "public.employees", "public.purchases"}
    for name in ("public.accounts", "public.employees", "public.purchases"):
        r = rows[name]
        assert r.newest_batch == "2024-07-01_13-05-09" == r.view_covers and not r.stale and r.lag_hours == 0.0
    # The customers transform entry only admits March 2024 batches, so its view covers none of this run.
    assert rows["public.customers"].stale and rows["public.customers"].view_covers is None
    assert all(r.last_success == "2024-07-01 13:05:09" for r in rows.values())
