"""Edge cases of the column functions and frame operators on small frames."""

from __future__ import annotations

import hashlib

import pytest

from lakeloom.functions.hashing import row_hash_expr
from lakeloom.functions.keys import composite_key_expr
from lakeloom.functions.stamps import format_stamp
from lakeloom.operators.columns import ColumnNameCollision, lowercase_columns
from lakeloom.operators.merge import precombine, upsert
from lakeloom.operators.watermarks import WatermarkError, extract_filter, watermark_bounded, watermark_open, \
    watermark_reingest
from lakeloom.plans.config import parse_request


def sha(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def test_hash_encodings(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("a", None), (None, "a"), ("a", "")], "a string, b string")
    rows = df.select(row_hash_expr(df).alias("safe"), row_hash_expr(df, mode="concat").alias("plain"),
                     composite_key_expr(["a", "b"]).alias("key")).collect()
    assert [r.safe for r in rows] == [sha("2:ab1:c"), sha("1:a2:bc"), sha("1:aN"), sha("N1:a"), sha("1:a0:")]
    assert [r.plain for r in rows] == [sha("abc"), sha("abc"), None, None, sha("a")]
    assert [r.key for r in rows] == ["ab_c", "a_bc", "a", "a", "a_"]


def test_hash_counts_characters_not_bytes(spark):
    df = spark.createDataFrame([("é€",)], "a string")
    assert df.select(row_hash_expr(df).alias("h")).first().h == sha("2:é€")


def test_stamp_is_24_hour_and_sorts_as_time():
    assert format_stamp("2024-07-01 13:05:09") == "2024-07-01_13-05-09"
    assert format_stamp("2024-07-01 01:05:09") < format_stamp("2024-07-01 13:05:09")


@pytest.fixture()
def marks(spark):
    return spark.createDataFrame([(None,), (-2147483648,), (123,), (124,), (456,), (457,)], "c int")


def values(df):
    return sorted((r.c for r in df.collect()), key=lambda v: (v is not None, v))


def test_watermark_intervals(marks):
    assert values(watermark_bounded(marks, "c", "IntegerType", "123", "456")) == [124, 456]
    assert values(watermark_open(marks, "c", "IntegerType", "123")) == [124, 456, 457]
    assert values(watermark_reingest(marks, "c", "IntegerType")) == [-2147483648, 123, 124, 456, 457]
    assert values(extract_filter(marks, "FE", "c", "IntegerType", "123", "456")) == \
        [None, -2147483648, 123, 124, 456, 457]


def test_adjacent_intervals_partition_the_range(marks):
    a = values(watermark_bounded(marks, "c", "IntegerType", "-3000000000", "124"))
    b = values(watermark_bounded(marks, "c", "IntegerType", "124", "1000"))
    assert a + b == [-2147483648, 123, 124, 456, 457] and not set(a) & set(b)


def test_unknown_types_are_rejected(marks):
    with pytest.raises(WatermarkError):
        watermark_reingest(marks, "c", "StringType")
    with pytest.raises(WatermarkError):
        extract_filter(marks, "pe", "c", "IntegerType", "1", None)


def test_timestamp_marks_keep_microseconds(spark):
    df = spark.sql("SELECT timestamp_ntz'2024-05-01 00:00:00' AS t UNION ALL "
                   "SELECT timestamp_ntz'2024-05-01 00:00:00.000001'")
    got = watermark_open(df, "t", "TimestampType", "2024-05-01 00:00:00").collect()
    assert len(got) == 1 and got[0].t.microsecond == 1


def test_precombine_and_upsert_by_version(spark):
    target = spark.createDataFrame([(1, 1, "a"), (2, 1, "b")], "id int, version int, part string")
    changes = spark.createDataFrame([(1, 9, "a"), (1, 10, "c"), (3, 1, "b")], "id int, version int, part string")
    merged = upsert(target, precombine(changes, ["id"], ["version"]), ["id"], with_action=True)
    assert sorted(tuple(r) for r in merged.collect()) == [
        (1, 10, "c", "updated"), (2, 1, "b", "kept"), (3, 1, "b", "inserted")]
    again = upsert(merged.drop("action"), precombine(changes, ["id"], ["version"]), ["id"])
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r)[:3] for r in merged.collect())


def test_precombine_drops_null_keys_and_orders_nulls_last(spark):
    df = spark.createDataFrame([(1, None), (1, 5), (None, 9)], "id int, v int")
    assert [tuple(r) for r in precombine(df, ["id"], ["v"]).collect()] == [(1, 5)]


def test_lowercase_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`Id` int, `ID` int")
    with pytest.raises(ColumnNameCollision):
        lowercase_columns(df)
    assert lowercase_columns(spark.createDataFrame([(1,)], "`AccountID` int")).columns == ["accountid"]


def test_run_request_parsing():
    assert parse_request("*") is None
    assert parse_request("public.a, public.b ,public.a") == ["public.a", "public.b"]
    assert parse_request(["public.a,public.c", "public.b"]) == ["public.a", "public.c", "public.b"]


def test_command_line_lists_every_job():
    from lakeloom.__main__ import available_jobs, main

    jobs = available_jobs()
    assert {"extract_incremental", "transform_current_view", "stream_current_view", "stuck_runs_report"} <= set(jobs)
    assert "table_spec" not in jobs
    assert main(["--list"]) == 0


def test_salted_rebalance_keeps_rows(spark):
    from lakeloom.sinks.raw import rebalanced

    df = spark.range(500).selectExpr("id", "cast(id % 3 as string) as part")
    out = rebalanced(df, ["part"])
    assert out.columns == ["id", "part"]
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in df.collect())
