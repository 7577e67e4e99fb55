"""Properties: upsert is idempotent and keeps keys unique, adjacent
intervals split a range exactly, and results do not depend on partitioning."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from lakeloom.operators.merge import latest_per_key, precombine, upsert
from lakeloom.operators.watermarks import watermark_bounded
from lakeloom.sources.lake import read_table

rows = st.lists(st.tuples(st.integers(0, 6), st.integers(0, 3), st.sampled_from(["a", "b", None])),
                min_size=0, max_size=12)


@settings(max_examples=8, deadline=None)
@given(target=rows, changes=rows)
def test_upsert_is_idempotent_and_keys_stay_unique(spark, target, changes):
    schema = "id int, version int, part string"
    t = precombine(spark.createDataFrame(target, schema), ["id"], ["version", "part"])
    c = precombine(spark.createDataFrame(changes, schema), ["id"], ["version", "part"])
    once = upsert(t, c, ["id"])
    twice = upsert(once, c, ["id"])
    a = sorted(tuple(r) for r in once.collect())
    assert a == sorted(tuple(r) for r in twice.collect())
    assert len({r[0] for r in a}) == len(a)
    assert {r[0] for r in a} == {r[0] for r in target} | {r[0] for r in changes}


@settings(max_examples=6, deadline=None)
@given(cuts=st.lists(st.integers(-5, 60), min_size=2, max_size=5, unique=True))
def test_adjacent_intervals_split_the_range(spark, cuts):
    cuts = sorted(cuts)
    df = spark.range(-10, 70).selectExpr("cast(id as int) as c")
    parts = [sorted(r.c for r in watermark_bounded(df, "c", "IntegerType", str(a), str(b)).collect())
             for a, b in zip(cuts, cuts[1:])]
    flat = [v for p in parts for v in p]
    assert flat == list(range(cuts[0] + 1, cuts[-1] + 1))


def test_latest_per_key_ignores_input_partitioning(spark, sf001):
    batches = read_table(spark, sf001, "customer_batches")
    base = sorted(map(tuple, latest_per_key(batches, ["customer_id"], ["jdbc_extract_time"]).collect()), key=str)
    for n in (1, 7, 23):
        other = latest_per_key(batches.repartition(n), ["customer_id"], ["jdbc_extract_time"])
        assert sorted(map(tuple, other.collect()), key=str) == base
