"""Every job with reference SQL returns exactly what the SQL returns, on the
regular tables and on the odd copy (NULLs, repeated rows, repeated keys)."""

from __future__ import annotations

import datetime as dt

import pytest

from lakeloom.jobs import analyst_reports as an
from lakeloom.operators.profile import profile
from tests.compare import duckdb_result


def test_source_profile_counts_every_column(spark, odd):
    profiled = {(r.table_name, r.column_name): tuple(r)[2:] for r in an.source_profile(spark, odd).collect()}
    for table in ("accounts", "customers", "employees", "purchases"):
        path = f"{odd}/{table}.parquet"
        for column in spark.read.parquet(path).columns:
            _, counted = duckdb_result(odd, f"""
                SELECT (SELECT count(*) FROM {table}), (SELECT count(*) FROM {table} WHERE "{column}" IS NULL),
                       count(*), coalesce(max(n), 0)
                FROM (SELECT "{column}", count(*) AS n FROM {table} WHERE "{column}" IS NOT NULL GROUP BY 1)""")
            assert profiled.pop((table, column))[:4] == counted[0], (table, column)
    assert not profiled


def test_profile_of_odd_columns(spark):
    rows = [("b", None, True, dt.date(2024, 1, 2)), ("B ", None, None, None), ("é", None, False, dt.date(999, 1, 1)), ("", None, True, None)]
    got = {r.column_name: tuple(r)[2:] for r in profile(spark.createDataFrame(rows, "t string, n int, f boolean, d date"), "x").collect()}
    assert got == {"t": (4, 0, 4, 1, "", "é"), "n": (4, 4, 0, 0, None, None), "f": (4, 1, 2, 2, "false", "true"),
                   "d": (4, 2, 2, 1, "0999-01-01", "2024-01-02")}
