"""Resumable extract runs: every state transition, including a crash
between writing a batch and logging success, on small frames."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lakeloom.plans.config import TableSpec
from lakeloom.plans.runlog import RunLog
from lakeloom.sinks import fs
from lakeloom.sources.lake import read_raw


class FrameReader:
    """Serves whatever frame the test sets as the source table."""

    def __init__(self):
        self.df = None

    def read(self, spark, spec):
        return self.df


def spec(extract_type="PE", lwm="0", hwm="3", partitions=()):
    return TableSpec("src", "postgres", "db", "5432", "public.items", None, None, None, None, None, extract_type,
                     "id", "IntegerType", lwm, hwm, False, tuple(partitions))


@pytest.fixture()
def lake(spark):
    root = tempfile.mkdtemp(prefix="lakeloom-extract-")
    return root, RunLog(spark, f"{root}/run_log")


def ids(spark, n_from, n_to):
    return spark.range(n_from, n_to + 1).select(F.col("id").cast("int").alias("id"),
                                               (F.col("id") % 2).cast("string").alias("part"))


def raw_ids(spark, run):
    return sorted(r.id for r in read_raw(spark, run.table_dir).select("id").collect())


def state(log):
    e = log.latest("db.public.items")
    return e.lwm_value, e.hwm_value, e.extract_successful, e.metadata["row_count"]


def test_run_log_compaction_keeps_every_answer(spark, lake):
    root, log = lake
    entries = [log.entry("db.t", i, str(i), None, "id", "LongType", "PE", i % 2 == 0, {"row_count": i},
                         at=dt.datetime(2024, 1, 1, i)) for i in range(1, 6)]
    for e in entries[:3]:
        log.append([e])
    before = sorted(tuple(r) for r in log.frame().collect())
    assert log.compact() == 3
    assert sorted(tuple(r) for r in log.frame().collect()) == before
    assert log.compact() == 0
    name = sorted(os.listdir(f"{log.path}/entries"))[0]
    late = log.entry("db.t", 0, "0", None, "id", "LongType", "PE", False, {"row_count": -1})
    # An entry of a machine whose clock is behind, written while the log was compacted.
    fs.write_text(spark, f"{log.path}/entries/0{name[:-5]}-late.json", json.dumps(vars(late)) + "\n")
    assert log.frame().count() == 4
    log.append(entries[3:])
    assert log.latest("db.t").seq == 5
    assert log.latest_success("db.t").seq == 4
    assert log.frame().count() == 6
