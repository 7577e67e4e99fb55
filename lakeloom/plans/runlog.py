"""The run log: append-only extract state, and reports over it.

Every extract run appends an ``N`` row with the marks it will read and
``row_count`` -1 before it reads anything, and a ``Y`` row with the row
count and the next marks once its batch is written.  The latest row of a
source (greatest ``seq``) is its state: an ``N`` there means a run is going
or crashed, and the next run retries the same marks.  All fields are text,
as stored by the original tracking table.

:class:`RunLog` reads an optional existing log (``seed``) plus the rows this
library appended under ``path``; nothing is ever rewritten.  The report
functions take any DataFrame with the log's columns.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.functions.parsing import json_row_count_expr, json_text_field, log_time_expr
from lakeloom.operators.merge import latest_per_key
from lakeloom.operators.watermarks import OPEN_MARK
from lakeloom.sinks import fs

LOG_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("hwm_value", T.StringType()),
    T.StructField("lwm_value", T.StringType()),
    T.StructField("hwm_col_name", T.StringType()),
    T.StructField("hwm_column_type", T.StringType()),
    T.StructField("extract_type", T.StringType()),
    T.StructField("updated_at", T.StringType()),
    T.StructField("extract_successful", T.StringType()),
    T.StructField("extract_metadata", T.StringType()),
])
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]
LOG_TIME_FORMAT = "%Y-%m-%d %H:%M:%S"


@dataclass(frozen=True)
class LogEntry:
    source: str
    seq: int
    hwm_value: str | None
    lwm_value: str | None
    hwm_col_name: str | None
    hwm_column_type: str | None
    extract_type: str | None
    updated_at: str
    extract_successful: str
    extract_metadata: str

    @property
    def successful(self) -> bool:
        return self.extract_successful == "Y"

    @property
    def metadata(self) -> dict:
        try:
            return json.loads(self.extract_metadata or "{}")
        except ValueError:
            return {}

    @property
    def open_hwm(self) -> str | None:
        return None if self.hwm_value in (None, OPEN_MARK) else self.hwm_value


class RunLog:
    """Append-only run log under ``path``.

    Each appended row is one small JSON file under ``<path>/entries`` written
    straight through the file system (milliseconds, no Spark job), which
    keeps the log write off the critical path of every run.  ``compact()``
    folds the entries into Parquet under ``<path>/compacted`` once they pile
    up.  Reads are Spark reads of ``seed`` plus both parts.
    """

    ENTRIES = "entries"
    COMPACTED = "compacted"

    def __init__(self, spark: SparkSession, path: str, seed: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.seed = seed.select(*LOG_COLUMNS) if seed is not None else None

    def _live_entries(self) -> list[str]:
        """Entry files not yet folded into the compacted Parquet."""
        entries = f"{self.path}/{self.ENTRIES}"
        return [f"{entries}/{n}" for n in fs.list_files(self.spark, entries)]

    def frame(self) -> DataFrame:
        parts = []
        if self.seed is not None:
            parts.append(self.seed)
        compacted = f"{self.path}/{self.COMPACTED}"
        if fs.has_data_files(self.spark, compacted):
            parts.append(self.spark.read.schema(LOG_SCHEMA).parquet(compacted))
        live = self._live_entries()
        if live:
            parts.append(self.spark.read.schema(LOG_SCHEMA).json(live))
        if not parts:
            return self.spark.createDataFrame([], LOG_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def latest(self, source: str) -> LogEntry | None:
        """The source's row with the greatest seq (copies are identical)."""
        return latest_entry(self.frame(), source)

    def latest_success(self, source: str) -> LogEntry | None:
        """The source's newest ``Y`` row."""
        return latest_entry(self.frame().where(F.col("extract_successful") == "Y"), source)

    def append(self, entries: list[LogEntry]) -> None:
        """Write the rows as one JSON-lines file (a single atomic create).

        File names start with the write time in nanoseconds, so name order is
        append order.
        """
        if not entries:
            return
        text = "\n".join(json.dumps({c: getattr(e, c) for c in LOG_COLUMNS}) for e in entries) + "\n"
        name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}.json"
        fs.write_text(self.spark, f"{self.path}/{self.ENTRIES}/{name}", text)

    def compact(self) -> int:
        """Fold live JSON entries into one Parquet file; returns how many.

        Exactly the folded entries are emptied afterwards, so one that lands
        meanwhile stays.  A crash before that folds the same entries again
        later, leaving identical copies, which every reader of the log
        tolerates.
        """
        live = self._live_entries()
        if not live:
            return 0
        (self.spark.read.schema(LOG_SCHEMA).json(live).coalesce(1).write.mode("append")
         .parquet(f"{self.path}/{self.COMPACTED}"))
        for entry in live:
            fs.write_text(self.spark, entry, "")
        return len(live)

    @staticmethod
    def entry(source: str, seq: int, lwm: str | None, hwm: str | None, hwm_col_name: str | None,
              hwm_column_type: str | None, extract_type: str | None, successful: bool,
              metadata: dict, at: dt.datetime | None = None) -> LogEntry:
        """A log row; ``hwm`` None is stored as the open mark ``-1``."""
        return LogEntry(
            source=source, seq=seq, hwm_value=OPEN_MARK if hwm is None else str(hwm),
            lwm_value=None if lwm is None else str(lwm), hwm_col_name=hwm_col_name,
            hwm_column_type=hwm_column_type, extract_type=extract_type,
            updated_at=(at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).strftime(LOG_TIME_FORMAT),
            extract_successful="Y" if successful else "N", extract_metadata=json.dumps(metadata))

    def log(self, *args, **kwargs) -> LogEntry:
        """Append one row (arguments as :meth:`entry`)."""
        e = self.entry(*args, **kwargs)
        self.append([e])
        return e


def latest_entry(log: DataFrame, source: str) -> LogEntry | None:
    """One source's row with the greatest seq, on the driver (a single row)."""
    rows = log.where(F.col("source") == source).orderBy(F.col("seq").desc()).limit(1).collect()
    return LogEntry(**{c: rows[0][c] for c in LOG_COLUMNS}) if rows else None


def _typed(log: DataFrame) -> DataFrame:
    return log.select(
        "source", "seq", "lwm_value",
        F.when(F.col("hwm_value") == OPEN_MARK, F.lit(None).cast("string")).otherwise(F.col("hwm_value"))
        .alias("hwm_value"),
        "hwm_col_name", "hwm_column_type", "extract_type",
        log_time_expr(F.col("updated_at")).alias("updated_at"),
        (F.col("extract_successful") == "Y").alias("successful"),
        json_row_count_expr(F.col("extract_metadata")).alias("row_count"),
    )


def latest_state(log: DataFrame) -> DataFrame:
    """Current extract state per source: its row with the greatest seq, typed."""
    return _typed(latest_per_key(log, ["source"], ["seq"]))


def stuck_runs(log: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Sources whose latest run never logged success, and for how long."""
    as_of_text = as_of.strftime(LOG_TIME_FORMAT) if isinstance(as_of, dt.datetime) else as_of
    last = latest_per_key(log, ["source"], ["seq"]).where(F.col("extract_successful") == "N")
    success = (log.where(F.col("extract_successful") == "Y").groupBy("source")
               .agg(F.max(log_time_expr(F.col("updated_at"))).alias("last_success")))
    stuck_since = log_time_expr(F.col("updated_at"))
    as_of_ts = F.lit(as_of_text).cast("timestamp_ntz")
    hours = F.timestamp_diff("SECOND", stuck_since, as_of_ts) / F.lit(3600.0)
    return (last.join(success, "source", "left")
            .select("source", "seq", "lwm_value", "hwm_value", stuck_since.alias("stuck_since"),
                    "last_success", hours.cast("double").alias("hours_stuck")))


def distinct_runs(log: DataFrame) -> DataFrame:
    """The log with repeated (source, seq) rows counted once."""
    return log.dropDuplicates(["source", "seq"])


def run_history(log: DataFrame) -> DataFrame:
    """Per-source attempts, successes, failures, rows landed and run span."""
    runs = distinct_runs(log)
    is_y = F.col("extract_successful") == "Y"
    count = json_row_count_expr(F.col("extract_metadata"))
    ts = log_time_expr(F.col("updated_at"))
    return runs.groupBy("source").agg(
        F.count(F.when(F.col("extract_successful") == "N", 1)).alias("attempts"),
        F.count(F.when(is_y, 1)).alias("successes"),
        F.sum(F.when(is_y, count)).cast("bigint").alias("rows_landed"),
        F.count(F.when(is_y & (count == 0), 1)).alias("empty_runs"),
        F.min(ts).alias("first_run"),
        F.max(ts).alias("last_run"),
    ).select("source", "attempts", "successes", (F.col("attempts") - F.col("successes")).alias("failures"),
             "rows_landed", "empty_runs", "first_run", "last_run")


def typed_mark(text_col: str, type_col: str = "hwm_column_type"):
    """A mark's text as a comparable value of the type its row names.

    Returned as a struct with one field per family so that rows of
    different mark types never compare across families.
    """
    t = F.col(type_col)
    v = F.trim(F.col(text_col))
    return F.struct(
        F.when(t.isin("IntegerType", "LongType"), v.try_cast("decimal(38,0)")).alias("i"),
        F.when(t.isin("FloatType", "DoubleType"), v.try_cast("double")).alias("f"),
        F.when(t == "DecimalType", v.try_cast("decimal(38,10)")).alias("d"),
        F.when(t == "DateType", v.try_cast("date")).alias("dt"),
        F.when(t == "TimestampType", v.try_cast("timestamp_ntz")).alias("ts"),
    )


def watermark_regressions(log: DataFrame) -> DataFrame:
    """Successful PE runs whose low mark moved below the previous one's."""
    from pyspark.sql import Window

    runs = distinct_runs(log.where((F.col("extract_type") == "PE") & (F.col("extract_successful") == "Y")))
    w = Window.partitionBy("source").orderBy("seq")
    with_prev = runs.select("source", "seq", "hwm_column_type", "lwm_value",
                            F.lag("lwm_value").over(w).alias("previous_lwm"))
    cur = typed_mark("lwm_value")
    prev = typed_mark("previous_lwm")
    t = F.col("hwm_column_type")
    less = (F.when(t.isin("IntegerType", "LongType"), cur["i"] < prev["i"])
            .when(t.isin("FloatType", "DoubleType"), cur["f"] < prev["f"])
            .when(t == "DecimalType", cur["d"] < prev["d"])
            .when(t == "DateType", cur["dt"] < prev["dt"])
            .when(t == "TimestampType", cur["ts"] < prev["ts"]))
    return (with_prev.where(F.col("previous_lwm").isNotNull() & F.coalesce(less, F.lit(False)))
            .select("source", "seq", "hwm_column_type", "previous_lwm", "lwm_value"))


def volume_by_day(log: DataFrame) -> DataFrame:
    """Daily landed rows and successful runs per source."""
    runs = distinct_runs(log.where(F.col("extract_successful") == "Y"))
    return (runs.groupBy("source", F.to_date(log_time_expr(F.col("updated_at"))).alias("day"))
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.sum(json_row_count_expr(F.col("extract_metadata"))).cast("bigint").alias("rows_landed")))


def batch_of(metadata_col: str = "extract_metadata"):
    """The batch stamp an ``N`` row reserved, if this library wrote it."""
    return json_text_field(F.col(metadata_col), "batch")


def volume_anomalies(log: DataFrame, z_threshold: float = 3.5, min_runs: int = 5) -> DataFrame:
    """Successful runs whose landed row count departs from the source's normal.

    "Normal" is learned per source and extract type (a full extract lands
    the whole table, an increment only the new rows) as the median and the
    median absolute deviation (MAD) of landed counts.  A run is flagged when
    its robust z-score ``0.6745 * (count - median) / MAD`` exceeds the
    threshold in either direction; with a MAD of 0 any count off the median
    is flagged.  Runs of sources with fewer than ``min_runs`` successful runs have
    no normal yet: they are listed with the direction ``not judged``.  Medians come from ``percentile_approx``,
    so per-source state stays a small sketch however long the log grows.
    """
    runs = distinct_runs(log.where(F.col("extract_successful") == "Y")).select(
        "source", "seq", "extract_type", log_time_expr(F.col("updated_at")).alias("updated_at"),
        json_row_count_expr(F.col("extract_metadata")).alias("row_count")).where(F.col("row_count").isNotNull())
    group = ["source", "extract_type"]
    med = runs.groupBy(*group).agg(F.percentile_approx("row_count", 0.5).alias("median_rows"),
                                   F.count(F.lit(1)).alias("n_runs"))
    with_med = runs.join(med, group)
    mad = (with_med.groupBy(*group)
           .agg(F.percentile_approx(F.abs(F.col("row_count") - F.col("median_rows")), 0.5).alias("mad_rows")))
    scored = with_med.join(mad, group)
    dev = (F.col("row_count") - F.col("median_rows")).cast("double")
    z = F.when(F.col("mad_rows") > 0, F.lit(0.6745) * dev / F.col("mad_rows").cast("double")) \
        .when(dev == 0, F.lit(0.0)) \
        .otherwise(F.when(dev > 0, F.lit(float("inf"))).otherwise(F.lit(float("-inf"))))
    judged = F.col("n_runs") >= min_runs
    return (scored.withColumn("robust_z", F.when(judged, z))
            .where(~judged | (F.abs(F.col("robust_z")) > F.lit(z_threshold)))
            .select("source", "seq", "extract_type", "updated_at", "row_count",
                    F.col("median_rows").cast("bigint").alias("median_rows"),
                    F.col("mad_rows").cast("bigint").alias("mad_rows"), "robust_z",
                    F.when(~judged, F.lit("not judged")).when(F.col("robust_z") > 0, F.lit("high"))
                    .otherwise(F.lit("low")).alias("direction")))
