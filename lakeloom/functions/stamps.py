"""Batch stamps: one path-safe run-time text shared by every row of a batch.

The stamp doubles as a partition folder name, so it must contain no ``:``
or space, and its text order must equal time order.  A 24-hour clock gives
both (a 12-hour clock would put 13:05 before 02:00).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Python strftime and Spark datetime patterns of the stamp, e.g. 2024-07-01_13-05-09.
STAMP_FORMAT = "%Y-%m-%d_%H-%M-%S"
SPARK_STAMP_PATTERN = "yyyy-MM-dd_HH-mm-ss"


def parse_run_time(run_time: str | dt.datetime) -> dt.datetime:
    """Accept a datetime or ISO-like text (``2024-07-01 13:05:09``)."""
    if isinstance(run_time, dt.datetime):
        return run_time
    text = run_time.strip().replace("T", " ")
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d_%H-%M-%S", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
    raise ValueError(f"unreadable run time: {run_time!r}")


def format_stamp(run_time: str | dt.datetime) -> str:
    """The stamp text of a run time, to the second."""
    return parse_run_time(run_time).strftime(STAMP_FORMAT)


def stamp_to_time(stamp: str) -> dt.datetime:
    return dt.datetime.strptime(stamp, STAMP_FORMAT)


def stamp_column_name(source_type: str = "jdbc", stage: str = "extract") -> str:
    """``<source_type>_<stage>_time``, e.g. ``jdbc_extract_time``."""
    return f"{source_type}_{stage}_time"


def stamp_literal(run_time: str | dt.datetime) -> Column:
    return F.lit(format_stamp(run_time))


def add_batch_stamp(df: DataFrame, run_time: str | dt.datetime,
                    source_type: str = "jdbc", stage: str = "extract") -> tuple[DataFrame, str]:
    """Add the batch stamp column; returns the frame and the column's name.

    The run time is an argument rather than ``current_timestamp()`` so that a
    retried run can reuse the stamp of the batch it replaces.
    """
    name = stamp_column_name(source_type, stage)
    return df.withColumn(name, stamp_literal(run_time)), name
