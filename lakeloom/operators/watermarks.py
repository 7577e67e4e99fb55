"""Watermark intervals: which source rows an extract reads.

An incremental (PE) extract reads the half-open interval ``(lwm, hwm]`` of
one ordered column; ``hwm`` of ``None`` (stored as ``-1``) means no upper
end.  Adjacent intervals ``(a, b]`` and ``(b, c]`` therefore never share a
row and together equal ``(a, c]``.  NULL mark values never match.  A
reingest ignores both marks and reads every row whose mark is not NULL.
A full (FE) extract reads everything.

Marks are stored as text; they are turned into typed literals here so the
comparison happens in the column's domain (integers as integers, times with
microseconds) and so that Spark can push the predicate into the source:
Parquet row-group statistics or the JDBC ``WHERE`` clause.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The accepted mark types and the Spark SQL type their text is read as.
MARK_TYPES = {
    "IntegerType": "bigint",
    "LongType": "bigint",
    "FloatType": "double",
    "DoubleType": "double",
    "DecimalType": "decimal(38,18)",
    "DateType": "date",
    "TimestampType": "timestamp",
}

OPEN_MARK = "-1"
EXTRACT_TYPES = ("FE", "PE")


class WatermarkError(ValueError):
    """A mark type or extract type that no run accepts."""


def check_mark_type(mark_type: str | None) -> str:
    if mark_type not in MARK_TYPES:
        raise WatermarkError(f"unsupported watermark type: {mark_type!r}")
    return MARK_TYPES[mark_type]


def check_extract_type(extract_type: str | None) -> str:
    if extract_type not in EXTRACT_TYPES:
        raise WatermarkError(f"unsupported extract type: {extract_type!r}")
    return extract_type


def is_open(hwm: str | None) -> bool:
    return hwm is None or str(hwm).strip() == OPEN_MARK


def mark_sql_type(df: DataFrame, column: str, mark_type: str) -> str:
    """The type a mark's text is cast to before comparing with ``column``.

    Date and time marks take the column's own flavour (``timestamp_ntz`` or
    ``timestamp``) so the wall-clock value is compared, to the microsecond.
    The text of a ``float`` is read as one, or it would not equal its own value.
    """
    target = check_mark_type(mark_type)
    if mark_type in ("FloatType", "DoubleType") and isinstance(df.schema[column].dataType, T.FloatType):
        return "float"
    if mark_type == "TimestampType":
        dtype = df.schema[column].dataType
        if isinstance(dtype, T.TimestampNTZType):
            return "timestamp_ntz"
    return target


def mark_literal(df: DataFrame, column: str, mark_type: str, value: str) -> Column:
    return F.lit(str(value).strip()).cast(mark_sql_type(df, column, mark_type))


def watermark_condition(df: DataFrame, column: str, mark_type: str, lwm: str | None,
                        hwm: str | None = None, reingest: bool = False) -> Column:
    """The predicate of one PE interval (or of a reingest)."""
    check_mark_type(mark_type)
    c = F.col(column)
    if reingest:
        return c.isNotNull()
    cond = c.isNotNull()
    if lwm is not None:
        cond = c > mark_literal(df, column, mark_type, lwm)
    if not is_open(hwm):
        cond = cond & (c <= mark_literal(df, column, mark_type, hwm))
    return cond


def watermark_bounded(df: DataFrame, column: str, mark_type: str, lwm: str, hwm: str) -> DataFrame:
    """Rows with ``lwm < column <= hwm``."""
    if is_open(hwm):
        raise WatermarkError("a bounded interval needs an upper mark")
    return df.where(watermark_condition(df, column, mark_type, lwm, hwm))


def watermark_open(df: DataFrame, column: str, mark_type: str, lwm: str) -> DataFrame:
    """Rows with ``column > lwm``: everything since the last run."""
    return df.where(watermark_condition(df, column, mark_type, lwm, None))


def watermark_reingest(df: DataFrame, column: str, mark_type: str) -> DataFrame:
    """Every row whose mark is not NULL, whatever the stored marks say."""
    return df.where(watermark_condition(df, column, mark_type, None, None, reingest=True))


def extract_filter(df: DataFrame, extract_type: str, column: str | None, mark_type: str | None,
                   lwm: str | None, hwm: str | None, reingest: bool = False) -> DataFrame:
    """Apply the interval an extract of ``extract_type`` reads.

    The mark type is validated for every extract type, before anything is
    read, so a misconfigured table fails fast.
    """
    check_extract_type(extract_type)
    check_mark_type(mark_type)
    if extract_type == "FE":
        return df
    if not column:
        raise WatermarkError("an incremental extract needs a watermark column")
    return df.where(watermark_condition(df, column, mark_type, lwm, hwm, reingest))
