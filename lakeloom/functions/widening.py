"""Reconciling the schemas of batches whose columns changed over time.

A column that only some batches have is NULL in the others.  A column whose
type changed takes the narrowest type that holds every value of both: a
wider number, decimal or time, else text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whole-number types from narrow to wide, with their greatest count of digits.
INTEGER_DIGITS = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}
MAX_PRECISION = 38


def _decimal_parts(dtype: T.DataType) -> tuple[int, int] | None:
    """Digits before and after the point, for whole numbers and decimals."""
    if isinstance(dtype, T.DecimalType):
        return dtype.precision - dtype.scale, dtype.scale
    digits = INTEGER_DIGITS.get(type(dtype))
    return None if digits is None else (digits, 0)


def wider_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """The narrowest type that keeps every value of both types."""
    if a == b:
        return a
    kinds = {type(a), type(b)}
    if kinds <= set(INTEGER_DIGITS):
        return max(a, b, key=lambda t: INTEGER_DIGITS[type(t)])
    if T.DoubleType in kinds and kinds <= {T.DoubleType, T.FloatType, T.ByteType, T.ShortType, T.IntegerType}:
        return T.DoubleType()
    if kinds <= {T.DateType, T.TimestampNTZType} or kinds == {T.TimestampType, T.TimestampNTZType}:
        return T.TimestampNTZType()
    left, right = _decimal_parts(a), _decimal_parts(b)
    if left and right:
        whole, scale = max(left[0], right[0]), max(left[1], right[1])
        if whole + scale <= MAX_PRECISION:
            return T.DecimalType(whole + scale, scale)
    return T.StringType()


def merged_schema(schemas: Iterable[T.StructType]) -> T.StructType:
    """The columns of all schemas, the last schema's order first, in their wider types."""
    schemas = list(schemas)
    types: dict[str, T.DataType] = {}
    for schema in schemas:
        for field in schema.fields:
            types[field.name] = wider_type(types.get(field.name, field.dataType), field.dataType)
    order = list(dict.fromkeys(f.name for schema in reversed(schemas) for f in schema.fields))
    return T.StructType([T.StructField(name, types[name]) for name in order])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with exactly the columns and types of ``schema``; absent columns are NULL."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f"`{f.name}`") if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])
