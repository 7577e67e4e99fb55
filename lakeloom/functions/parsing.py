"""Parsing of hand-written settings and run-log text, as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts (after trimming and lower-casing) that switch a flag on.
TRUE_FLAGS = ("true", "y", "1")

# Text form of run-log times.
LOG_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


def flag_expr(text: Column) -> Column:
    """True for ``true``/``y``/``1`` in any case and padding, NULL when unset."""
    return F.when(text.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.lower(F.trim(text)).isin(*TRUE_FLAGS))


def int_or_null(text: Column) -> Column:
    """An integer setting; NULL when the text is not an integer."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("int"))


def is_json_object(text: Column) -> Column:
    """True when the text is one complete, valid JSON object.

    The parser stops after the first complete value, so the text is read once
    inside an array and once inside an object: whatever follows the value
    breaks at least one of them.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    held = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    ok = (listed.isNotNull() & held.isNotNull() & F.schema_of_variant(listed).startswith("ARRAY<OBJECT")
          & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1))
    return F.coalesce(ok, F.lit(False))


def json_row_count_expr(metadata: Column) -> Column:
    """The integer ``row_count`` of run-log metadata JSON, NULL if unreadable."""
    raw = F.get_json_object(metadata, "$.row_count")
    return F.when(is_json_object(metadata) & raw.rlike(r"^-?[0-9]+$"), raw.try_cast("bigint"))


def json_text_field(metadata: Column, field: str) -> Column:
    return F.get_json_object(metadata, f"$.{field}")


def log_time_expr(text: Column) -> Column:
    """Run-log ``yyyy-MM-dd HH:mm:ss`` text as a timestamp without time zone.

    Parsed straight to ``timestamp_ntz``, so the session time zone never
    shifts it; unreadable text gives NULL.
    """
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), text.try_cast("timestamp_ntz"))


def csv_list_expr(text: Column) -> Column:
    """Split on commas, trim the parts and drop empty ones; NULL gives []."""
    parts = F.transform(F.split(F.coalesce(text, F.lit("")), ","), lambda p: F.trim(p))
    return F.filter(parts, lambda p: p != F.lit(""))
