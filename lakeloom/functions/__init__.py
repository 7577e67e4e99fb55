"""Column expressions shared by operators, sources and pipelines."""

from lakeloom.functions.stamps import (
    STAMP_FORMAT,
    add_batch_stamp,
    format_stamp,
    stamp_column_name,
)
from lakeloom.functions.hashing import add_row_hash, row_hash_expr
from lakeloom.functions.keys import add_composite_key, composite_key_expr
from lakeloom.functions.parsing import flag_expr, json_row_count_expr, log_time_expr

__all__ = [
    "STAMP_FORMAT",
    "add_batch_stamp",
    "format_stamp",
    "stamp_column_name",
    "add_row_hash",
    "row_hash_expr",
    "add_composite_key",
    "composite_key_expr",
    "flag_expr",
    "json_row_count_expr",
    "log_time_expr",
]
