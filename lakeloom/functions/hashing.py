"""Row content hashes for change detection.

Two encodings are offered:

* ``safe`` (the default): each column is written ``<character count>:<text>``
  or ``N`` when NULL, then all are concatenated and hashed.  The length
  prefix makes the encoding unambiguous (``("ab", "c")`` and ``("a", "bc")``
  differ) and NULLs no longer erase the hash.
* ``concat``: the plain concatenation of the texts, NULL when any column
  is NULL.  Kept so hashes of batches landed with it can be compared.

Text is "the value as Spark casts it to string"; binary columns are written
as hex so the hash is defined over text.  Everything is a built-in
expression, so hashing stays inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HASH_COLUMN = "hash"


def _as_text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.BinaryType):
        return F.hex(F.col(name))
    return F.col(name).cast("string")


def row_hash_expr(df: DataFrame, columns: Sequence[str] | None = None, mode: str = "safe") -> Column:
    """Lower-case hex SHA-256 over ``columns`` (all columns when omitted)."""
    names = list(columns) if columns is not None else list(df.columns)
    if not names:
        raise ValueError("row hash needs at least one column")
    texts = [_as_text(df, n) for n in names]
    if mode == "concat":
        return F.sha2(F.concat(*texts), 256)
    if mode != "safe":
        raise ValueError(f"unknown hash mode: {mode!r}")
    # concat() is NULL when the text is NULL, so coalesce() supplies the "N";
    # no conditional branches keeps the cast a common subexpression.
    parts = [F.coalesce(F.concat(F.char_length(t).cast("string"), F.lit(":"), t), F.lit("N")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def add_row_hash(df: DataFrame, columns: Sequence[str] | None = None, mode: str = "safe",
                 name: str = HASH_COLUMN) -> DataFrame:
    """Add the hash column computed over ``columns`` in the given order."""
    return df.withColumn(name, row_hash_expr(df, columns, mode))
