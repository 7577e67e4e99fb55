"""SentencePiece encoding and decoding by a table of distinct marked words.

No piece of the model crosses from a word into the blank after it, so a text
is cut before every run of blanks, each distinct chunk is segmented once and
the ids are joined back by position.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.wordtable import ChunkTable, id_lists, slices

MARK = "▁"
_CHUNK = re.compile("[ ▁]+[^ ▁]*")
# Texts are encoded about so many bytes at a time.
SLICE_BYTES = 1 << 20


@lru_cache(maxsize=2)
def _processor(model_file: str) -> sentencepiece.SentencePieceProcessor:
    processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
    if any(MARK in processor.id_to_piece(i).lstrip(MARK) for i in range(processor.get_piece_size())):
        raise ValueError("a piece of this model crosses a word border")
    return processor


@lru_cache(maxsize=2)
def _table(model_file: str) -> ChunkTable:
    processor = _processor(model_file)
    # A last blank with no word after it is a chunk of nothing but its mark.
    blank = [processor.piece_to_id(MARK)]
    return ChunkTable(lambda chunks: [ids if chunk else blank for chunk, ids in zip(
        chunks, processor.encode(chunks, num_threads=1), strict=True)])


def marked_words(text: str) -> list[str]:
    """Cut a text before each run of blanks.

    The library puts one blank before whatever it encodes, so every chunk is
    given without its first one.
    """
    if not text:
        return []
    if MARK not in text and "  " not in text and text[0] != " " and text[-1] != " ":
        return text.split(" ")
    return [chunk[1:] for chunk in _CHUNK.findall(" " + text)]


def _encoded(batches: Iterator[pa.RecordBatch], model_file: str, text: str, ids: str) -> Iterator[pa.RecordBatch]:
    table, end = _table(model_file), _processor(model_file).eos_id().to_bytes(4, "little")
    for whole in batches:
        for batch in slices(whole, text, SLICE_BYTES):
            chunks = [marked_words(x or "") for x in batch.column(text).to_pylist()]
            coded = id_lists([x + end for x in table.ids(chunks)])
            yield pa.RecordBatch.from_arrays([*batch.columns, coded], [*batch.schema.names, ids])


def _decoded(batches: Iterator[pa.RecordBatch], model_file: str, ids: str, decoded: str) -> Iterator[pa.RecordBatch]:
    processor = _processor(model_file)
    for batch in batches:
        # One list of numbers at a time, as they take far more room than packed ids.
        lists = (x.values for x in batch.column(ids))
        texts = [processor.decode(x.to_numpy(zero_copy_only=False).tolist()) if x else "" for x in lists]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, decoded])


def encode(df: DataFrame, model_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add ``ids array<int>``: the pieces of ``text`` and the model's end id.

    NULL and empty texts have the end id alone.  An existing column named
    ``ids`` is replaced.  The model must be readable on every machine.
    """
    kept = df.drop(ids)
    schema = kept.select("*", F.array(F.lit(0)).alias(ids)).schema
    return kept.mapInArrow(lambda batches: _encoded(batches, model_file, text, ids), schema)


def decode(df: DataFrame, model_file: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add ``decoded string``: the text that ``ids`` stand for (NULL: empty)."""
    kept = df.drop(decoded)
    schema = kept.select("*", F.lit("").alias(decoded)).schema
    return kept.mapInArrow(lambda batches: _decoded(batches, model_file, ids, decoded), schema)


def round_trip(df: DataFrame, model_file: str, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``encode`` and ``decode`` in one pass, so that ids go through one worker only."""
    kept = df.drop(ids, decoded)
    schema = kept.select("*", F.array(F.lit(0)).alias(ids), F.lit("").alias(decoded)).schema
    return kept.mapInArrow(
        lambda batches: _decoded(_encoded(batches, model_file, text, ids), model_file, ids, decoded), schema)
