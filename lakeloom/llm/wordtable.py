"""A table of distinct text chunks and their token ids.

Where a tokenizer never merges across chunk borders, the ids of a text are
the ids of its chunks, one after another.  Corpora repeat most of their
words, so each distinct chunk is encoded once per worker and the texts are
put together by lookup.
"""

from __future__ import annotations

import ctypes
import gc
import sys
from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class ChunkTable:
    """Maps chunks to their ids, held as packed 32-bit integers.

    ``encode`` turns a list of chunks into a list of id lists, plain or packed.  Once the table
    holds ``max_chunks``, those not used lately make room for new ones, which
    bounds its memory and never changes a result.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int] | bytes]], max_chunks: int = 600_000):
        self._encode = encode
        self._max_chunks = max_chunks
        self._ids: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def ids(self, texts: list[list[str]]) -> list[bytes]:
        """The joined ids of each text, given as its list of chunks."""
        self._learn(set().union(*texts))
        find = self._ids.__getitem__
        return [b"".join(map(find, chunks)) for chunks in texts]

    def each(self, chunks: list[str]) -> list[bytes]:
        """The ids of each chunk, given once each."""
        found = list(map(self._ids.get, chunks))
        missing = [i for i, ids in enumerate(found) if ids is None]
        if missing:
            self._learn({chunks[i] for i in missing})
            for i in missing:
                found[i] = self._ids[chunks[i]]
        return found

    def _learn(self, chunks: set[str]) -> None:
        if len(self._ids) > self._max_chunks // 2:
            self._ids, self._older = {}, self._ids
        missing = chunks.difference(self._ids)
        for chunk in missing.intersection(self._older):
            self._ids[chunk] = self._older.pop(chunk)
        missing = list(missing.difference(self._ids))
        for chunk, ids in zip(missing, self._encode(missing), strict=True):
            self._ids[chunk] = ids if isinstance(ids, bytes) else array("i", ids).tobytes()


_tables: dict[str, ChunkTable] = {}


def worker_table(tokenizer_file: str, build: Callable[[str], ChunkTable]) -> ChunkTable:
    """The worker's table for a tokenizer, kept from task to task; there is one at a time."""
    if tokenizer_file not in _tables:
        free_tables()
        _tables[tokenizer_file] = build(tokenizer_file)
    return _tables[tokenizer_file]


def free_tables() -> None:
    """Give the table's memory back, for work in the same worker that has no use for it."""
    if _tables:
        _tables.clear()
        gc.collect()
    release_unused()


def release_unused() -> None:
    """Return to the system what this worker has freed but still holds.

    Workers outlive their tasks and take turns, so an executor's memory holds
    those that wait as well as those that run.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (trim := getattr(ctypes.CDLL(None), "malloc_trim", None)):
        trim(0)


def id_lists(ids: list[bytes]) -> pa.Array:
    """An Arrow ``list<int32>`` column from packed ids."""
    offsets = np.zeros(len(ids) + 1, np.int32)
    np.cumsum([len(x) // 4 for x in ids], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterable[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``max_bytes`` of ``column``.

    A single longer text makes a part of its own.
    """
    sizes = np.array([0 if x is None else x for x in pc.binary_length(batch.column(column)).to_pylist()], np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield batch.slice(start, stop - start)
        start = stop
