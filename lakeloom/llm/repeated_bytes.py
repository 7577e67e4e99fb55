"""Substring dedup over bytes by sorting buckets of suffixes.

Two equal windows of bytes must hold a sampled position at the same offset;
that is what a difference cover guarantees, and here the sample is chosen by
content: of all short strings in a window, the one with the least fingerprint.
Neighbouring windows mostly share their sample, and these ranges are ranked
first.  That settles long repeats, where a whole range stands elsewhere, and all
places whose sample is unique.  Only the suffixes in between, near the ends of
repeats, are dealt into buckets, each of which is sorted on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.repeats import WHOLE, Places, covered, mix, ranges, repeated_places, text_size
from lakeloom.llm.tables import stored

_BYTES = mix(np.arange(256, dtype=np.uint64), 5)
_LOW = np.uint64(0xFFFFFFFF)


def _read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a slice, and where each document begins."""
    texts = [x.encode("utf-8", "surrogatepass") if x else b"" for x in batch.column("text").to_pylist()]
    return np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum([len(x) for x in texts], dtype=np.int64)])


def string_names(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit name for the string of ``length`` bytes at each position, from powers of two."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    names, size, out, done = _BYTES[data], 1, None, 0
    while True:
        if length & size:
            if out is None:
                out = names
            else:
                n = len(names) - done
                out = out[:n] * np.uint64(0xD6E8FEB86659FD93) + names[done:]
                out ^= out >> np.uint64(32)
            done += size
        if done == length:
            return out[:len(data) - length + 1]
        names = names[:-size] * np.uint64(0x9E3779B97F4A7C15 + 2 * size) + names[size:]
        names ^= names >> np.uint64(29)
        size *= 2


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    rows = -(-len(values) // width)
    blocks = np.full(rows * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(rows, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def _sampled(batch: pa.RecordBatch, length: int, sample: int) -> Places:
    """Ranges of windows that share a sampled string, named by it, with all their bytes as the variant."""
    data, begins = _read(batch)
    ids = batch.column("doc").to_numpy(zero_copy_only=False)
    empty = np.zeros(0, np.int64)
    if len(data) < length:
        return Places(empty.astype(np.uint64), empty, empty, empty)
    names = string_names(data, sample)
    at = (_least(names & ~_LOW | np.arange(len(names), dtype=np.uint64), length - sample + 1) & _LOW).astype(np.int64)
    docs = np.repeat(np.arange(len(ids)), np.diff(begins))[:len(at)]
    new = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (docs[1:] != docs[:-1])))
    of = docs[new]
    # Windows that would cross the end of their document are none.
    ends = np.minimum(np.append(new[1:], len(at)), begins[of + 1] - length + 1)
    real = ends > new
    new, of, ends = new[real], of[real], ends[real]
    windows = string_names(data, length)
    whole = mix(mix(windows[new]) + windows[ends - 1], 1) + (ends - new).astype(np.uint64)
    return Places(mix(names[at[new]]) | np.uint64(1), ids[of], new - begins[of], ends - begins[of], whole)


def _split(spans: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Ranges that repeat as a whole, and those whose suffixes must be sorted."""
    found = ranges(spans)
    whole = found[:, 1] >= WHOLE
    return found[whole] - [0, WHOLE], found[~whole]


def _suffixes(batch: pa.RecordBatch, length: int) -> Places:
    """The suffixes of a slice that are still open, named by their first ``length`` bytes."""
    data, begins = _read(batch)
    ids = batch.column("doc").to_numpy(zero_copy_only=False)
    names = mix(string_names(data, length)) | np.uint64(1)
    starts = [np.flatnonzero(covered(_split(spans)[1], begins[i + 1] - begins[i])) + begins[i]
              for i, spans in enumerate(batch.column("spans").to_pylist())]
    of = np.repeat(np.arange(len(ids)), [len(x) for x in starts])
    at = np.concatenate([np.zeros(0, np.int64), *starts])
    return Places(names[at], ids[of], at - begins[of], at - begins[of] + length)


def remove_repeats(df: DataFrame, length: int = 400, sample: int = 128) -> DataFrame:
    """Remove every byte in a string of ``length`` bytes that also starts elsewhere.

    Texts count as UTF-8.  Returns ``doc_id, n_bytes, n_removed, n_spans, kept``:
    the maximal removed runs and the remaining bytes, which may begin or end
    inside a character.  NULL texts are empty.  A repeated row is a repeat of its
    whole text; rows without ``doc_id`` lose nothing.
    """
    df = df.select(F.col("doc_id").cast("long").alias("doc"), "text")
    known = df.where("doc IS NOT NULL")
    size = text_size(known)
    sampled = stored(repeated_places(known, size, lambda b: _sampled(b, length, sample), variants=True,
                                     slice_bytes=2 << 20), "sampled")
    suffixes = repeated_places(known.join(sampled, "doc"), size, lambda b: _suffixes(b, length), slice_bytes=2 << 20)
    # Both joins read the same shuffled texts, as all is one query from here on.
    joined = known.join(sampled, "doc", "left").join(suffixes.withColumnRenamed("spans", "windows"), "doc", "left")
    nameless = df.where("doc IS NULL").selectExpr("*", "CAST(NULL AS binary) AS spans", "CAST(NULL AS binary) AS windows")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans, windows in zip(*(batch.column(c).to_pylist() for c in ("text", "spans", "windows")), strict=True):
                data = (text or "").encode("utf-8", "surrogatepass")
                settled = _split(spans)[0]
                if not windows and not len(settled):
                    rows.append((len(data), 0, 0, data))
                    continue
                gone = covered(np.concatenate([settled + [0, length - 1], ranges(windows)]), len(data))
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((len(data), int(gone.sum()), runs, np.frombuffer(data, np.uint8)[~gone].tobytes()))
            sizes, removed, runs, kept = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), *(pa.array(x, pa.int64()) for x in (sizes, removed, runs)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return joined.unionByName(nameless).mapInArrow(
        clean, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
