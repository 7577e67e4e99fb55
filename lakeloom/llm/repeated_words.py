"""Substring dedup over words by recompression.

Each round first names every run of one symbol and then pairs of neighbours, of
which the left one must be on one side and the right one on the other side of
a split of all symbols.  A name depends only on what it stands for, so equal
passages get equal symbols inside, wherever they stand.  Every window of words
is tied to the highest symbol that it holds together with all that the
symbol's parse depended on; only where that symbol repeats in the corpus can the
window repeat, and there the windows themselves are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.repeats import Places, covered, mix, ranges, repeated_places, text_size
from lakeloom.llm.tables import stored

ROUNDS = 7


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words of a slice, and where each document begins."""
    texts = [(x or "").encode("utf-8", "surrogatepass").split() for x in batch.column("text").to_pylist()]
    begins = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(x) for x in texts], out=begins[1:])
    words = np.fromiter((xxhash.xxh3_64_intdigest(w) for ws in texts for w in ws), np.uint64, begins[-1])
    return words, begins


def compress(words: np.ndarray, begins: np.ndarray, rounds: int = ROUNDS) -> Iterator[tuple[np.ndarray, ...]]:
    """For each round its symbols: their names, and the words ``[left, right)`` their parse depends on.

    Runs of one word are named first, pairs in every round.  A symbol whose
    parse depends on where its document ends reaches past that end.
    """
    n = len(words)
    docs = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    edge = np.ones(n + 1, bool)
    edge[begins] = True
    edge[1:n] = (words[1:] != words[:-1]) | (docs[1:] != docs[:-1])
    left = np.flatnonzero(edge[:n])
    right = np.append(left[1:], n)[:len(left)]
    docs, names = docs[left], mix(words[left] + mix((right - left).astype(np.uint64)))
    left, right = left - 1, right + 1
    for level in range(rounds):
        yield names, left, right
        # A symbol of the lower half joins one of the upper half to its right.
        # One that is left alone depends on the neighbour it did not join.
        upper = mix(names, level + 1) >> np.uint64(63) == 1
        same = np.append(docs[1:] == docs[:-1], False)
        joins = ~upper & np.append(upper[1:], False) & same
        joined = np.append(False, joins[:-1])
        next_right = np.where(same, np.append(right[1:], 0), begins[docs + 1] + 1)
        next_left = np.where(np.append(False, same[:-1]), np.append(0, left[:-1]), begins[docs] - 1)
        pair = mix(names * np.uint64(3) + np.append(names[1:], names[:1]), level + 1)
        names = np.where(joins, pair, names)
        left, right = np.where(upper, next_left, left), np.where(upper, right, next_right)
        names, docs, left, right = (x[~joined] for x in (names, docs, left, right))
    yield names, left, right


def _tied_windows(batch: pa.RecordBatch, window: int) -> Places:
    """The windows of a slice, in ranges that are tied to one symbol."""
    words, begins = _words(batch)
    ids = batch.column("doc").to_numpy(zero_copy_only=False)
    docs = np.repeat(np.arange(len(ids)), np.diff(begins))
    open_ = np.arange(len(words))
    open_ = open_[open_ + window <= begins[docs + 1]]
    out = []
    levels = list(enumerate(compress(words, begins))) if len(words) else []
    for level, (names, left, right) in levels[::-2]:
        at = np.searchsorted(right, open_ + window, "right") - 1
        held = (at >= 0) & (left[at] >= open_)
        tied, at = open_[held], at[held]
        new = np.flatnonzero(np.append(True, at[1:] != at[:-1])) if len(at) else np.zeros(0, int)
        ends = tied[np.append(new[1:], len(at)) - 1] + 1 if len(at) else tied
        out.append((mix(names[at[new]], 50 + level) | np.uint64(1), tied[new], ends))
        open_ = open_[~held]
    # Windows inside a long run hold no whole symbol and are always compared.
    out.append((np.zeros(len(open_), np.uint64), open_, open_ + 1))
    names, starts, ends = (np.concatenate(x) for x in zip(*out, strict=True))
    of = docs[starts]
    return Places(names, ids[of], starts - begins[of], ends - begins[of])


def _window_names(words: np.ndarray, window: int) -> np.ndarray:
    """One name for each run of ``window`` words, put together from powers of two."""
    names, size, out, done = words, 1, None, 0
    while True:
        if window & size:
            out = names if out is None else mix(out[:len(names) - done]) * np.uint64(5) + names[done:][:len(out)]
            done += size
        if done == window:
            return out[:max(0, len(words) - window + 1)]
        names = mix(names[:-size] if size < len(names) else names[:0], size) * np.uint64(3) + names[size:]
        size *= 2


def _compared_windows(batch: pa.RecordBatch, window: int) -> Places:
    """The windows of a slice whose symbol repeats, named by their words."""
    words, begins = _words(batch)
    ids = batch.column("doc").to_numpy(zero_copy_only=False)
    names = _window_names(mix(words), window) | np.uint64(1)
    starts = [np.flatnonzero(covered(ranges(spans), begins[i + 1] - begins[i])) + begins[i]
              for i, spans in enumerate(batch.column("spans").to_pylist())]
    of = np.repeat(np.arange(len(ids)), [len(x) for x in starts])
    at = np.concatenate([np.zeros(0, int), *starts])
    return Places(names[at], ids[of], at - begins[of], at - begins[of] + window)


def remove_repeats(df: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word in a window of words that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or before it in the
    same document.  Returns ``doc_id, n_words, n_removed, kept``, where ``kept``
    is the text of the remaining words, joined by one blank.  NULL texts have no
    words.  Repeated rows are one document; rows without ``doc_id`` lose nothing.
    """
    df = df.select(F.col("doc_id").cast("long").alias("doc"), "text")
    known = df.where("doc IS NOT NULL")
    size = text_size(known)
    tied = stored(repeated_places(known, size, lambda b: _tied_windows(b, window)), "tied")
    repeated = repeated_places(known.join(tied, "doc"), size, lambda b: _compared_windows(b, window), keep_first=True)
    # Both joins read the same shuffled texts, as all is one query from here on.
    joined = known.join(repeated, "doc", "left")
    nameless = df.where("doc IS NULL").selectExpr("*", "CAST(NULL AS binary) AS spans")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, dropped, texts = [], [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                words, gone = (text or "").encode("utf-8", "surrogatepass").split(), 0
                counts.append(len(words))
                if spans:
                    keep = ~covered(ranges(spans), len(words))
                    gone = len(words) - int(keep.sum())
                    words = [words[i] for i in np.flatnonzero(keep)]
                dropped.append(gone)
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"])

    return joined.unionByName(nameless).mapInArrow(clean, "doc_id long, n_words long, n_removed long, kept string")
