"""Finding what repeats across a corpus by exchanging fingerprints.

A task names places in its texts by 64-bit fingerprints, settles what repeats
among its own texts, and sends each remaining name once, packed into one array
per bucket of names.  A bucket is sorted on its own and answers which of the
places repeat.  A very common name thus reaches its bucket once per task and
slice, however many places have it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.wordtable import slices

SENT = "bucket int, names binary, variants binary, docs binary, starts binary, ends binary"
_TYPES = {"names": np.uint64, "variants": np.uint64, "docs": np.int64, "starts": np.int32, "ends": np.int32}
# Added to the end of a range whose variant repeats.
WHOLE = 1 << 30


@dataclass
class Places:
    """Named ranges ``[start, end)`` of texts.

    A name of 0 needs no answer but counts as repeated.  ``variants`` tell
    places of one name apart, where a name stands for a part of the range only.
    """

    names: np.ndarray
    docs: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    variants: np.ndarray | None = None

    def __post_init__(self) -> None:
        if self.variants is None:
            self.variants = np.zeros(len(self.names), np.uint64)

    def __getitem__(self, chosen) -> Places:
        return Places(*(x[chosen] for x in (self.names, self.docs, self.starts, self.ends, self.variants)))


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    x = x + np.uint64(0x9E3779B97F4A7C15 * (seed + 1) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _judge(places: Places, keep_first: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which places repeat, which is the first of its name and variant, and which names have several variants."""
    n = len(places.names)
    repeated, first, mixed = np.zeros((3, n), bool)
    if not n:
        return repeated, first, mixed
    order = np.lexsort((places.starts, places.docs, places.variants, places.names))
    names, variants = places.names[order], places.variants[order]
    new_name = np.append(True, names[1:] != names[:-1])
    new = new_name | np.append(True, variants[1:] != variants[:-1])
    head = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    if keep_first:
        lead = order[head][group]
        repeated[order] = (places.docs[order] != places.docs[lead]) | (places.starts[order] != places.starts[lead])
    else:
        # A negative end says that the sender has more places of this kind.
        more = np.add.reduceat((places.ends[order] < 0).astype(int), head)
        repeated[order] = ((np.diff(np.append(head, n)) > 1) | (more > 0))[group]
    first[order[head]] = True
    kinds = np.add.reduceat(new.astype(int), np.flatnonzero(new_name))
    mixed[order] = (kinds > 1)[np.cumsum(new_name) - 1]
    return repeated, first, mixed


def text_size(df: DataFrame) -> int:
    """The bytes of all texts."""
    return df.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def repeated_places(df: DataFrame, size: int, name_places: Callable[[pa.RecordBatch], Places], keep_first: bool = False,
                    variants: bool = False, slice_bytes: int = 8 << 20) -> DataFrame:
    """One row per ``doc``, with the ``spans`` (packed pairs of start and end) of its places that repeat.

    ``df`` has ``doc`` and ``text``; ``name_places`` names places in a slice of
    it.  With ``keep_first`` the place of a name with the smallest doc and start
    does not count as repeated.  With ``variants``, a place whose variant repeats
    has ``WHOLE`` added to its end, and where a name has several variants, one
    place of each is returned as it is.

    There are as many buckets and parts of documents as texts of ``size`` bytes
    need for each to fit into a task.
    """
    buckets, parts = max(128, size >> 24), max(64, size >> 25)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", slice_bytes):
                places = name_places(batch)
                sure = places.names == 0
                settled, open_ = places[sure], places[~sure]
                repeated, first, _ = _judge(open_, keep_first)
                asked = open_[first]
                if not keep_first:
                    asked.ends = np.where(repeated[first], -asked.ends, asked.ends)
                done = open_[repeated]
                done.names = np.zeros(len(done.names), np.uint64)
                done.ends = done.ends + WHOLE * variants
                bucket = np.concatenate([asked.names % np.uint64(buckets), done.docs.view(np.uint64) % np.uint64(buckets),
                                         settled.docs.view(np.uint64) % np.uint64(buckets)]).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                columns = [np.concatenate([getattr(p, c) for p in (asked, done, settled)]).astype(t)[order] for c, t in _TYPES.items()]
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
                used = np.flatnonzero(np.diff(cuts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used.astype(np.int32)), *(pa.array([c[cuts[b]:cuts[b + 1]].tobytes() for b in used], pa.binary()) for c in columns)],
                    ["bucket", *_TYPES])

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        places = Places(**{c: np.frombuffer(b"".join(rows[c]), t) for c, t in _TYPES.items()})
        sure = places.names == 0
        open_ = places[~sure]
        repeated, first, mixed = _judge(open_, keep_first)
        again = open_[repeated & (open_.ends > 0)]
        again.ends = again.ends + WHOLE * variants
        found = [places[sure], again]
        if variants:
            one = open_[first & mixed]
            one.ends = np.abs(one.ends)
            found.append(one)
        docs, starts, ends = (np.concatenate([getattr(p, c) for p in found]).astype(_TYPES[c]) for c in ("docs", "starts", "ends"))
        part = (mix(docs.view(np.uint64), 3) % np.uint64(parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(parts + 1))
        used = np.flatnonzero(np.diff(cuts))
        return pd.DataFrame({"part": used.astype(np.int32)} | {
            name: [x[order][cuts[k]:cuts[k + 1]].tobytes() for k in used] for name, x in (("docs", docs), ("starts", starts), ("ends", ends))})

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        docs, starts, ends = (np.frombuffer(b"".join(rows[c]), _TYPES[c]) for c in ("docs", "starts", "ends"))
        order = np.argsort(docs, kind="stable")
        docs, spans = docs[order], np.stack([starts[order], ends[order]], axis=1)
        cuts = np.flatnonzero(np.append(True, docs[1:] != docs[:-1]))
        return pd.DataFrame({"doc": docs[cuts], "spans": [x.tobytes() for x in np.split(spans, cuts[1:])]})

    answers = df.mapInArrow(send, SENT).groupBy("bucket").applyInPandas(answer, "part int, docs binary, starts binary, ends binary")
    return answers.groupBy("part").applyInPandas(gather, "doc long, spans binary")


def ranges(spans: bytes | None) -> np.ndarray:
    """Unpack ``spans`` into rows of start and end."""
    return np.frombuffer(spans or b"", np.int32).reshape(-1, 2)


def covered(spans: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in one of the spans."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, spans[:, 0], 1)
    np.add.at(edges, spans[:, 1], -1)
    return np.cumsum(edges)[:size] > 0
