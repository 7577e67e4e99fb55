"""Packing tokenized documents into sequences of a fixed length.

How well pieces fit together depends on their lengths only, so the packing is
planned on the histogram of lengths, which has at most ``capacity`` entries
however large the corpus is.  The plan first takes combinations that fill a
sequence exactly (one, two or three partners found by the sum that is still
missing), as often as their counts allow, and then places the rest by best
fit.  Spark numbers the pieces of each length and reads their places from the
plan.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from lakeloom.llm.wordtable import ChunkTable, release_unused, slices, worker_table

# A stop after a word begins a token of its own, unless other signs stand before it.
_STOP_IN_SIGNS = re.compile("[^ \\nA-Za-z0-9À-ÖØ-öø-ÿ][.,]")
_STOP_AFTER_WORD = re.compile("(?<=[A-Za-z0-9À-ÖØ-öø-ÿ])(?=[.,])")
# Words the tokenizer reads as one run of letters.
_PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Byte-level vocabularies write bytes that cannot be printed as letters from 256 on.
_UNPRINTED = {byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])}


def _table(tokenizer_file: str) -> ChunkTable:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    # Plain words need no normalising and no search for token borders: all new ones are read as one text.
    words_only = Tokenizer(tokenizer.model)
    words_only.add_tokens([token for _, token in sorted(tokenizer.get_added_tokens_decoder().items())])
    words_only.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
    ends_word[[i for token, i in tokenizer.get_vocab().items() if token.endswith(tokenizer.model.end_of_word_suffix)]] = True

    def encode(chunks: list[str]) -> list[bytes]:
        out: list = [None] * len(chunks)
        plain = [i for i, chunk in enumerate(chunks) if _PLAIN.fullmatch(chunk)]
        if plain:
            spelled = " ".join([chunks[i] for i in plain]).lower().encode().decode("latin-1").translate(_UNPRINTED)
            read = words_only.encode_batch_fast([spelled.replace(chr(_UNPRINTED[32]), " ")], add_special_tokens=False)
            ids = np.array(read[0].ids, np.int32)
            ends = 4 * (np.flatnonzero(ends_word[ids]) + 1)
            packed = ids.tobytes()
            for i, a, b in zip(plain, [0, *ends[:-1].tolist()], ends.tolist(), strict=True):
                out[i] = packed[a:b]
        other = [i for i, ids in enumerate(out) if ids is None]
        for i, coded in zip(other, tokenizer.encode_batch_fast([chunks[i] for i in other], add_special_tokens=False), strict=True):
            out[i] = np.array(coded.ids, np.int32).tobytes()
        return out

    return ChunkTable(encode, max_chunks=300_000)


def _evened(text: str | None) -> str:
    """A text whose blanks separate what the tokenizer reads one by one, written alike where it makes no difference.

    It drops white space, never joins tokens across it, and reads all letters in
    lower case.  Beyond Latin-1 that is left to it, as some letters depend on
    their neighbours.
    """
    text = text or ""
    try:
        text.encode("latin-1")
        text = text.lower()
    except UnicodeEncodeError:
        pass
    if _STOP_IN_SIGNS.search(text):
        text = _STOP_AFTER_WORD.sub(" ", text)
    else:
        text = text.replace(".", " .").replace(",", " ,")
    return text.replace("\n", " ")


def _token_ids(texts: list[str | None], table: ChunkTable) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in one array, and where each text begins."""
    split = pc.split_pattern(pa.array([_evened(x) for x in texts], pa.string()), " ")
    words = split.flatten().dictionary_encode()
    coded = table.each(words.dictionary.to_numpy(zero_copy_only=False).tolist())
    held = np.frombuffer(b"".join(coded), np.int32)
    sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
    word = words.indices.to_numpy()
    lengths = sizes[word]
    ends = np.cumsum(lengths)
    ids = held[np.arange(ends[-1] if len(ends) else 0) + np.repeat((np.cumsum(sizes) - sizes)[word] - ends + lengths, lengths)]
    return ids, np.append(0, ends)[split.offsets.to_numpy()]


def token_pieces(df: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenize documents and cut those over ``capacity`` tokens.

    Takes ``doc_id`` and ``text`` (NULL: empty) and returns ``doc_id, piece,
    start, length, ids``; ``ids`` are little-endian 32-bit integers.  Every
    document ends with ``end_id``, so an empty one has a piece of length 1.
    Repeated rows give repeated pieces.
    """

    end, step = end_id.to_bytes(4, "little"), 4 * capacity

    def cut(batch: pa.RecordBatch, table: ChunkTable) -> pa.RecordBatch:
        ids, begins = _token_ids(batch.column("text").to_pylist(), table)
        coded = [ids[a:b].tobytes() for a, b in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True)]
        rows = [(d, at // step, at // 4, (ids + end)[at:at + step])
                for d, ids in zip(batch.column("doc_id").to_pylist(), coded, strict=True)
                for at in range(0, len(ids) + 4, step)]
        docs, pieces, starts, ids = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(docs, pa.int64()), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
             pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
            ["doc_id", "piece", "start", "length", "ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_unused()
        table = worker_table(tokenizer_file, _table)
        for whole in batches:
            for batch in slices(whole, "text", 1 << 20):
                yield cut(batch, table)
        release_unused()

    return df.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary")


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, Counter]]:
    """``(how often, lengths in the sequence)`` for all pieces counted by length."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    plan: list[tuple[int, Counter]] = []

    def take(lengths: list[int]) -> bool:
        need = Counter(lengths)
        times = min(int(left[x]) // n for x, n in need.items())
        if times:
            for x, n in need.items():
                left[x] -= times * n
            plan.append((times, need))
        return times > 0

    def pairs(total: int) -> np.ndarray:
        """The larger parts of all two available lengths that add up to ``total``."""
        low = (total + 1) // 2
        larger = np.arange(low, total)
        return larger[(left[larger] > 0) & (left[total - larger] > 0)][::-1] if total > 1 else larger[:0]

    if left[capacity]:
        take([capacity])
    for first in range(capacity - 1, 0, -1):
        gap = capacity - first
        if left[first]:
            take([first, gap])
        for second in pairs(gap) if left[first] else ():
            if not left[first]:
                break
            take([first, int(second), int(gap - second)])
        for second in np.flatnonzero(left[:gap])[::-1] if left[first] else ():
            if 3 * second < gap or not left[first]:
                break
            for third in pairs(int(gap - second)):
                take([first, int(second), int(third), int(gap - second - third)])

    # Best fit for the rest: (room, order of opening) -> sequences that look alike.
    alike: dict[tuple[int, int], tuple[int, Counter]] = {}
    rooms: list[tuple[int, int]] = []

    def put(times: int, held: Counter) -> None:
        key = (capacity - sum(x * n for x, n in held.items()), len(alike))
        while key in alike:
            key = (key[0], key[1] + 1)
        alike[key] = (times, held)
        insort(rooms, key)

    for length in range(capacity, 0, -1):
        count = int(left[length])
        while count:
            at = bisect_left(rooms, (length, -1))
            if at == len(rooms):
                each = capacity // length
                if count >= each:
                    put(count // each, Counter({length: each}))
                if count % each:
                    put(1, Counter({length: count % each}))
                break
            key = rooms.pop(at)
            times, held = alike.pop(key)
            each = min(key[0] // length, count)
            filled = min(times, count // each)
            put(filled, held + Counter({length: each}))
            if times > filled:
                put(times - filled, held)
            count -= filled * each
    return plan + list(alike.values())


def _places(plan: list[tuple[int, Counter]]) -> dict[str, np.ndarray]:
    """For every run of equal pieces in the plan: where its numbers begin and lead."""
    rows, used, sequence = [], Counter(), 0
    for times, held in plan:
        offset = 0
        for length, each in sorted(held.items(), reverse=True):
            rows.append((length << 44 | used[length], times, sequence, offset))
            used[length] += times * each
            offset += length * each
        sequence += times
    keys, times, sequences, offsets = np.array(sorted(rows), np.int64).reshape(-1, 4).T
    return {"keys": keys, "times": times, "sequences": sequences, "offsets": offsets}


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Columns of these names are replaced.  ``pieces`` is read twice, so store it
    first if it is costly.  An empty table stays empty.
    """
    pieces = pieces.drop("sequence_id", "offset")
    histogram = pieces.groupBy("length").count().collect()
    places = _places(plan_sequences({r["length"]: r["count"] for r in histogram}, capacity))

    # Number the pieces of a length in many parts, as one length may hold most of them.
    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("length", "_part").count().select(
        "length", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("length", "_part").orderBy("doc_id", "piece")
    numbered = (dealt.withColumn("_nth", F.row_number().over(inside) - 1)
                .join(starts, ["length", "_part"])
                .select(*pieces.columns, (F.col("_before") + F.col("_nth")).alias("_nth")))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            length, nth = rows["length"].to_numpy(), rows.pop("_nth").to_numpy()
            at = np.searchsorted(places["keys"], length << 44 | nth, "right") - 1
            nth = nth - (places["keys"][at] & (1 << 44) - 1)
            rows["sequence_id"] = places["sequences"][at] + nth % places["times"][at]
            rows["offset"] = places["offsets"][at] + nth // places["times"][at] * length
            yield rows

    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return numbered.mapInPandas(place, schema)
