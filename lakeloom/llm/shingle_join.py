"""Similarity join of documents on the Jaccard similarity of their word shingles.

Candidates come from PartEnum signatures.  Two sets that are similar enough
differ in a bounded number of shingles.  All shingles are dealt into groups of
partitions, so many that in at least one group most partitions cannot hold a
difference, and every subset of so many partitions gives one signature; similar
sets of about the same size share a signature for sure.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.components import components
from lakeloom.llm.repeats import mix
from lakeloom.llm.tables import stored
from lakeloom.llm.wordtable import slices

# From so many differences on, signatures come from groups of two partitions.
FEW = 7
# Sets up to this size keep the signatures of empty partitions.
TINY = 12
# Signature groups up to this size are handed on as pairs.
SMALL_GROUP = 16
# Sets that are compared in one place come in blocks of about this many.
BLOCK_SETS = 2048
# 64-bit words of a sketch.
SKETCH_WORDS = 32

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def shingle_sets(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of all texts of a slice, and where each text's begin.

    Shingles are named by 64 bits.  A text with fewer words than ``size`` has
    them all as its one shingle, a text without words has none.
    """
    texts = [(x or "").encode("utf-8", "surrogatepass").translate(_LOWER).split() for x in batch.column("text").to_pylist()]
    lengths = np.array([len(x) for x in texts], np.int64)
    begins = np.concatenate([[0], np.cumsum(lengths)])
    words = np.fromiter((xxhash.xxh3_64_intdigest(w) for ws in texts for w in ws), np.uint64, begins[-1])
    names, ends = words.copy(), words
    for step in range(1, size):
        ends = ends[1:]
        names[:len(ends)] = mix(names[:len(ends)], step) * np.uint64(3) + ends
    docs = np.repeat(np.arange(len(texts)), lengths)
    whole = np.arange(len(words)) + size <= begins[docs + 1]
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    names = np.concatenate([names[whole], np.array([xxhash.xxh3_64_intdigest(b" ".join(texts[i])) for i in short], np.uint64)])
    docs = np.concatenate([docs[whole], short])
    order = np.lexsort((names, docs))
    names, docs = names[order], docs[order]
    new = np.append(True, (names[1:] != names[:-1]) | (docs[1:] != docs[:-1]))[:len(names)]
    return names[new], np.searchsorted(docs[new], np.arange(len(texts) + 1))


def signatures(names: np.ndarray, begins: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of sets and the set that each belongs to.

    Sizes fall into bands so wide that similar sets are in the same band or in
    neighbouring ones; each set takes part in its own band and the next.  Where
    sets of a band may differ in few shingles, every three of the partitions left
    over give a signature; else there are groups of two partitions, of which one
    stays equal in some group.

    Partitions without shingles would tie unlike sets together and give no
    signature, except for tiny sets.  For larger ones, a similar set that has
    nothing but empty partitions in common is next to impossible.
    """
    sizes = np.diff(begins)
    own = np.floor(np.log(np.maximum(sizes, 1)) / -math.log(similarity) + 1e-9).astype(np.int64)
    owner_of = np.repeat(np.arange(len(sizes)), sizes)
    found, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for band in (own, own + 1):
        largest = np.ceil(similarity ** -(band + 1.0))
        differ = np.floor((1 - similarity) / (1 + similarity) * 2 * largest + 1e-9).astype(np.int64)
        for few in range(FEW + 1):
            chosen = (sizes > 0) & (differ == few if few < FEW else differ >= FEW)
            if not chosen.any():
                continue
            parts, spare = (few + 3, few) if few < FEW else (2, 1)
            groups = np.where(chosen, differ // (spare + 1) + 1, 0)
            first = np.concatenate([[0], np.cumsum(groups * parts)])
            taken = chosen[owner_of]
            of, held = owner_of[taken], names[taken]
            place = first[of] + (held % (groups[of] * parts).astype(np.uint64)).astype(np.int64)
            sums = np.zeros(first[-1], np.uint64)
            np.add.at(sums, place, mix(held, 11))
            filled = np.bincount(place, minlength=first[-1]).reshape(-1, parts)
            sums = sums.reshape(-1, parts)
            owner = np.repeat(np.arange(len(sizes)), groups)
            group = np.arange(len(owner)) - first[owner] // parts
            for subset in combinations(range(parts), parts - spare):
                name = mix((band[owner] << 32 | group << 10 | sum(1 << i for i in subset)).astype(np.uint64))
                for part in subset:
                    name = mix(name + sums[:, part])
                full = (filled[:, subset].sum(axis=1) > 0) | (sizes[owner] <= TINY)
                found.append(name[full])
                owners.append(owner[full])
    return np.concatenate(found), np.concatenate(owners)


def _set_names(names: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One name for each set; equal sets have equal names, the empty set has 0."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(names, 23))])
    sizes = np.diff(begins)
    return np.where(sizes > 0, mix(sums[begins[1:]] - sums[begins[:-1]] + sizes.astype(np.uint64)), np.uint64(0)).view(np.int64)


def _candidates(df: DataFrame, size: int, similarity: float) -> DataFrame:
    """Rows of three kinds, by ``kind``.

    ``doc``: a document, its set and the set's size.  ``pair``: two sets that
    share a signature.  ``crowd``: a signature of many sets and one of them.
    """
    buckets = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                parts, done = [], 0
                for part in slices(batch, "text", 1 << 19):  # signatures take many times the room of their texts
                    names, begins = shingle_sets(part, size)
                    signs, owners = signatures(names, begins, similarity)
                    parts.append((signs, owners + done, _set_names(names, begins), np.diff(begins)))
                    done += part.num_rows
                signs, owners, sets, sizes = map(np.concatenate, zip(*parts, strict=True))
                first = np.zeros(len(sets), bool)
                first[np.unique(sets, return_index=True)[1]] = True
                signs, owners = signs[first[owners]], owners[first[owners]]
                docs = batch.column("doc").to_numpy(zero_copy_only=False)
                out = []
                for key, columns in ((signs, (signs, sets[owners])), (docs.view(np.uint64), (docs, sets, sizes))):
                    bucket = (mix(key) % np.uint64(buckets)).astype(np.int64)
                    order = np.argsort(bucket, kind="stable")
                    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
                    out += [[c[order][cuts[b]:cuts[b + 1]].tobytes() for b in range(buckets)] for c in columns]
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets, dtype=np.int32)), *(pa.array(x, pa.binary()) for x in out)],
                                                 ["bucket", "signs", "owners", "docs", "sets", "sizes"])

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        read = lambda column: np.frombuffer(b"".join(rows[column]), np.int64)
        signs, owners = read("signs"), read("owners")
        order = np.lexsort((owners, signs))
        signs, owners = signs[order], owners[order]
        new = np.append(True, (signs[1:] != signs[:-1]) | (owners[1:] != owners[:-1]))[:len(signs)]
        signs, owners = signs[new], owners[new]
        begins = np.flatnonzero(np.append(True, signs[1:] != signs[:-1])[:len(signs)])
        members = np.repeat(np.diff(np.append(begins, len(signs))), np.diff(np.append(begins, len(signs))))
        pairs = [np.zeros((2, 0), np.int64)]
        for apart in range(1, SMALL_GROUP):
            at = np.flatnonzero((signs[apart:] == signs[:-apart]) & (members[apart:] <= SMALL_GROUP))
            pairs.append(np.stack([owners[at], owners[at + apart]]))
        pairs = np.unique(np.concatenate(pairs, axis=1), axis=1)
        crowd = members > SMALL_GROUP
        return pd.concat([
            pd.DataFrame({"kind": "doc", "a": read("docs"), "b": read("sets"), "size": read("sizes")}),
            pd.DataFrame({"kind": "pair", "a": pairs[0], "b": pairs[1], "size": 0}),
            pd.DataFrame({"kind": "crowd", "a": signs[crowd], "b": owners[crowd], "size": 0})])

    packed = "bucket int, signs binary, owners binary, docs binary, sets binary, sizes binary"
    return df.mapInArrow(send, packed).groupBy("bucket").applyInPandas(meet, "kind string, a long, b long, size long")


def sketches(names: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A row of bits for each set, which tell of each share of all shingles if the set has an odd number of them.

    The sketches of two sets differ in no more bits than the sets in shingles.
    """
    owner, place = np.repeat(np.arange(len(begins) - 1), np.diff(begins)), mix(names, 31) % np.uint64(64 * SKETCH_WORDS)
    bits = np.zeros((len(begins) - 1, SKETCH_WORDS), np.uint64)
    np.bitwise_xor.at(bits, (owner, (place >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (place & np.uint64(63)))
    return bits


def _sets(df: DataFrame, docs: DataFrame, nodes: DataFrame, size: int, sketched: bool) -> DataFrame:
    """``node, size, shingles`` for the sets in ``nodes``; ``shingles`` is a sketch of them if ``sketched``."""
    first = docs.join(nodes, "node").groupBy("node").agg(F.min("doc").alias("doc"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                names, begins = shingle_sets(batch, size)
                held = sketches(names, begins) if sketched else [names[a:b] for a, b in zip(begins[:-1], begins[1:], strict=True)]
                rows = pa.RecordBatch.from_arrays(
                    [batch.column("node"), pa.array(np.diff(begins)), pa.array([x.tobytes() for x in held], pa.binary())],
                    ["node", "size", "shingles"])
                # Rows may repeat a document's id with another text.
                yield rows.filter(pa.array(_set_names(names, begins) == batch.column("node").to_numpy()))

    return stored(df.join(first, "doc").select("node", "text").mapInArrow(read, "node long, size long, shingles binary")
                  .dropDuplicates(["node"]), "sets")


def _asked(asked: pd.DataFrame, nodes: np.ndarray) -> np.ndarray:
    """Which of the sorted ``nodes`` are to be compared, above the diagonal; below it, marks have no meaning."""
    a, b = (np.searchsorted(nodes, asked[c].to_numpy()) for c in ("a", "b"))
    ask = np.zeros((len(nodes), len(nodes)), bool)
    ask[np.minimum(a, b), np.maximum(a, b)] = True
    crowded = asked["sign"].to_numpy() != 0
    a, signs = a[crowded], asked["sign"].to_numpy()[crowded]
    order = np.argsort(signs, kind="stable")
    for members in np.split(a[order], np.flatnonzero(np.diff(signs[order])) + 1):
        ask[np.ix_(members, members)] = True
    return ask


def _linked(pairs: DataFrame, crowd: DataFrame, sets_of: Callable[[DataFrame, bool], DataFrame], similarity: float) -> DataFrame:
    """Links ``a, b`` between sets that are similar enough, as many as their components need.

    Candidates are ``pairs a, b`` and all sets of one ``sign`` of ``crowd``.  Sets
    that these connect are compared in one place, so that each travels there
    once.  Many connected sets are split into blocks, and any two blocks meet.
    Sketches come first, and only sets that these can't tell apart follow.
    """
    least = crowd.groupBy("sign").agg(F.min("node").alias("a"))
    near = stored(components(pairs.union(crowd.join(least, "sign").select("a", "node"))), "near")
    blocks = near.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    placed = near.join(blocks, "component").select(
        "node", "component", "blocks", F.pmod(F.xxhash64("node"), "blocks").alias("block"))
    of = lambda side: placed.select(F.col("node").alias(side), "component", F.col("block").alias(f"block_{side}"))
    x, y = F.least("block_a", "block_b").alias("x"), F.greatest("block_a", "block_b").alias("y")
    few = pairs.join(of("a"), "a").join(of("b").drop("component"), "b").select(
        "component", x, y, "a", "b", F.lit(0).cast("long").alias("sign"))
    many = crowd.join(placed, "node").select(
        "component", F.col("block").alias("block_a"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block_b"),
        F.col("node").alias("a"), F.col("node").alias("b"), "sign").select("component", x, y, "a", "b", "sign")
    key, percent = ["component", "x", "y"], round(100 * similarity)

    def meet(keyed: DataFrame, sketched: bool, run: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
        sets = sets_of(keyed.select(F.col("a").alias("node")).union(keyed.select("b")).distinct(), sketched)
        needed = keyed.select(*key, F.col("a").alias("node")).union(keyed.select(*key, "b")).distinct().join(sets, "node").toDF(
            "node", "of", "of_x", "of_y", "size", "shingles")
        return keyed.groupBy(*key).cogroup(needed.groupBy("of", "of_x", "of_y")).applyInPandas(run, schema)

    def sift(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        held = held.sort_values("node", ignore_index=True)
        nodes, sizes = held["node"].to_numpy(), held["size"].to_numpy()
        bits = np.frombuffer(b"".join(held["shingles"]), np.uint64).reshape(len(nodes), SKETCH_WORDS)
        close = np.triu(_asked(asked, nodes), 1)
        for i, row in enumerate(close):
            others = np.flatnonzero(row)
            both, apart = sizes[others] + sizes[i], np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1, dtype=np.int64)
            row[others] = 100 * (both - apart) >= percent * (both + apart)
        a, b = (np.searchsorted(nodes, asked[c].to_numpy()) for c in ("a", "b"))
        return asked[np.where(asked["sign"] != 0, (close.any(axis=0) | close.any(axis=1))[a], close[np.minimum(a, b), np.maximum(a, b)])]

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        held = held.sort_values("node", ignore_index=True)
        nodes, sizes = held["node"].to_numpy(), held["size"].to_numpy()
        vocabulary, codes = np.unique(np.frombuffer(b"".join(held["shingles"]), np.uint64), return_inverse=True)
        codes = np.split(codes, np.cumsum(sizes)[:-1])
        ask = _asked(asked, nodes)

        links, part, marked = [], np.arange(len(nodes)), np.zeros(len(vocabulary), bool)
        for i, mine in enumerate(codes):
            others = i + 1 + np.flatnonzero(ask[i, i + 1:])
            others = others[(part[others] != part[i]) & (100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i]))]
            marked[mine] = True
            same = np.array([np.count_nonzero(marked[codes[k]]) for k in others], np.int64)
            marked[mine] = False
            near = others[100 * same >= percent * (sizes[others] + sizes[i] - same)]
            part[np.isin(part, part[near])] = part[i]
            links += [(nodes[i], nodes[k]) for k in near]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    keyed = stored(few.union(many), "keyed")
    close = stored(meet(keyed, True, sift, "component long, x long, y long, a long, b long, sign long"), "close")
    return meet(close, False, compare, "a long, b long")


def similar_groups(df: DataFrame, size: int = 3, similarity: float = 0.9) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Documents are linked if their shingle sets have a Jaccard similarity of
    ``similarity`` (whole hundredths) or more; ``component_id`` is the smallest
    ``doc_id`` that links lead to.  Equal sets are compared once.  Documents
    without words link to nothing.  Rows without ``doc_id`` are left out.
    """
    df = df.select(F.col("doc_id").cast("long").alias("doc"), "text").where("doc IS NOT NULL")
    found = stored(_candidates(df, size, similarity), "candidates")
    docs = found.where("kind = 'doc'").select(F.col("a").alias("doc"), F.col("b").alias("node"), "size")
    pairs = stored(found.where("kind = 'pair'").select("a", "b").distinct(), "pairs")
    crowd = found.where("kind = 'crowd'").select(F.col("a").alias("sign"), F.col("b").alias("node"))

    groups = components(_linked(pairs, crowd, lambda nodes, sketched: _sets(df, docs, nodes, size, sketched), similarity))
    labelled = docs.join(groups, "node", "left").select(
        "doc", "size", F.when(F.col("size") > 0, F.coalesce("component", "node")).alias("component"))
    smallest = labelled.where("component IS NOT NULL").groupBy("component").agg(F.min("doc").alias("component_id"))
    return labelled.join(smallest, "component", "left").select(
        F.col("doc").alias("doc_id"), F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc").alias("component_id"))
