"""Ranked lexical search turned around: documents stream past an index of the queries.

The index of the items' terms is small and goes to every task; documents are
read once for their statistics and once for their scores, and are never
shuffled.  Each task keeps the best documents of every item so far, and what the
tasks found is merged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.wordtable import slices

# ASCII letters in lower case, other ASCII characters but digits as blanks.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
RESULT = "item_id long, rank int, doc_id long, score long"


def terms(text: bytes | None) -> list[bytes]:
    """The runs of ASCII letters and digits and of all characters beyond ASCII."""
    return (text or b"").translate(_FOLD).split()


def search(documents: DataFrame, items: DataFrame, k: int = 10, block_terms: int = 1_000_000) -> DataFrame:
    """The ``k`` best documents of each item, those with a score above 0.

    A term's weight falls with the documents that hold it, and its share in a
    score saturates with its count and falls with the document's length.  Equal
    scores go to the smaller ``doc_id``.  Documents without text or ``doc_id``
    take no part, items without text or ``item_id`` find nothing, and rows that
    repeat an ``item_id`` make one item of all their terms.

    Items are indexed in blocks of about ``block_terms`` terms; the documents are
    read again for each block, so an index never outgrows a task.
    """
    texts = items.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", F.encode("text", "utf-8").alias("text"))
    documents = documents.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / (4 * block_terms)))
    found = None
    for block in range(blocks):
        part = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toPandas()
        best = _search_block(documents, part, k)
        found = best if found is None else found.union(best)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def _search_block(documents: DataFrame, items: pd.DataFrame, k: int) -> DataFrame:
    wanted: dict[int, set[bytes]] = {}
    for item, text in zip(items["item_id"].tolist(), items["text"], strict=True):
        wanted.setdefault(item, set()).update(terms(bytes(text)))
    item_ids = np.array(sorted(wanted), np.int64)
    index = {term: i for i, term in enumerate(sorted(set().union(*wanted.values())))}
    pairs = np.array([(index[t], i) for i, item in enumerate(item_ids.tolist()) for t in wanted[item]], np.int64).reshape(-1, 2)
    pairs = pairs[pairs[:, 0].argsort(kind="stable")]
    holders = pairs[:, 1]
    begins = np.searchsorted(pairs[:, 0], np.arange(len(index) + 1))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """By slices: document ids and lengths, then document, term and count of every term in the index."""
        known = index.__contains__
        for whole in batches:
            for batch in slices(whole, "text", 1 << 20):
                found = [terms(x) for x in batch.column("text").cast(pa.binary()).to_pylist()]
                counts = [Counter(filter(known, x)) for x in found]
                sizes = np.array([len(x) for x in counts])
                yield (np.array(batch.column("doc_id").to_pylist(), np.int64), np.array([len(x) for x in found], np.int64),
                       np.repeat(np.arange(len(counts)), sizes),
                       np.fromiter((index[t] for x in counts for t in x), np.int64, sizes.sum()),
                       np.fromiter((n for x in counts for n in x.values()), np.int64, sizes.sum()))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(index) + 2, np.int64)  # documents of each term, all documents, all terms
        for _, lengths, _, term, _ in counted(batches):
            totals[:-2] += np.bincount(term, minlength=len(index))
            totals[-2:] += (lengths > 0).sum(), lengths.sum()
        place = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(totals[place])], ["place", "n"])

    sums = documents.mapInArrow(gather, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(len(index) + 2, np.int64)
    totals[sums["place"]] = sums["n"]
    n_docs, n_terms = int(totals[-2]), int(totals[-1])
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in totals[:-2].tolist()], np.int64)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((3, 0), np.int64)  # item, score, document
        least = np.ones(len(item_ids), np.int64)  # what a document must score to be among an item's best
        for ids, lengths, doc, term, count in counted(batches):
            shortness = 100 - 90 + 90 * lengths * n_docs // max(n_terms, 1)
            gain = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * shortness[doc]))
            # A few documents at a time, as their scores for all items are held at once.
            step = max(1, 2_000_000 // max(1, len(item_ids)))
            for start in range(0, len(ids), step):
                a, b = np.searchsorted(doc, [start, start + step])
                fan = begins[term[a:b] + 1] - begins[term[a:b]]
                entry = np.repeat(np.arange(a, b), fan)
                item = holders[np.arange(len(entry)) - np.repeat(np.cumsum(fan) - fan, fan) + begins[term[entry]]]
                docs = min(step, len(ids) - start)
                # Whole numbers far below 2**53 add up exactly.
                scores = np.bincount((doc[entry] - start) * len(item_ids) + item, gain[entry], docs * len(item_ids))
                scores = scores.astype(np.int64).reshape(docs, len(item_ids))
                row, column = np.nonzero(scores >= least)
                if len(row):
                    best = np.concatenate([best, [column, scores[row, column], ids[start + row]]], axis=1)
                    best = best[:, np.lexsort((best[2], -best[1], best[0]))]
                    first = np.searchsorted(best[0], np.arange(len(item_ids)))
                    place = np.arange(best.shape[1]) - first[best[0]]
                    best = best[:, place < k]
                    full = place[place < k] == k - 1
                    least[best[0][full]] = best[1][full]
        yield pa.RecordBatch.from_arrays([pa.array(item_ids[best[0]]), pa.array(best[2]), pa.array(best[1])],
                                         ["item_id", "doc_id", "score"])

    return documents.mapInArrow(rank, "item_id long, doc_id long, score long")
