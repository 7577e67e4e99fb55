"""Line dedup by a tree of line templates.

A line is led down a tree of fixed depth by its number of words and its leading
words, where words with a digit count as variable.  The lines of each leaf are
grouped by similarity into templates.  A template that recurs across documents
is boilerplate, and its lines are dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.shingle_join import shingle_sets
from lakeloom.llm.tables import stored, words
from lakeloom.llm.wordtable import slices

FIELD = "<*>"
_DIGIT = re.compile(b"[0-9]")
# Texts are near copies of others if less than this share of their shingles is their own.
OWN_SHARE = 0.25
# So many shingles stand for a text.
SAMPLE = 32


def _lines(df: DataFrame, depth: int, whole: bool) -> DataFrame:
    """The leaf of every line with a word, and the line itself if ``whole``.

    Without the lines, the leaves of a slice are counted as ``n`` at once.
    """
    field = FIELD.encode()

    def leaf(ws: list[bytes]) -> int:
        leading = (field if _DIGIT.search(w) else w for w in ws[:depth])
        return xxhash.xxh3_64_intdigest(b" ".join([b"%d" % len(ws), *leading])) - (1 << 63)

    def lines(batch: pa.RecordBatch) -> Iterator[tuple[int, int, bytes, int]]:
        for row, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
            for at, line in enumerate((text or b"").split(b"\n")):
                if ws := line.split():
                    yield row, at, line, leaf(ws)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for each in batches:
            for batch in slices(each, "text"):
                rows = list(lines(batch))
                if whole:
                    of, at, text, leaves = zip(*rows, strict=True) if rows else ((), (), (), ())
                    ids = batch.select(["doc", "copy"]).take(pa.array(of, pa.int64()))
                    yield pa.RecordBatch.from_arrays(
                        [*ids.columns, pa.array(at, pa.int32()), pa.array(leaves, pa.int64()), pa.array(text, pa.binary()).cast(pa.string())],
                        ["doc", "copy", "at", "leaf", "line"])
                else:
                    leaves, n = np.unique(np.array([row[3] for row in rows], np.int64), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(leaves), pa.array(n, pa.int64())], ["leaf", "n"])

    if not whole:
        return df.select("text").mapInArrow(run, "leaf long, n long")
    rows = df.select(F.xxhash64("doc_id", "text").alias("doc"), F.xxhash64("text").alias("copy"), "text")
    return rows.mapInArrow(run, "doc long, copy long, at int, leaf long, line string")


def _leaders(patterns: np.ndarray, min_constant: float) -> np.ndarray:
    """For each pattern the one that leads its template; common patterns come first.

    A pattern leads if no earlier leader has enough of its words, and each
    joins the leader that it has most words in common with.
    """
    leader, best = np.arange(len(patterns)), np.zeros(len(patterns))
    for k, pattern in enumerate(patterns):
        if best[k] < min_constant:
            same = ((patterns == pattern) & (pattern != 0)).mean(axis=1)
            closer = (same >= min_constant) & (same > best)
            leader[closer], best[closer] = k, same[closer]
    return leader


def _templates(patterns: DataFrame, min_constant: float) -> DataFrame:
    """The template of every pattern, found leaf by leaf."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, found = [], []
            for leaf in batch.column("patterns"):
                rows = sorted(leaf.as_py(), key=lambda row: (-row["n"], row["name"]))
                ids = np.array([row["name"] for row in rows], np.int64)
                names.append(ids)
                found.append(ids[_leaders(np.array([row["pattern"] for row in rows], np.int64), min_constant)])
            if names:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (names, found)], ["name", "template"])

    leaves = patterns.groupBy("leaf").agg(F.collect_list(F.struct("name", "n", "pattern")).alias("patterns"))
    return leaves.select("patterns").mapInArrow(run, "name long, template long")


def _weights(df: DataFrame) -> DataFrame:
    """How much of a document each distinct text counts as: one ``k``-th if it shares most of its shingles with ``k`` texts.

    A text is judged by a fixed number of its shingles, those with the least
    names, which near copies have in common.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", 1 << 20):
                names, begins = shingle_sets(batch, 5)
                least = [names[a:min(a + SAMPLE, b)].view(np.int64) for a, b in zip(begins[:-1], begins[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("copy"), pa.array(least, pa.list_(pa.int64()))], ["copy", "shingles"])

    samples = df.select(F.xxhash64("text").alias("copy"), "text").mapInArrow(run, "copy long, shingles array<long>")
    samples = stored(samples.groupBy("copy").agg(F.first("shingles").alias("shingles"))
                     .select("copy", F.explode("shingles").alias("shingle")), "shingles")
    texts = samples.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    counted = samples.join(texts, "shingle", "left").groupBy("copy").agg(
        F.array_sort(F.collect_list(F.coalesce("texts", F.lit(1)))).alias("texts"))
    return counted.select("copy", (1 / F.get("texts", F.floor(F.size("texts") * OWN_SHARE).cast("int"))).alias("weight"))


def drop_templates(df: DataFrame, min_docs: int = 10, depth: int = 3, min_constant: float = 0.6) -> DataFrame:
    """Drop the lines of recurring templates from ``text`` and add ``n_dropped_lines``.

    A template is a line with all lines of its leaf that have at least
    ``min_constant`` of its words at the same places.  It recurs if it stands in
    ``min_docs`` documents or more.  Equal texts count as one document, and a
    text that shares over three quarters of its shingles with ``k`` texts counts
    as one ``k``-th, so that copies and near copies alone do not make their lines
    recur.

    NULL and empty texts, and lines without words, stay as they are.  A text
    that loses all its lines becomes empty; no row is lost.
    """
    leaves = _lines(df, depth, whole=False).groupBy("leaf").agg(F.sum("n").alias("n")).where(F.col("n") >= min_docs)
    leaves = stored(leaves.select("leaf"), "leaves")
    # Words are named by their place and themselves.
    frequent = stored(_lines(df, depth, whole=True).join(leaves, "leaf").select(
        "doc", "copy", "at", "leaf", F.transform(words(F.col("line")), lambda w, i: F.xxhash64(i, w)).alias("words")), "lines")

    # A word that fewer lines of the leaf have at its place is constant in no template that recurs.
    constants = (frequent.select("leaf", F.explode("words").alias("word")).groupBy("leaf", "word").count()
                 .where(F.col("count") >= min_docs).groupBy("leaf").agg(F.collect_set("word").alias("constants")))
    pattern = F.transform("words", lambda w: F.when(F.array_contains("constants", w), w).otherwise(F.lit(0).cast("long")))
    named = (frequent.join(constants, "leaf").withColumn("pattern", pattern)
             .where(F.size(F.filter("pattern", lambda w: w != 0)) >= min_constant * F.size("words"))
             .select("doc", "copy", "at", "leaf", "pattern", F.xxhash64("leaf", "pattern").alias("name")))
    named = stored(named, "patterns")
    patterns = named.groupBy("leaf", "name").agg(F.count("*").alias("n"), F.first("pattern").alias("pattern"))
    named = stored(named.drop("leaf", "pattern").join(_templates(patterns, min_constant), "name").drop("name"), "templates")
    # The margin is for sums of fractions.
    recurring = (named.select("copy", "template").distinct().join(_weights(df), "copy")
                 .groupBy("template").agg(F.sum("weight").alias("docs")).where(F.col("docs") > min_docs - 1e-6))
    dropped = named.join(recurring, "template", "left_semi").groupBy("doc").agg(F.collect_set("at").alias("dropped"))

    left = F.array_join(F.filter(F.split("row.text", "\n"), lambda line, i: ~F.array_contains("dropped", i)), "\n")
    kept = df.drop("n_dropped_lines")
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(left).alias("text")
    return (kept.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("doc"))
            .join(dropped, "doc", "left")
            .select(*(text if c == "text" else F.col("row").getField(c).alias(c) for c in kept.columns),
                    F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped_lines")))
