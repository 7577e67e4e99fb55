"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on wording that marks toxic texts
and one on ordinary wording.  Each word of a text, with the blanks around it,
is a window that is compressed with either dictionary; a window that the toxic
one compresses much better counts against the text.  How many such windows, and
how much better, make a text toxic is calibrated on the labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.wordtable import free_tables, slices

_WORD = re.compile(r"[^\W\d_]+")
# Bytes a window must save with the toxic dictionary to be counted, loosest first.
LEVELS = (3, 5, 7, 9)
BTLAZY2 = 6


def _wide(text: str) -> bytes:
    """Two well-mixed bytes for each letter, so that lengths tell small differences."""
    return (np.frombuffer(text.encode("utf-16-le", "surrogatepass"), "<u2") * np.uint16(40503)).tobytes()


@dataclass
class ToxicityModel:
    """Wording of the two dictionaries, most telling first, and the calibration."""

    toxic: list[str]
    ordinary: list[str]
    weights: list[float] | None = None
    max_windows: int = 200_000

    def __getstate__(self) -> dict:
        return {k: getattr(self, k) for k in ("toxic", "ordinary", "weights", "max_windows")}

    @cached_property
    def _compress(self) -> list:
        parameters = zstandard.ZstdCompressionParameters(
            window_log=21, chain_log=18, hash_log=18, search_log=9, min_match=4, target_length=64,
            strategy=BTLAZY2, write_content_size=0, write_checksum=0, write_dict_id=0)
        out = []
        for wording in (self.ordinary, self.toxic):
            content = b"".join(_wide(f" {word} ") for word in reversed(wording)) or b"\0" * 8
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=parameters)
            out.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters).compress)
        return out

    @cached_property
    def _saved(self) -> dict[str, int]:
        return {}

    def saved(self, word: str) -> int:
        """Bytes that the toxic dictionary saves on this window."""
        known = self._saved
        if (n := known.get(word)) is None:
            if len(known) >= self.max_windows:
                known.clear()
            window = _wide(f" {word.lower()} ")
            ordinary, toxic = self._compress
            n = known[word] = len(ordinary(window)) - len(toxic(window))
        return n

    def features(self, text: str | None) -> list[float]:
        """For each level, the number and the share of windows that reach it."""
        saved = np.fromiter(map(self.saved, _WORD.findall(text or "")), np.int32)
        counts = [int((saved >= level).sum()) for level in LEVELS]
        return [1.0] + [np.log1p(n) for n in counts] + [np.sqrt(n / max(1, len(saved))) * 5 for n in counts]

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ np.array(self.weights), -30, 30)))


def _with_features(df: DataFrame, model: ToxicityModel) -> DataFrame:
    kept = df.drop("text", "features")
    names = kept.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_tables()
        for whole in batches:
            for batch in slices(whole, "text", 1 << 20):
                found = pa.array([model.features(x) for x in batch.column("text").to_pylist()], pa.list_(pa.float64()))
                rest = batch.select(names)
                yield pa.RecordBatch.from_arrays([*rest.columns, found], [*names, "features"])

    return df.select(*kept.columns, "text").mapInArrow(run, kept.select("*", F.array(F.lit(0.0)).alias("features")).schema)


def train(labelled: DataFrame, toxic_words: int = 4000, ordinary_words: int = 12000) -> ToxicityModel:
    """Learn from rows of ``text`` and ``label`` (1 toxic, 0 ordinary; others are left out).

    A word marks toxic texts if it stands there in many different contexts, at
    least one for every hundred texts, and in ordinary ones at most a twentieth
    as often.  Contexts are counted rather than texts, as copies of one text
    share all their words.  Without texts of both labels every score is 0.
    """
    labelled = labelled.where("label IN (0, 1)").select("text", F.col("label").cast("int"))
    n = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(n) < 2:
        return ToxicityModel([], [], [-30.0] + [0.0] * (2 * len(LEVELS)))
    found = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))
    pairs = labelled.select("label", found.alias("word")).select("label", F.explode(F.arrays_zip(
        "word", F.concat(F.array(F.lit("")), "word").alias("before"))).alias("p"))
    counts = (pairs.select("label", "p.word", "p.before").where("word IS NOT NULL").distinct()
              .groupBy("word").agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("ordinary")))
    odds = ((F.col("toxic") + 0.5) / (n[1] + 1)) / ((F.col("ordinary") + 0.5) / (n[0] + 1))
    rows = counts.withColumn("odds", odds).withColumn(
        "telling", (F.col("toxic") >= max(2, n[1] / 100)) & (F.col("odds") > 20))
    telling = rows.where("telling").orderBy(F.desc("odds"), "word").limit(toxic_words).collect()
    common = rows.where("NOT telling AND ordinary > 0").orderBy(F.desc("ordinary"), "word").limit(ordinary_words).collect()
    model = ToxicityModel([r["word"] for r in telling], [r["word"] for r in common])

    sample = _with_features(labelled, model).collect()
    x, y = np.array([r["features"] for r in sample]), np.array([r["label"] for r in sample])
    weights = np.zeros(x.shape[1])
    for _ in range(25):  # Newton steps of a slightly damped logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - 0.05 * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(weights)), slope)
    model.weights = weights.tolist()
    return model


def score(df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace ``text`` by ``score``, from 0 to 1; NULL and empty texts have one too."""
    kept = df.drop("score", "text")
    rows = _with_features(df.select(*kept.columns, "text"), model)
    terms = [F.get("features", F.lit(i)) * w for i, w in enumerate(model.weights)]
    return rows.select(*kept.columns, (1 / (1 + F.exp(-sum(terms[1:], terms[0])))).alias("score"))


def labelled_sample(documents: DataFrame, labels: DataFrame, max_rows: int = 8000) -> DataFrame:
    """``text`` and ``label`` of up to ``max_rows`` labelled documents.

    The bound keeps training cheap at any corpus size; which rows are taken
    depends on a hash of ``doc_id`` alone.
    """
    chosen = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return documents.join(F.broadcast(chosen.select("doc_id", "label")), "doc_id").select("text", "label")


def keep(df: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``df`` whose ``text`` scores under ``limit``; NULL and empty texts are scored like others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_tables()
        for whole in batches:
            for batch in slices(whole, "text", 1 << 20):
                found = np.array([model.features(x) for x in batch.column("text").to_pylist()])
                yield batch.filter(pa.array(model.score(found) < limit))

    return df.mapInArrow(run, df.schema)
