"""Language identification with one Bloom filter for all languages.

The filter is stored in slices: each of its slots holds one bit per language.  An
n-gram's slots, combined by AND, are a mask of all languages that contain it, so
one lookup asks every language at once.  A text's language is the one whose bit
is set for most of its n-grams, after taking off what false positives add.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.repeats import mix
from lakeloom.llm.wordtable import slices

UNKNOWN = "und"
HASHES = 3
# Three letters of a word, its borders included.
_MIDDLE = np.uint64(0x1FFFFF << 21)


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.frombuffer(bytes(chr(i).isalpha() for i in range(0x110000)), np.bool_)


def trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All letter trigrams of lower-cased texts, each as one number, and the place of its text in the list.

    Whatever stands between words counts as one border.
    """
    lowered = [(x or "").lower() for x in texts]
    codes = np.frombuffer("\n".join(["", *lowered, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    owners = np.repeat(np.arange(len(texts) + 2), [1, *(len(x) + 1 for x in lowered), 0]) - 1
    codes = codes * _letters()[codes]
    kept = np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])
    codes, owners = codes[kept].astype(np.uint64), owners[kept]
    grams = codes[:-2] | codes[1:-1] << np.uint64(21) | codes[2:] << np.uint64(42)
    inside = grams & _MIDDLE != 0
    return grams[inside], owners[1:-1][inside]


@dataclass
class LanguageModel:
    """``slots[i]`` holds slot ``i`` of every language's filter, eight languages to a byte."""

    languages: list[str]
    slots: np.ndarray

    def __post_init__(self) -> None:
        full = np.unpackbits(self.slots, axis=1, bitorder="little")[:, :len(self.languages)].mean(axis=0)
        self.false_positives = full ** HASHES

    def positions(self, grams: np.ndarray) -> list[np.ndarray]:
        return [mix(grams, seed) & np.uint64(len(self.slots) - 1) for seed in range(HASHES)]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Each text's language and the share of its trigrams that this language knows."""
        grams, owners = trigrams(texts)
        sizes = np.bincount(owners, minlength=len(texts))
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        first, *others = self.positions(grams)
        masks = self.slots[first]
        for place in others:
            masks &= self.slots[place]
        bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
        hits = np.concatenate([np.bincount(owners * 256 + column, minlength=len(texts) * 256).reshape(-1, 256) @ bits
                               for column in masks.T], axis=1)[:, :len(self.languages)]
        known = (hits / np.maximum(sizes, 1)[:, None] - self.false_positives) / (1 - self.false_positives)
        best = known.argmax(axis=1)
        names = [self.languages[b] if n else UNKNOWN for b, n in zip(best.tolist(), sizes.tolist(), strict=True)]
        return names, np.where(sizes > 0, np.clip(known[np.arange(len(texts)), best], 0, 1), 0)


def labelled_sample(labelled: DataFrame, max_rows: int = 4000) -> DataFrame:
    """``text`` and ``lang`` of about ``max_rows`` labelled documents per language, all if there are fewer.

    The bound keeps training cheap at any corpus size; which rows are taken
    depends on a hash of ``doc_id`` alone.
    """
    labelled = labelled.where("doc_id IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"))  # a row per language
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    return labelled.join(F.broadcast(sizes), "lang").where(place * F.col("n") < max_rows).select("text", "lang")


def train(labelled: DataFrame, min_share: float = 2e-5) -> LanguageModel:
    """Learn from rows of ``text`` and ``lang``; rows without either are left out.

    A language's filter holds the trigrams that make up at least ``min_share`` of
    it, which bounds their number and leaves out most foreign and misspelt words.
    Without rows the model knows no language and answers ``und``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", 1 << 20):
                grams, owners = trigrams(batch.column("text").to_pylist())
                names, numbers = np.unique(np.array(batch.column("lang").to_pylist(), object), return_inverse=True)
                for i, name in enumerate(names):
                    found, n = np.unique(grams[numbers[owners] == i], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(n)],
                        ["lang", "gram", "n"])

    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    counts = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    held = counts.withColumn("share", share).where(F.col("share") >= min_share).select("lang", "gram").toPandas()
    languages = sorted(held["lang"].unique())
    # Sixteen slots or more for each trigram of the largest language.
    size = 1 << max(10, int(16 * held.groupby("lang").size().max() - 1).bit_length()) if languages else 1
    model = LanguageModel(languages, np.zeros((size, (len(languages) + 7) // 8), np.uint8))
    for i, name in enumerate(languages):
        grams = held.loc[held["lang"] == name, "gram"].to_numpy().astype(np.uint64)
        for place in model.positions(grams):
            model.slots[place, i // 8] |= np.uint8(1 << i % 8)
    return LanguageModel(languages, model.slots)


def identify(df: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` by ``lang_pred`` and ``score`` (0 to 1).

    Texts that are NULL or hold no letter get ``und`` and 0.  Existing columns of
    these names are replaced.
    """
    kept = df.drop("text", "lang_pred", "score")
    names = kept.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", 1 << 20):
                languages, scores = model.predict(batch.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*batch.select(names).columns, pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                    [*names, "lang_pred", "score"])

    schema = kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return df.select(*names, "text").mapInArrow(run, schema)
