"""Secrets in texts: known forms, and random strings told from ordinary ones.

Three patterns find assigned values, access keys and long hexadecimal strings.
Two character Markov models, of random strings and of ordinary identifiers, are
then compared on every other long string; where the log-likelihood ratio is
high, the string is taken for a secret as well.

The samples of random strings are the known secrets of the corpus and keys drawn
from common alphabets; those of ordinary identifiers are its words and the names
that Python libraries define.
"""

from __future__ import annotations

import importlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.wordtable import free_tables, slices

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

LOWER, UPPER, DIGITS, JOINTS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "_-/"
SYMBOLS = UPPER + LOWER + DIGITS + "+/_=-"
_CODES = np.zeros(256, np.int64)
_CODES[list(SYMBOLS.encode())] = np.arange(1, len(SYMBOLS) + 1)
_SIZE = len(SYMBOLS) + 1
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

# What keys are commonly made of.
ALPHABETS = (LOWER, UPPER, LOWER + DIGITS, UPPER + DIGITS, LOWER + UPPER, LOWER + UPPER + DIGITS, "0123456789abcdef", SYMBOLS)
# Libraries whose names are samples of ordinary identifiers.
NAMED_IN = ("pyspark.sql.functions", "pyspark.sql.types", "pandas", "numpy", "pyarrow", "logging", "unittest", "http.client",
            "socket", "errno", "asyncio", "email.message", "xml.dom.minidom", "urllib.request", "decimal", "locale")
# An ordinary identifier taken for a key counts as much as so many keys missed.
FALSE_ALARM = 20


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the three known forms, leftmost and not overlapping within a kind."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


@dataclass
class RandomStringModel:
    """Log-likelihood ratio of each pair of neighbouring symbols."""

    ratios: np.ndarray
    threshold: float = 0.0

    def ratio(self, word: str) -> float:
        """How much likelier a random string is than an ordinary one, as the mean over its pairs."""
        codes = _CODES[list(word.encode())]
        return float(self.ratios[codes[:-1], codes[1:]].mean())

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """All spans of a text: the known forms and other strings that look random.

        Such a string has at least 16 symbols and a mean ratio over ``threshold``.
        """
        known = known_spans(text)
        found = []
        for m in _CANDIDATE.finditer(text):
            if any(start < m.end() and m.start() < end for start, _, end in known):
                continue
            if self.ratio(m[0]) > self.threshold:
                found.append((m.start(), 3, m.end()))
        return sorted(known + found)


def ordinary_identifiers() -> list[str]:
    """The names that some widely used libraries define, and those of their classes."""
    names = set()
    for module in map(importlib.import_module, NAMED_IN):
        for name, value in list(vars(module).items()):
            names.update([name, *(vars(value) if isinstance(value, type) else ())])
    return sorted(name.strip("_") for name in names if name.isascii())


def _pairs(strings: list[str]) -> np.ndarray:
    """How often each two symbols follow each other; code 0 stands for everything else."""
    codes = _CODES[np.frombuffer("\n".join(["", *strings, ""]).encode("utf-8", "replace"), np.uint8)]
    return np.bincount(codes[:-1] * _SIZE + codes[1:], minlength=_SIZE * _SIZE)


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / max(1, counts.sum())


def _of(symbols: str) -> np.ndarray:
    return _shares(np.isin(np.arange(_SIZE), _CODES[list(symbols.encode())]))


def _as_identifiers(pairs: np.ndarray) -> np.ndarray:
    """Shares of symbol pairs if the counted words were joined to identifiers.

    Words are joined by a capital, a joint or a number, or written in capitals.
    Long numbers and ruled lines are ordinary as well.
    """
    pairs = pairs.reshape(_SIZE, _SIZE)
    capital = np.arange(_SIZE)
    capital[_CODES[list(LOWER.encode())]] = _CODES[list(UPPER.encode())]
    raised = np.zeros((_SIZE, _SIZE))
    np.add.at(raised, capital, np.eye(_SIZE))
    inner, last, first = pairs.copy(), _shares(pairs[1:, 0]), _shares(pairs[0, 1:])
    inner[0], inner[:, 0] = 0, 0
    last, first = np.append(0, last), np.append(0, first)
    digits, joints, big = _of(DIGITS), _of(JOINTS), raised @ first
    joined = [(last, big), (last, joints), (joints, first), (last, digits), (digits, first), (digits, big),
              (joints, digits), (digits, joints)]
    return (0.5 * _shares(inner) + 0.15 * _shares(raised @ inner @ raised.T)
            + 0.1 * np.outer(digits, digits) + 0.05 * np.diag(_of("+/_=-"))
            + 0.2 * sum(np.outer(a, b) for a, b in joined) / len(joined))


def _fit(ordinary: np.ndarray, secrets: np.ndarray) -> RandomStringModel:
    """The model of these counts, with the threshold that parts drawn keys from names best."""
    names = ordinary_identifiers()
    even = sum(np.outer(_of(a), _of(a)) for a in ALPHABETS) / len(ALPHABETS)
    found = secrets.reshape(_SIZE, _SIZE).copy()
    found[0], found[:, 0] = 0, 0
    samples = (_as_identifiers(ordinary) + _as_identifiers(_pairs(names[::2])), _shares(found) / 4 + even)
    likely = []
    for joint in samples:
        joint = _shares(joint[1:, 1:]) + 0.02 / (_SIZE - 1) ** 2
        likely.append(np.log(joint / joint.sum(axis=1, keepdims=True)))
    model = RandomStringModel(np.pad(likely[1] - likely[0], ((1, 0), (1, 0))))

    rng = np.random.default_rng(0)
    keys = ["".join(rng.choice(list(a), 20)) for a in ALPHABETS for _ in range(250)]
    keys, others = (np.sort([model.ratio(x) for x in xs]) for xs in (keys, [x for x in names[1::2] if _CANDIDATE.fullmatch(x)]))
    bounds = np.linspace(-1, 2, 301)
    missed = np.searchsorted(keys, bounds, "right") / len(keys)
    alarms = 1 - np.searchsorted(others, bounds, "right") / len(others)
    model.threshold = float(bounds[np.argmin(missed + FALSE_ALARM * alarms)])
    return model


def train(df: DataFrame) -> RandomStringModel:
    """Count symbol pairs over all texts: the known secrets are samples of
    random strings, all words beside them are samples of ordinary ones.

    The counts are a fixed number of rows, and only their shares matter, so the
    model is alike at every size of the corpus.  An empty table leaves the drawn
    keys and the names of libraries to learn from.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_tables()
        counts = np.zeros((2, _SIZE * _SIZE), np.int64)
        for whole in batches:
            for batch in slices(whole, "text", 1 << 20):
                secrets, ordinary = [], []
                for text in batch.column("text").to_pylist():
                    at = 0
                    for start, kind, end in known_spans(text or ""):
                        value = text[start:end]
                        secrets.append(re.split("[\"' :=]", value)[-1] if kind == 0 else value)
                        ordinary.append(text[at:start])
                        at = max(at, end)
                    ordinary.append((text or "")[at:])
                for label, strings in enumerate((ordinary, secrets)):
                    counts[label] += _pairs(strings)
        label, pair = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(pair), pa.array(counts[label, pair])], ["label", "pair", "n"])

    sums = df.select("text").mapInArrow(run, "label long, pair long, n long").groupBy("label", "pair").agg(F.sum("n").alias("n"))
    counts = np.zeros((2, _SIZE * _SIZE), np.int64)
    for row in sums.collect():
        counts[row["label"], row["pair"]] = row["n"]
    return _fit(*counts)


def scan(df: DataFrame, model: RandomStringModel) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end)`` in code points.

    NULL texts have none.  An existing column of that name is replaced.
    """
    kept = df.drop("secrets")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_tables()
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in model.spans(x or "")]
                     for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], [*batch.schema.names, "secrets"])

    spans = F.expr("CAST(NULL AS array<struct<kind: string, start: bigint, end: bigint>>)")
    return kept.mapInArrow(run, kept.select("*", spans.alias("secrets")).schema)


def redact(df: DataFrame, model: RandomStringModel, mark: str = "<secret>") -> DataFrame:
    """Put ``mark`` in place of every secret; NULL, empty and other texts without one stay as they are."""
    place = df.columns.index("text")

    def clean(text: str | None) -> str | None:
        at, parts = 0, []
        for start, _, end in model.spans(text or ""):
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if parts else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_tables()
        for batch in batches:
            texts = pa.array([clean(x) for x in batch.column("text").to_pylist()], pa.string())
            yield batch.set_column(place, batch.schema.field(place), texts)

    return df.mapInArrow(run, df.schema)
