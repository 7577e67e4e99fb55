"""Language identification, reversed search and hard negatives on small rows made up for these tests."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pytest

from lakeloom.llm import hard_negatives, language_id, reversed_search
from lakeloom.llm.queries import document_languages, documents_of_items

# Invented sentences; each language has words of its own.
WORDS = {"en": "the house and with this they would through thought", "de": "das haus und mit diese würden durch gedacht nicht",
         "fi": "talo ja tämä kanssa he olisivat läpi ajatellut ei", "el": "το σπίτι και με αυτό θα μέσα σκέψη"}


def sentences(lang: str, rng: random.Random, n: int = 12) -> str:
    return " ".join(rng.choices(WORDS[lang].split(), k=n)).capitalize() + "."


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    rows = [(sentences(lang, rng), lang) for lang in WORDS for _ in range(40)] + [(None, "en"), ("word", None), ("", "de")]
    return language_id.train(spark.createDataFrame(rows, "text string, lang string"))


def test_unseen_sentences_get_their_language(spark, model):
    rng = random.Random(4)
    rows = [(i, sentences(lang, rng), lang) for i, lang in enumerate(list(WORDS) * 25)]
    got = {r.doc_id: r for r in language_id.identify(
        spark.createDataFrame([(i, text, "x") for i, text, _ in rows], "doc_id long, text string, lang_pred string"), model).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in rows) >= 98
    assert all(0 <= r.score <= 1 for r in got.values())


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [None, "", " \n", "12 — 34 …", "!" * 100_000, "é", "the house " * 200_000, "\U0001F600"]
    rows = language_id.identify(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model)
    got = [r.lang_pred for r in sorted(rows.collect())]
    assert [x == "und" for x in got] == [True, True, True, True, True, False, False, True]
    assert got[6] == "en"


def test_filters_return_every_language_that_holds_a_trigram(model):
    sets = {}
    for lang, words in WORDS.items():
        grams, _ = language_id.trigrams([words])
        sets[lang] = set(grams.tolist())
    grams = np.array(sorted(set().union(*sets.values())), np.uint64)
    masks = np.bitwise_and.reduce([model.slots[p][:, 0] for p in model.positions(grams)])
    for i, lang in enumerate(model.languages):
        held = {g for g, m in zip(grams.tolist(), masks.tolist()) if m >> i & 1}
        assert sets[lang] <= held
        assert len(held - sets[lang]) <= 0.1 * len(grams)


def test_more_than_eight_languages_and_none(spark):
    letters = "abcdefghijkl"
    rows = [(f"{c}{c}{c} {c}{c}", f"l{c}") for c in letters]
    many = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    assert many.predict([text for text, _ in rows])[0] == [lang for _, lang in rows]
    none = language_id.train(spark.createDataFrame([], "text string, lang string"))
    assert none.predict(["text", None])[0] == ["und", "und"]


def test_held_out_documents_of_the_corpus(spark, sf001):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect()}
    rows = [r for r in document_languages(spark, sf001).collect() if r.held_out and truth[r.doc_id]]
    assert len(rows) > 200
    assert sum(r.lang_pred == truth[r.doc_id] for r in rows) >= 0.98 * len(rows)


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def brute_search(docs, items, k):
    split = lambda text: TERM.findall((text or "").translate(LOWER))
    counts = [(i, collections.Counter(split(text))) for i, text in docs if i is not None]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    wanted = collections.defaultdict(set)
    for item, text in items:
        if item is not None:
            wanted[item] |= set(split(text))
    out = []
    for item, terms in wanted.items():
        scores = []
        for doc, c in counts:
            m = 100 - 90 + 90 * sum(c.values()) * n_docs // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in o for _, o in counts) + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if t in c)
            if score > 0:
                scores.append((-score, doc))
        out += [(item, i + 1, doc, -s) for i, (s, doc) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def test_reversed_search_against_scoring_every_pair(spark):
    rng = random.Random(8)
    vocabulary = ["Alpha", "beta", "ÉCLAIR", "éclair", "x1", "über-cool", "z", "don't", "日本", "the", "THE", "k k"]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 30)))) for i in range(150)]
    docs += [(500 + i, docs[7][1]) for i in range(40)] + [(900, None), (901, ""), (902, "?!"), (903, "the " * 50_000), (None, "alpha")]
    items = [(i, " ".join(rng.choices(vocabulary, k=4))) for i in range(12)]
    items += [(3, "beta x1 x1"), (50, None), (51, ""), (52, "absent"), (None, "alpha"), (53, docs[7][1])]
    d = spark.createDataFrame([(i, t, "c", 1) for i, t in docs], "doc_id long, text string, item_id string, score int").repartition(7)
    i = spark.createDataFrame(items, "item_id long, text string")
    expected = brute_search(docs, items, 10)
    assert sorted(map(tuple, reversed_search.search(d, i).collect())) == expected
    assert sorted(map(tuple, reversed_search.search(d, i, block_terms=10).collect())) == expected
    for a, b in ((d.limit(0), i), (d, i.limit(0))):
        assert reversed_search.search(a, b).collect() == []


def test_reversed_search_over_the_corpus(spark, odd):
    read = lambda name: [tuple(r) for r in spark.read.parquet(f"{odd}/{name}.parquet").select(
        "doc_id" if name == "documents" else "item_id", "text").collect()]
    docs, items = read("documents"), read("benchmark")
    chosen = {item for item, _ in items[:6]}
    got = [tuple(r) for r in documents_of_items(spark, odd).collect() if r.item_id in chosen]
    assert sorted(got) == brute_search(docs, [x for x in items if x[0] in chosen], 10)


def brute_negatives(rows, anchors):
    out = []
    product = lambda a, b: sum(x * y for x, y in zip(a, b))
    for a in anchors:
        label, vector = rows[a]
        ranked = sorted((-product(vector, v), i) for i, (_, v) in rows.items() if i != a)
        for s, p in [x for x in ranked if rows[x[1]][0] == label][:5]:
            fits = [x for x in ranked if rows[x[1]][0] != label and 80 * -s <= 100 * -x[0] <= 100 * -s][:5]
            out += [(a, p, n + 1, i, -s, -t) for n, (t, i) in enumerate(fits)]
    return sorted(out)


def test_hard_negatives_against_scoring_every_pair(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(4, 6))
    vectors = [(i, int(i % 4 if i % 5 else (i + 1) % 4), (centres[i % 4] + 0.2 * rng.normal(size=6)).tolist()) for i in range(300)]
    vectors += [(1000 + i, i % 3, vectors[10][2]) for i in range(90)]  # one very common vector
    vectors += [(2000, 1, [0.0] * 6), (2001, 0, [-x for x in vectors[10][2]]), (2002, 2, [1.0])]
    odd = [(3000, None, [1.0]), (3001, 1, None), (3002, 1, [1.0, None]), (3003, 1, [float("nan")]), (None, 1, [1.0]),
           (3004, 1, [float("-inf")])]
    df = spark.createDataFrame(vectors + odd, "vec_id long, label int, embedding array<double>")
    scaled = hard_negatives.scaled(df).persist()
    anchors = [i for i, _, _ in vectors if i % 10 == 0]
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in vectors}
    expected = brute_negatives(rows, anchors)
    assert len(expected) > 300
    for block_rows in (8192, 20):
        got = hard_negatives.mine(scaled, scaled.where("vec_id % 10 = 0"), block_rows=block_rows)
        assert sorted(map(tuple, got.collect())) == expected
    for a, b in ((scaled.limit(0), scaled.limit(0)), (scaled, scaled.limit(0)), (scaled.where("label = 0"), scaled.where("vec_id = 20"))):
        assert hard_negatives.mine(a, b).count() == 0


def test_bounds_hold_every_score_and_skip_far_runs():
    rng = np.random.default_rng(5)
    directions = rng.normal(size=(8, 5))
    directions /= np.linalg.norm(directions, axis=1)[:, None]
    anchors = np.round(100 * rng.normal(size=(30, 5)))
    runs = [np.round(100 * (rng.normal(size=5) + 0.05 * rng.normal(size=(20, 5)))) for _ in range(40)]
    norms, angles = hard_negatives._angles(anchors, directions)
    measured = [hard_negatives._angles(run, directions) for run in runs]
    low, high = hard_negatives._bounds(
        angles, norms, np.stack([a.min(0) for _, a in measured]), np.stack([a.max(0) for _, a in measured]),
        np.array([n.min() for n, _ in measured]), np.array([n.max() for n, _ in measured]))
    scores = np.stack([anchors @ run.T for run in runs], axis=1)
    assert (low <= scores.min(axis=2)).all() and (scores.max(axis=2) <= high).all()
    best = scores.max(axis=(1, 2))
    assert (high < best[:, None]).mean() > 0.5
