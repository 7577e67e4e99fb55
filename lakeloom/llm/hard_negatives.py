"""Hard negatives: rows of another label that an anchor finds almost as similar as its positives.

Every vector is stored with its angles to a few reference directions, sorted by
them.  By the triangle inequality for angles, the angle between an anchor and any
row of a small run of rows lies in an interval; times the norms, and widened for
rounding, that bounds their scores.  Only runs whose bounds reach the scores that
are still wanted are multiplied out, in whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.tables import stored

RUN = 64  # rows whose angles are summed up together
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def scaled(df: DataFrame, factor: int = 256, vector: str = "embedding") -> DataFrame:
    """``vec_id``, ``label`` and ``vector array<long>``, the components times ``factor``, rounded down.

    Rows with a NULL id, label, vector or component, or with a component that is
    not finite, are left out.  Rows that repeat a ``vec_id`` count once, the
    smallest first.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * factor).cast("long"))
    return (df.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col(vector).isNotNull()).where(finite)
            .groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"))).alias("row"))
            .select("vec_id", "row.*"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors, strict=True):
        row[:len(v)] = v
    return out


def _angles(x: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Norms, and angles to each direction; a zero vector is given right angles."""
    norms = np.linalg.norm(x, axis=1)
    return norms, np.arccos(np.clip(x @ directions.T / np.maximum(norms, 1e-300)[:, None], -1, 1))


def _bounds(angles: np.ndarray, norms: np.ndarray, low: np.ndarray, high: np.ndarray, least: np.ndarray,
            most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest score of each anchor (rows) with any member of each run (columns)."""
    nearest = np.zeros((len(angles), len(low)))
    farthest = np.full_like(nearest, np.pi)
    for i in range(angles.shape[1]):
        a = angles[:, [i]]
        np.maximum(nearest, np.maximum(low[:, i] - a, a - high[:, i]), out=nearest)
        np.minimum(farthest, np.minimum(a + high[:, i], 2 * np.pi - a - low[:, i]), out=farthest)
    top, bottom = np.cos(nearest), np.cos(np.maximum(farthest, nearest))
    slack = 1 + 1e-6 * norms[:, None] * most
    greatest = norms[:, None] * np.where(top > 0, most, least) * top + slack
    return norms[:, None] * np.where(bottom > 0, least, most) * bottom - slack, greatest


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80,
         references: int = 16, block_rows: int = 8192) -> DataFrame:
    """For each anchor and each of its best ``positives`` of the same label, the best rows of other labels
    that score from ``least_percent`` of the positive's score up to that score.

    Both tables hold ``vec_id``, ``label`` and ``vector``; scores are inner
    products, and equal ones go to the smaller id.  Anchors are taken in blocks of
    about ``block_rows``, each against all rows in one pass.
    """
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(references).toPandas()["vector"]
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    if not width:
        return vectors.sparkSession.createDataFrame([], RESULT)
    directions = _matrix(sample, width)
    directions /= np.maximum(np.linalg.norm(directions, axis=1), 1e-300)[:, None]

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            norms, angles = _angles(_matrix(rows["vector"], width), directions)
            yield rows.assign(norm=norms, angles=list(angles), nearest=angles.argmin(1), closeness=angles.min(1))

    measured = vectors.select("vec_id", "label", "vector").mapInPandas(
        measure, "vec_id long, label long, vector array<long>, norm double, angles array<double>, nearest int, closeness double")
    by_angle = ["nearest", "closeness", "vec_id"]
    held = stored(measured.repartitionByRange(*by_angle).sortWithinPartitions(*by_angle), "angles")
    blocks = max(1, math.ceil(anchors.count() / block_rows))
    found = None
    for block in range(blocks):
        part = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        mined = _mine_block(held, part, directions, positives, negatives, least_percent)
        found = mined if found is None else found.union(mined)
    return found


def _mine_block(held: DataFrame, anchors: pd.DataFrame, directions: np.ndarray, positives: int, negatives: int,
                least_percent: int) -> DataFrame:
    """Two passes over all rows: the positives of the anchors, then the negatives of both."""
    ids, labels = anchors["vec_id"].to_numpy(np.int64), anchors["label"].to_numpy(np.int64)
    x = _matrix(anchors["vector"], directions.shape[1])
    norms, angles = _angles(x, directions)
    spark = held.sparkSession

    def best_of(asked: np.ndarray, least: np.ndarray, most: np.ndarray, same_label: bool, k: int) -> DataFrame:
        """For request ``i`` about anchor ``asked[i]``: the ``k`` best rows with a score in ``[least[i], most[i]]``."""
        def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            best = np.zeros((3, 0), np.int64)  # request, score, row
            wanted = least.astype(np.float64)  # rises once a request has k rows
            for rows in batches:
                y, row_ids, row_labels = _matrix(rows["vector"], x.shape[1]), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
                starts = np.arange(0, len(rows), RUN)
                row_angles, row_norms = np.stack(rows["angles"].to_list()) if len(rows) else angles[:0], rows["norm"].to_numpy()
                if not len(rows):
                    continue
                low, high = _bounds(angles, norms, np.minimum.reduceat(row_angles, starts), np.maximum.reduceat(row_angles, starts),
                                    np.minimum.reduceat(row_norms, starts), np.maximum.reduceat(row_norms, starts))
                for run in (-high.max(axis=0, initial=-np.inf)).argsort(kind="stable"):
                    open_requests = np.flatnonzero((high[asked, run] >= wanted) & (low[asked, run] <= most))
                    if not len(open_requests):
                        continue
                    members = slice(starts[run], starts[run] + RUN)
                    about, which = np.unique(asked[open_requests], return_inverse=True)
                    scores = _products(x[about], y[members])
                    fits = (labels[about][:, None] == row_labels[members]) == same_label
                    fits &= ids[about][:, None] != row_ids[members]
                    scores, fits = scores[which], fits[which]
                    fits &= (scores >= wanted[open_requests][:, None]) & (scores <= most[open_requests][:, None])
                    request, member = np.nonzero(fits)
                    if not len(request):
                        continue
                    best = np.concatenate([best, [open_requests[request], scores[request, member], row_ids[members][member]]], axis=1)
                    best = best[:, np.lexsort((best[2], -best[1], best[0]))]
                    place = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
                    best, place = best[:, place < k], place[place < k]
                    wanted[best[0][place == k - 1]] = best[1][place == k - 1]
            yield pd.DataFrame(best.T, columns=["request", "score", "vec_id"])

        order = Window.partitionBy("request").orderBy(F.desc("score"), "vec_id")
        return (held.select("vec_id", "label", "vector", "norm", "angles")
                .mapInPandas(scan, "request long, score long, vec_id long")
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))

    everything = np.full(len(ids), np.iinfo(np.int64).max)
    near = best_of(np.arange(len(ids)), -everything, everything, True, positives).toPandas()
    asked, score, chosen = (near[c].to_numpy(np.int64) for c in ("request", "score", "vec_id"))
    hard = best_of(asked, -(-least_percent * score // 100), score, False, negatives)
    pairs = spark.createDataFrame(pd.DataFrame({"request": np.arange(len(asked)), "anchor_id": ids[asked], "positive_id": chosen,
                                                "positive_score": score}),
                                  "request long, anchor_id long, positive_id long, positive_score long")
    return hard.join(F.broadcast(pairs), "request").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    if a.size and b.size and np.abs(a).max() * np.abs(b).max() * a.shape[1] >= 2 ** 53:
        return a.astype(np.int64) @ b.astype(np.int64).T
    return (a @ b.T).astype(np.int64)
