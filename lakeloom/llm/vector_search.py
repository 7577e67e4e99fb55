"""Exact top-k search by inner product over a Voronoi partition.

Every vector goes to the cell of its nearest pivot.  A cell is summed up by its
pivot, its radius and the distances of the members closest to the pivot; for a
query these give a score that its k best surely reach, and the highest score
that any member of a cell can have.  A query is sent only to cells that can
still hold one of its best, and solved there against blocks of bounded size.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def scaled(df: DataFrame, factor: int = 64, vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector array<long>``, the components times ``factor``, rounded down.

    Vectors that are NULL or hold a NULL or non-finite component are left out,
    and so are rows without ``vec_id``.  Rows that repeat a ``vec_id`` count
    once, with the smallest vector.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * factor).cast("long"))
    return (df.where(F.col("vec_id").isNotNull() & F.col(vector).isNotNull()).where(finite)
            .groupBy("vec_id").agg(F.min(whole).alias("vector")))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors are filled up with zeros."""
    if len(vectors) and all(len(v) == width for v in vectors):
        return np.stack(vectors.to_list()).astype(np.float64)
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors, strict=True):
        row[:len(v)] = v
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    if a.size and b.size and np.abs(a).max() * np.abs(b).max() * a.shape[1] >= 2 ** 53:
        return a.astype(np.int64) @ b.astype(np.int64).T
    return (a @ b.T).astype(np.int64)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, cells: int = 64, block_rows: int = 16384) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, all if there are fewer.

    Both tables hold ``vec_id`` and ``vector``, each id once; a query never
    finds its own id and ties go to the smaller id.  Returns ``query_id, rank,
    vec_id, score``.  ``vectors`` is read several times, so store it first.
    """
    pivots = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(cells).toPandas()["vector"]
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    centres = _matrix(pivots, width)

    def assign(batches):
        for rows in batches:
            x = _matrix(rows["vector"], width)
            squares = (x ** 2).sum(1)[:, None] - 2 * x @ centres.T + (centres ** 2).sum(1)
            rows["cell"] = squares.argmin(1)
            rows["far"] = np.sqrt(np.maximum(squares.min(1), 0)) + 1e-3
            yield rows

    if not len(pivots):
        return queries.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id",
                              F.lit(0).cast("long").alias("score")).limit(0)
    placed = vectors.mapInPandas(assign, "vec_id long, vector array<long>, cell int, far double")
    nearest = Window.partitionBy("cell").orderBy("far", "vec_id")
    close = (placed.select("cell", "far", "vec_id").withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= k + 1)
             .groupBy("cell").agg(F.collect_list("far").alias("close")))
    sums = placed.groupBy("cell").agg(F.count("*").alias("rows"), F.max("far").alias("radius")).join(close, "cell").toPandas()
    blocks = np.ceil(sums["rows"] / block_rows).astype(int).to_numpy()
    middle, radius = centres[sums["cell"]], sums["radius"].to_numpy()

    def route(batches):
        for rows in batches:
            q = _matrix(rows["vector"], width)
            length, towards = np.linalg.norm(q, axis=1)[:, None], q @ middle.T
            sure = np.concatenate([towards[:, [i]] - length * np.array(near) for i, near in enumerate(sums["close"])], axis=1)
            # One more than k, as the query itself may be among them.
            reached = -np.partition(-sure, k, axis=1)[:, [k]] if sure.shape[1] > k else np.full((len(q), 1), -np.inf)
            row, cell = np.nonzero(towards + length * radius >= reached - 1e-6 * (1 + np.abs(reached)))
            again = np.repeat(np.arange(len(row)), blocks[cell])
            block = np.concatenate([np.arange(b) for b in blocks[cell]]) if len(row) else row
            yield pd.DataFrame({"query_id": rows["vec_id"].to_numpy()[row[again]], "query": rows["vector"].to_numpy()[row[again]],
                                "cell": sums["cell"].to_numpy()[cell[again]], "block": block})

    def solve(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        held = held.sort_values("vec_id", ignore_index=True)
        ids, x = held["vec_id"].to_numpy(), _matrix(held["vector"], width)
        found = [np.zeros((3, 0), np.int64)]
        for at in range(0, len(asked) if len(held) else 0, 256):
            part = asked.iloc[at:at + 256]
            for query, scores in zip(part["query_id"], _products(_matrix(part["query"], width), x), strict=True):
                others = np.flatnonzero(ids != query)
                if len(others) > k:
                    least = np.partition(scores[others], len(others) - k)[len(others) - k]
                    above, level = others[scores[others] > least], others[scores[others] == least]
                    others = np.concatenate([above, level[:k - len(above)]])
                found.append(np.stack([np.full(len(others), query), ids[others], scores[others]]))
        return pd.DataFrame(np.concatenate(found, axis=1).T, columns=["query_id", "vec_id", "score"])

    many = dict(zip(sums["cell"].tolist(), blocks.tolist(), strict=True))
    block_count = F.element_at(F.create_map(*(F.lit(v) for pair in many.items() for v in pair)), F.col("cell"))
    query_parts = max(1, math.ceil(queries.count() / block_rows))
    asked = (queries.mapInPandas(route, "query_id long, query array<long>, cell int, block int")
             .withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(query_parts)).cast("int")))
    held = (placed.select("vec_id", "vector", "cell", F.pmod(F.xxhash64("vec_id"), block_count).cast("int").alias("block"))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1)))))
    key = ["cell", "block", "part"]
    best = (asked.groupBy(*key).cogroup(held.groupBy(*key))
            .applyInPandas(solve, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
