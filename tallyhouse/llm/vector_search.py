"""Exact top-k search by inner product, with pivots to rule candidates out.

The distance of every vector to a set of pivots is worked out once. For a query
q and a candidate x, each pivot p gives |d(q, p) - d(x, p)| as a lower bound of
d(q, x); the largest of them bounds the inner product from above, since
2 qx = |q|^2 + |x|^2 - d(q, x)^2. Candidates are evaluated in the order of that
bound until none that is left can reach the k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.work_tables import saved

PIVOTS = 32
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 2_000
STEP = 256


def scaled(vector: Column, scale: int = 1024) -> Column:
    """Each component x as floor(scale * x); null if one is null or not finite."""
    doubles = F.transform(vector, lambda x: x.cast("double"))
    whole = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(whole, F.transform(doubles, lambda x: F.floor(x * scale)))


def choose_pivots(sample: np.ndarray, n: int) -> np.ndarray:
    """Vectors far from each other: each is the one farthest from those before it."""
    chosen = [sample[0]]
    far = np.linalg.norm(sample - chosen[0], axis=1)
    while len(chosen) < min(n, len(sample)) and far.max() > 0:
        chosen.append(sample[far.argmax()])
        far = np.minimum(far, np.linalg.norm(sample - chosen[-1], axis=1))
    return np.array(chosen)


def _one_block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.col(blocks)).cast("int")


def _every_block(blocks: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))


def search_block(
    query: np.ndarray, to_pivots: np.ndarray, own: int, vectors: np.ndarray, ids: np.ndarray, table: np.ndarray, norms: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best vectors of a block for one query, other than its own."""
    nearest = np.abs(table - to_pivots).max(axis=1)
    square = float((query.astype(np.float64) ** 2).sum())
    bound = (square + norms - nearest**2) / 2
    slack = 1e-9 * (square + norms.max()) + 1  # rounding never rules a candidate out
    order = np.argsort(-bound)
    best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
    step = STEP
    for_next = 0
    while for_next < len(order) and (len(best) < k or bound[order[for_next]] + slack >= best[-1]):
        at = order[for_next : for_next + step]
        at = at[ids[at] != own]
        best_ids, best = np.concatenate([best_ids, ids[at]]), np.concatenate([best, vectors[at] @ query])
        top = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[top], best[top]
        for_next, step = for_next + step, step * 2
    return best_ids, best


def top_k(
    vectors: DataFrame,
    queries: Column,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    pivots: int = PIVOTS,
    sample: int = 2_000,
) -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query, by exact search.

    ``queries`` is a condition that picks the rows to search for; all other
    rows, and the other queries, are candidates. Components are whole numbers
    (see :func:`scaled`). Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, with ties going to the smaller id.

    Null ids, null or empty vectors and those with a null or non-finite
    component take no part, and a query only meets vectors of its length. Rows
    that share an id and a length count once, with the smallest of their vectors. The
    pivots come from at most ``sample`` vectors; they only affect speed.

    Queries and candidates meet in blocks of bounded size, so a task never
    holds more than one block of each.
    """
    whole = vectors.select(F.col(id_col).cast("long").alias("vec_id"), scaled(F.col(vector_col)).alias("vector"), queries.alias("asked"))
    whole = whole.where("vec_id IS NOT NULL AND size(vector) > 0").groupBy("vec_id", F.size("vector").alias("size"))
    whole = saved(whole.agg(F.min("vector").alias("vector"), F.max("asked").alias("asked")).select("vec_id", "vector", "asked", "size"), "whole-vectors")
    by_size = {r.size: (r.vectors, r.asked) for r in whole.groupBy("size").agg(F.count("*").alias("vectors"), F.count_if("asked").alias("asked")).collect()}
    chosen = {}
    for size in by_size:
        some = whole.where(F.col("size") == size).orderBy(F.xxhash64("vec_id")).limit(sample)
        chosen[size] = choose_pivots(np.array([r.vector for r in some.select("vector").collect()], np.float64), pivots)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, rows = batch.column("size").to_numpy(), batch.column("vector").to_pylist()
            far = [np.linalg.norm(chosen[size] - np.array(row), axis=1) for size, row in zip(sizes, rows, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(far, pa.list_(pa.float64()))], [*batch.schema.names, "to_pivots"])

    measured = whole.mapInArrow(measure, "vec_id long, vector array<long>, asked boolean, size int, to_pivots array<double>")
    counts = vectors.sparkSession.createDataFrame(
        [(size, 1 + n // BLOCK_VECTORS, 1 + asked // BLOCK_QUERIES) for size, (n, asked) in by_size.items()], "size int, blocks int, query_blocks int"
    )
    measured = saved(measured.join(F.broadcast(counts), "size"), "measured-vectors")
    columns = ["size", "block", "query_block", "vec_id", "vector", "to_pivots"]
    candidates = measured.withColumn("block", _one_block("blocks")).withColumn("query_block", _every_block("query_blocks")).select(columns)
    asked = measured.where("asked").withColumn("query_block", _one_block("query_blocks")).withColumn("block", _every_block("blocks")).select(columns)

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            block, ids = np.stack(right["vector"]), right["vec_id"].to_numpy()
            table, norms = np.stack(right["to_pivots"]), (block.astype(np.float64) ** 2).sum(axis=1)
            for own, query, far in zip(left["vec_id"], left["vector"], left["to_pivots"], strict=True):
                best_ids, best = search_block(query, far, own, block, ids, table, norms, k)
                found.append(pd.DataFrame({"query_id": own, "vec_id": best_ids, "score": best}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    keys = ["size", "block", "query_block"]
    best = asked.groupBy(keys).cogroup(candidates.groupBy(keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
