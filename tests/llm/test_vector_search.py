from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from tallyhouse.llm.vector_search import top_k


def test_agrees_with_all_scores(spark, monkeypatch):
    monkeypatch.setattr("tallyhouse.llm.vector_search.BLOCK_VECTORS", 100)
    monkeypatch.setattr("tallyhouse.llm.vector_search.BLOCK_QUERIES", 7)
    rng = random.Random(2)
    rows = [(i, [rng.choice([-1.5, 0.0, 0.25, rng.gauss(0, 1)]) for _ in range(6)]) for i in range(700)]
    rows += [(700, None), (800, []), (900, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (901, [math.nan] * 6), (902, [math.inf] * 6), (1000, [1.0, 2.0]), (1001, [0.5, 1.0]), (None, [1.0] * 6)]
    rows += [(1100 + i, rows[4][1]) for i in range(30)]
    got = top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0).collect()
    import numpy as np

    whole = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for q, v in whole.items():
        if q % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), i) for i, w in whole.items() if i != q and len(w) == len(v))
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:10], 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_repeated_rows_count_once(spark):
    rows = [(0, [1.0, 0.0])] * 3 + [(1, [3.0, 0.0])] * 50 + [(2, [2.0, 0.0]), (2, [9.0, 0.0]), (3, [1.0, 1.0])]
    got = top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, k=10).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 3 * 2**20), (0, 2, 2, 2 * 2**20), (0, 3, 3, 2**20)]


def test_empty_table(spark):
    assert top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
