"""Top-k search against brute force over all pairs."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from deployscope.llm import top_k

SCHEMA = "vec_id long, embedding array<float>, row int"


def brute(rows: list[tuple], k: int) -> set[tuple]:
    vectors = [(i, [math.floor(64 * x) for x in v]) for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for at, (query, a) in enumerate(vectors):
        if query is not None and query % 20 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for other, (i, b) in enumerate(vectors) if other != at)
            out |= {(query, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])}
    return out


def found(spark, rows: list[tuple], k: int = 20) -> list[tuple]:
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    return [tuple(r) for r in top_k.search(top_k.scaled(docs), F.col("vec_id") % 20 == 0, k).collect()]


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "CELL_ROWS", 150)
    monkeypatch.setattr(top_k, "CELL_QUERIES", 20)
    rng = random.Random(9)
    rows = [(i, [round(rng.gauss(0, 0.3), 4) for _ in range(10)], 0) for i in range(700)]
    rows += [(700 + i, rows[40][1], 0) for i in range(120)]  # ties
    got = found(spark, rows)
    assert len(got) == len(set(got)) and set(got) == brute([(i, spark_floats(v), x) for i, v, x in rows], 20)


def spark_floats(vector: list[float]) -> list[float]:
    import numpy as np

    return [float(np.float32(x)) for x in vector]


def test_few_and_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, -1.0], 0), (20, [-2.0, -0.5], 0), (3, None, 0), (40, [nan, 1.0], 0), (5, [inf, 1.0], 0), (6, [None, 1.0], 0), (7, [-9.0, 0.25], 0)]
    assert set(found(spark, rows)) == brute(rows, 20)
    assert found(spark, []) == []
    assert found(spark, [(0, [1.0], 0)]) == []
    assert len(found(spark, [(0, [1.0], 0), (0, [1.0], 0), (1, [2.0, 3.0], 0)])) == 4


def test_ties_of_huge_ids_beside_a_null_id(spark):
    first = 2**60 + 1
    rows = [(0, [1.0, 1.0], 0), (None, [0.5, 0.5], 0)] + [(first + i, [1.0, 0.0], 0) for i in reversed(range(40))]
    assert [r[2] for r in sorted(found(spark, rows, 4), key=lambda r: r[1]) if r[0] == 0] == [None, first, first + 1, first + 2]
