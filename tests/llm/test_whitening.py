"""Whitening against numpy on the whole table at once."""

from __future__ import annotations

import math
import random

import numpy as np

from deployscope.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitened int, x string"


def whole(vector: list[float]) -> list[int]:
    return [math.floor(64 * float(np.float32(c))) + 1_000_000 for c in vector]


def test_equals_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 50)
    rng = random.Random(4)
    base = [[rng.gauss(0, 1 + k) for k in range(6)] for _ in range(400)]
    vectors = [[*v, v[0] + v[1] + rng.gauss(0, 0.1), 1.0] for v in base] + [[1.0] * 8] * 30  # repeats, one constant dimension
    bad = [None, [None] * 8, [float("nan")] * 8, [1.0] * 7 + [float("-inf")], []]
    rows = [(None if i == 7 else i, v, 0, "a") for i, v in enumerate(vectors + bad)]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), components=32).collect()

    x = np.array([whole(v) for v in vectors], dtype=object)
    n, sums = len(x), x.sum(axis=0)
    centred = (n * x - sums).astype(float) / n
    values = np.sort(np.linalg.eigvalsh(centred.T @ centred / n))[::-1]
    assert {r.component for r in got} == set(range(1, 8)) and len(got) == 7 * n  # no coordinate for the constant dimension
    deviations = {None if i == 7 else i: int(((n * row - sums) ** 2).sum()) for i, row in enumerate(x)}
    assert all(r.n == n and r.deviation == deviations[r.doc.vec_id] for r in got)
    assert all(abs(r.explained / (values[r.component - 1] / values.sum()) - 1) < 1e-9 for r in got)
    assert got[0].identity_error < 1e-9
    table = np.zeros((n, 7))
    for r in got:
        table[7 if r.doc.vec_id is None else r.doc.vec_id, r.component - 1] = r.whitened
    assert np.abs(table.T @ table / n - np.eye(7)).max() < 1e-9
    # The coordinates span the centred rows: projecting back gives them again.
    assert np.abs(table @ np.linalg.lstsq(table, centred, rcond=None)[0] - centred).max() < 1e-6


def test_tables_without_variance(spark):
    for rows in ([], [(1, [1.0, 2.0], 0, "")], [(i, [1.0, 2.0], 0, None) for i in range(5)], [(1, None, 0, "")]):
        assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []
