"""Targets against repeated capping, and how near the mix comes to them."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from deployscope.llm import mixing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def plain_targets(sizes: dict) -> dict:
    """Share by weight, cap, and share the excess again until no source is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, open_, target = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        total = sum(weight[s] for s in open_)
        share = {s: left * weight[s] / total for s in open_}
        above = {s for s in open_ if share[s] > 2 * sizes[s]}
        if not above:
            return target | share
        for s in above:
            target[s] = 2 * sizes[s]
            left -= target[s]
        open_ -= above
    return target


def made_up_docs(rng: random.Random) -> list[tuple]:
    rows = []
    for source, n in (("a", 900), ("b", 150), ("é", 40), (None, 30), ("c", 300), ("ab", 1)):
        rows += [(len(rows) + i, "w " * int(rng.lognormvariate(4, 1)), "en", source, 1) for i in range(n)]
    return rows


def test_targets_and_takings(spark):
    rows = made_up_docs(random.Random(4))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    sized = docs.select("source", F.col("doc_id").alias("item"), F.xxhash64("doc_id").alias("pick"), mixing.n_words("text").alias("size"))
    got = mixing.mix(sized).collect()
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    source = {r[0]: r[3] for r in rows}
    words = {r[0]: len(r[1].split()) for r in rows}
    assert sorted(r.item for r in got) == sorted(source)
    for r in got:
        assert r["size"] == words[r.item] and 0 <= r.copies <= 2
        sizes[source[r.item]] += r["size"]
        taken[source[r.item]] += r["size"] * r.copies
        targets[source[r.item]] = r.target
    want = plain_targets(sizes)
    for s in want:
        assert targets[s] == pytest.approx(want[s])
        if s != "ab":  # one document cannot come nearer
            assert abs(taken[s] - want[s]) <= 0.01 * want[s] + 5
    again = mixing.mix(sized.repartition(3)).collect()
    assert sorted(again) == sorted(got)


def test_every_document_keeps_its_expected_share(spark):
    rows = [(i, i, 10 + i % 7) for i in range(3000)]
    owing = spark.createDataFrame(rows, "item long, n long, size long").select(
        F.lit("s").alias("source"), "item", F.xxhash64("n").alias("pick"), "size", (0.3 * F.col("size")).alias("owed"))
    by_size = {r["k"]: r["m"] for r in mixing.round_copies(owing).groupBy((F.col("item") % 7).alias("k"))
               .agg(F.avg(F.col("again").cast("int")).alias("m")).collect()}
    assert len(by_size) == 7 and all(0.2 < m < 0.4 for m in by_size.values())


def test_odd_rows(spark):
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (None, "x y", "en", "a", 3), (4, "x y", "en", "a", 3), (4, "x y", "en", "a", 3)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({"row": F.lit(1), "size": F.lit("w"), "copies": F.lit(2)})
    got = mixing.mixed_documents(docs)
    assert got.columns == docs.columns
    assert sum(len(r.text.split()) for r in got.collect() if r.text) in (8, 10)
    assert mixing.mixed_documents(docs.limit(0)).count() == 0
