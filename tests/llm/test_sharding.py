"""Shards: equal bytes, equal texts together, gapless slots."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

from deployscope.llm.sharding import byte_shards


def shards_of(spark, texts: list[str | None]) -> list:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = byte_shards(docs).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
    by = defaultdict(list)
    for r in rows:
        by[r.shard].append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in by.values())
    return rows


def test_equal_bytes_and_equal_texts_together(spark):
    rng = random.Random(1)
    texts = [rng.choice("abcé") * rng.randint(0, 900) + str(i) for i in range(1500)] + ["copy " * 60] * 90 + [None, "", None]
    rng.shuffle(texts)
    rows = shards_of(spark, texts)
    size = Counter()
    for r in rows:
        size[r.shard] += r["size"]
    assert set(size) == set(range(8)) and max(size.values()) < 1.03 * min(size.values())
    homes = defaultdict(set)
    for r in rows:
        homes[texts[r.doc_id] or ""].add(r.shard)
    assert all(len(h) == 1 for h in homes.values())


def test_a_group_larger_than_a_shard_is_cut(spark):
    rows = shards_of(spark, ["same text"] * 700 + [f"other {i}" for i in range(300)])
    size = Counter()
    for r in rows:
        size[r.shard] += r["size"]
    assert len(size) == 8 and max(size.values()) < 1.1 * min(size.values())


def test_few_rows(spark):
    assert byte_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert len(shards_of(spark, ["one long text", "x"])) == 2
    twice = spark.createDataFrame([(None, "a"), (None, "a"), (1, "a")], "doc_id long, text string")
    slots = defaultdict(list)
    for r in byte_shards(twice).collect():
        slots[r.shard].append(r.slot)
    assert sum(map(len, slots.values())) == 3 and all(sorted(s) == list(range(len(s))) for s in slots.values())
