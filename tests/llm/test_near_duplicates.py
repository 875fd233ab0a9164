"""Fingerprints against a bit-by-bit version, groups against brute force over all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from deployscope.llm import near_duplicates as nd
from deployscope.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def brute_groups(values: list[int]) -> dict[int, int]:
    """Smallest value reachable over links of three bits or fewer."""
    group = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 3 and group[a] < group[b]:
                    group[b] = group[a]
                    changed = True
    return group


def scattered(rng: random.Random, centres: int, each: int) -> list[int]:
    """Signed 64-bit values in clusters of a few bits around random centres."""
    out = set()
    for _ in range(centres):
        centre = rng.getrandbits(64)
        for _ in range(each):
            value = centre
            for bit in rng.sample(range(64), rng.randint(0, 4)):
                value ^= 1 << bit
            out.add(value - (1 << 64) if value >> 63 else value)
    return sorted(out)


def test_fingerprint_equals_bitwise_count():
    for text in ("", " \n", "One", "one two", "A b C d E f", "é É a\x0bb c d e", "x y z " * 40):
        words = "".join(c.lower() if c.isascii() else c for c in text).encode().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
        assert nd.fingerprint(text) & (2**64 - 1) == want


def test_hash_is_the_one_spark_has(spark):
    row = spark.range(1).select(F.xxhash64(F.lit("à b c"))).first()
    assert nd.fingerprint("à b c") == row[0]


def test_groups_equal_brute_force(spark):
    values = scattered(random.Random(3), 25, 12)
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    got = {r.fingerprint: r.component for r in nd.groups(prints).collect()}
    want = brute_groups(values)
    assert {v: got.get(v, v) for v in values} == want


def test_lookup_of_neighbours_finds_the_same_pairs():
    prints = np.array(scattered(random.Random(4), 3, 60), np.int64).view(np.uint64)
    a, b = nd._neighbours(prints)
    found = {frozenset(map(int, pair)) for pair in zip(a, b)}
    assert found == {frozenset((i, j)) for i in range(len(prints)) for j in range(i)
                     if int(prints[i] ^ prints[j]).bit_count() <= 3}


def test_components_of_chain_star_and_pair(spark):
    chain = [(i * 7919 % 101, (i + 1) * 7919 % 101) for i in range(60)]
    star = [(500, 501 + i) for i in range(50)]
    got = {r.node: r.component for r in components(spark.createDataFrame(chain + star + [(900, 901), (901, 900)], "a long, b long")).collect()}
    assert {got[a] for pair in chain for a in pair} == {min(a for pair in chain for a in pair)}
    assert {got[a] for pair in star for a in pair} == {500} and got[901] == got[900] == 900


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(6)
    long_text = " ".join(rng.choice("abcdefghij") * 3 + str(rng.randint(0, 99)) for _ in range(2000))
    rows = [(5, long_text, "en", "a", 1), (3, long_text.upper(), "en", "b", 1), (9, long_text + " end", None, None, None),
            (7, "quite another text", "en", "a", 1), (8, None, "en", "a", 1), (2, "", "en", "a", 1), (7, "quite another text", "en", "a", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("row", F.lit("x")).withColumn("fingerprint", F.lit(1))
    kept = nd.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 7]
    assert nd.keep_first(docs.limit(0)).count() == 0
