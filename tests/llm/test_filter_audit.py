"""The filter audit against filtering small tables step by step in every order."""

from __future__ import annotations

import random
import re
from itertools import permutations

from deployscope.llm import filter_audit

DOCS = "doc_id long, text string, source string, n int, mask int"
LABELS = "doc_id long, quality int, toxic int"


def failures(doc_id, text: str, smallest: dict) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    failed = {"A"} if len(words) < 50 else set()
    failed |= {"B"} if 100 * len(set(words)) < 65 * len(words) else set()
    failed |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 5 * len(text) else set()
    failed |= {"D"} if re.search(r"[#$%&*|]", text) else set()
    return failed | ({"E"} if doc_id != smallest[text] else set())


def brute(docs: list[tuple], labels: list[tuple]) -> set[tuple]:
    smallest: dict = {}
    for doc_id, text, *_ in docs:
        known = [i for i in (smallest.get(text or ""), doc_id) if i is not None]
        smallest[text or ""] = min(known, default=None)
    marks = {i: (q == 1, t == 1) for i, q, t in labels}
    parts: dict = {}
    for doc_id, text, source, *_ in docs:
        parts.setdefault(source or "", []).append((failures(doc_id, text or "", smallest), *marks.get(doc_id, (False, False))))
    rows, total = [], {}
    for part, held in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = held
            for step, letter in enumerate(order, 1):
                here = [d for d in left if letter in d[0]]
                left = [d for d in left if letter not in d[0]]
                fails = sum(letter in d[0] for d in held)
                total[part, letter] = total.get((part, letter), 0) + len(here)
                rows.append((part, order, step, len(left), len(here), fails - len(here), sum(d[0] == {letter} for d in held),
                             sum(d[1] for d in here), sum(d[2] for d in here)))
    return {(*r, total[r[0], r[1][r[2] - 1]]) for r in rows}


def test_equals_filtering_step_by_step(spark):
    rng = random.Random(3)
    words = ["river", "Stone", "BIG", "a#b", "tree", "é", "sun", *(f"w{i}" for i in range(80))]
    texts = [" ".join(rng.choices(words[:rng.choice([4, 7, 87])], k=rng.choice([3, 49, 50, 70]))) for _ in range(40)]
    docs = [(i, rng.choice(texts), rng.choice(["web", "books", None, ""]), 1, 1) for i in range(300)]
    docs += [(300, None, "web", 1, 1), (301, "", None, 1, 1), (None, texts[0], "web", 1, 1), (5, docs[5][1], "web", 1, 1), (302, "x " * 30_000, "odd", 1, 1)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 300, 2)]
    got = filter_audit.audit(spark.createDataFrame(docs, DOCS).repartition(4), spark.createDataFrame(labels, LABELS)).collect()
    assert len(got) == 600 * 4 and {tuple(r) for r in got} == brute(docs, labels)


def test_empty_table(spark):
    docs, labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)
    assert filter_audit.audit(docs, labels).count() == 0
