"""Removal of repeated three-line windows against a plain version over whole texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from deployscope.llm import line_dedup

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def plain(texts: dict[int, str]) -> dict[int, str]:
    seen, out = set(), {}
    for doc_id in sorted(texts):
        lines = texts[doc_id].split("\n")
        words = [i for i, line in enumerate(lines) if line.strip()]
        gone = set()
        for k in range(len(words) - 2):
            window = tuple(lines[i].strip() for i in words[k:k + 3])
            if window in seen:
                gone |= set(range(words[k], words[k + 2] + 1))
            seen.add(window)
        out[doc_id] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    return out


def test_equals_plain_version(spark):
    rng = random.Random(8)
    passages = ["\n".join(f"passage {p} line {i}" for i in range(rng.randint(3, 7))) for p in range(6)]
    texts = {}
    for doc_id in range(120):
        parts = [rng.choice([rng.choice(passages), f"own {doc_id} {k}", "", "x", "x\nx"]) for k in range(rng.randint(0, 9))]
        texts[doc_id] = "\n".join(parts)
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in texts.items()], SCHEMA).repartition(6)
    got = line_dedup.drop_repeated_lines(docs)
    assert got.columns == docs.columns
    rows = got.collect()
    assert {r.doc_id: r.text for r in rows} == plain(texts)
    assert all(r.n_chars == len(r.text) for r in rows)


def test_odd_rows(spark):
    text = "a b\nc d\ne f"
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (None, text, "en", "a", 11), (4, text, "en", "a", 11), (4, text, "en", "a", 11)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({"row": F.lit(1), "window": F.lit("w"), "spans": F.lit(2)})
    got = line_dedup.drop_repeated_lines(docs)
    assert got.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in got.collect()) == [(0, text), (1, ""), (2, ""), (4, ""), (4, "")]  # the null id comes first
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_long_passages_on_one_or_two_lines(spark):
    """Texts made up for the test."""
    sentences = [" ".join(f"w{k}x{i}" for i in range(11)) + "." for k in range(6)]
    passage = " ".join(sentences)
    endless = " ".join(f"word{i}" for i in range(51))
    texts = [
        (1, passage, passage), (2, passage, ""),
        (3, f"  An opening of this very text, with words that no other has. {passage} Its own end.",
         "  An opening of this very text, with words that no other has. Its own end."),
        (4, endless, endless), (5, f"own line\n{endless}\n", "own line\n"),
        (6, "\n".join([" ".join(sentences[:3]), " ".join(sentences[3:])]), ""),
    ]
    docs = spark.createDataFrame([(i, text, "en", "a", len(text)) for i, text, _ in texts], SCHEMA)
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()} == {i: kept for i, _, kept in texts}


def test_common_windows(spark, monkeypatch):
    """Windows found where they stand give what those that meet their copies in a task give."""
    texts = {i: f"notice one\nnotice two\nnotice three\nown {i}" for i in range(60)} | {60 + i: f"a {i % 9}\nb {i % 9}\nc {i % 9}" for i in range(30)}
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in texts.items()], SCHEMA)
    for common in (1, 10, 10_000):
        monkeypatch.setattr(line_dedup, "COMMON", common)
        assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()} == plain(texts)
