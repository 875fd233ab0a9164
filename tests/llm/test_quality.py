"""Quality measures against plain re-counts, the language model's sums, and odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from functools import cache

import numpy as np
import pytest

from deployscope.llm import perplexity, quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def plain_measures(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_measures_equal_plain_counts():
    rng = random.Random(5)
    texts = ["", " \n\t ", "a b c d", "é|é\n\né|é\n x\n x"]
    texts += [rng.choice(" \n").join(rng.choice(["la", "è", "b*", "x\x0bq", "あ"]) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    texts += [" ".join(["one", "two", "three"] * 20), "\n".join(["p q r s t u v w x"] * 3)]
    for text in texts:
        assert quality.measures(text) == plain_measures(text)


def made_up_docs(rng: random.Random) -> list[tuple]:
    """Invented prose of a small vocabulary, with some invented junk at the end."""
    words = ["river", "stone", "garden", "under", "winter", "the", "of", "and", "light", "slowly", "houses", "turn"]
    rows = [(i, " ".join(rng.choice(words) for _ in range(rng.randint(25, 300))) + ".", "en", "a", 1) for i in range(150)]
    for doc_id, letters in ((900, "ABCDEFGHIJ$%#*!;"), (901, "qwxzjkvy0123é")):
        rows.append((doc_id, " ".join("".join(rng.choices(letters, k=6)) for _ in range(90)), "en", "a", 1))
    return rows


def test_model_probabilities_sum_to_one_and_match_any_cut(spark, monkeypatch):
    rng = np.random.default_rng(1)
    pairs, n = np.unique(rng.geometric(0.2, 500).astype(np.uint64) << np.uint64(20) | rng.geometric(0.1, 500).astype(np.uint64), return_counts=True)
    model = perplexity.KneserNey.of(perplexity._totals(pairs, n))
    every = np.arange(perplexity.CLASSES, dtype=np.uint64)
    for context in (1, 2, 5, 12345):
        counts = np.zeros(len(every), np.int64)
        inside = pairs >> np.uint64(20) == context
        counts[(pairs[inside] & np.uint64(perplexity.CLASSES - 1)).astype(int)] = n[inside]
        assert np.exp(model.log_probability(np.uint64(context) << np.uint64(20) | every, counts, left_out=0)).sum() == pytest.approx(1, abs=1e-6)
    docs = spark.createDataFrame(made_up_docs(random.Random(1)), SCHEMA)
    whole, cut = {}, {}
    for found, size in ((whole, perplexity.RANGE_BYTES), (cut, 15_000)):
        monkeypatch.setattr(perplexity, "RANGE_BYTES", size)
        found.update((r.doc_id, r.log_ppl) for r in quality.score(docs.repartition(2 + len(whole) % 5), ["doc_id"]).select("doc.doc_id", "log_ppl").collect())
    assert len(whole) == docs.count() and cut == pytest.approx(whole, rel=5e-4)


def test_packed_pairs_come_back():
    numbers = np.random.default_rng(3).geometric(0.002, (3, 5000)).astype(np.uint64) ** 2 % perplexity.CLASSES
    ngrams = numbers[0] << np.uint64(40) | numbers[1] << np.uint64(20) | numbers[2]
    for parts in (1, 7, 300):
        ranges = perplexity.hash_ranges(ngrams, parts)
        for part in np.unique(ranges):
            inside = ngrams[ranges == part]
            assert (perplexity.unpack(perplexity.pack(inside, parts), int(part), parts) == inside).all()


def test_packed_pairs_take_at_most_a_fifth_more_than_their_entropy():
    numbers = np.minimum(np.random.default_rng(3).zipf(1.15, (3, 40_000)), perplexity.CLASSES - 1).astype(np.uint64)
    ngrams = numbers[0] << np.uint64(40) | numbers[1] << np.uint64(20) | numbers[2]
    share = np.unique(numbers, return_counts=True)[1] / numbers.size
    entropy = -(share * np.log2(share)).sum() * numbers.size / 8
    assert len(perplexity.pack(ngrams, 1)) < 1.2 * entropy


def test_packed_sparse_numbers_come_back():
    rng = np.random.default_rng(4)
    for values in ([], [0, 0, 0], [5], [0, 2**32 - 1, 1], rng.integers(900, 1100, 1000) * (rng.random(1000) < 0.2)):
        values = np.array(values, np.int64)
        assert (perplexity.restore_sparse(perplexity.squeeze_sparse(values)) == values).all()
    assert len(perplexity.squeeze_sparse(values)) < 1000 / 8 + 1.1 * np.count_nonzero(values) + 40


def plain_log_perplexity(texts: list[str]) -> list[float]:
    """Word by word, from sets of word triples without the one at hand; discounts are those of the whole corpus."""
    split = [["", "", *t.split()] for t in texts]
    triples = {tuple(words[i - 2:i + 1]) for words in split for i in range(2, len(words))}

    def discounts(counts: Counter) -> list[float]:
        n1, n2, n3, n4 = (sum(v == k for v in counts.values()) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        return [0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]

    cut = discounts(Counter((b, c) for _, b, c in triples))
    cut_words = discounts(Counter(c for _, c in {(b, c) for _, b, c in triples}))
    assert all(0.05 <= d <= k - 0.05 for ds in (cut, cut_words) for k, d in enumerate(ds) if k)

    @cache
    def log_p(triple: tuple) -> float:
        pairs = Counter((b, c) for a, b, c in triples if (a, b, c) != triple)
        ended = Counter(c for _, c in pairs)
        _, first, word = triple
        free = sum(cut_words[min(v, 3)] for v in ended.values())
        lower = (ended[word] - cut_words[min(ended[word], 3)] + free / perplexity.CLASSES) / len(pairs)
        begun = {c: v for (b, c), v in pairs.items() if b == first}
        if not begun:
            return math.log(lower)
        n, free = begun.get(word, 0), sum(cut[min(v, 3)] for v in begun.values())
        return math.log((n - cut[min(n, 3)] + free * lower) / sum(begun.values()))

    return [-sum(log_p(tuple(words[i - 2:i + 1])) for i in range(2, len(words))) / (len(words) - 2) for words in split]


def test_perplexity_equals_a_plain_model_of_word_pairs(spark):
    rng = random.Random(4)
    words = [a + b for a in "bdfglmnprst" for b in ("a", "e", "io", "un", "é")]
    texts = [" ".join(words[min(int(rng.expovariate(0.1)), 54)] for _ in range(rng.randint(1, 60))) for _ in range(25)]
    texts += texts[:1] * 5  # copies add nothing
    docs = spark.createDataFrame([(i, t, "en", "a", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r.doc_id: r.log_ppl for r in quality.score(docs, ["doc_id"]).select("doc.doc_id", "log_ppl").collect()}
    assert [got[i] for i in range(len(texts))] == pytest.approx(plain_log_perplexity(texts), rel=5e-4)


def test_words_in_random_order_are_less_likely(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(300)]
    after = {w: rng.sample(words, 4) for w in words}  # made-up grammar: four words may follow each
    texts = []
    for _ in range(120):
        text = [rng.choice(words)]
        while len(text) < 120:
            text.append(rng.choice(after[text[-1]]))
        texts.append(text)
    mixed = [rng.sample(t, len(t)) for t in texts[:6]]
    docs = spark.createDataFrame([(i, " ".join(t), "en", "a", 1) for i, t in enumerate(texts[6:] + mixed)], SCHEMA)
    scored = quality.score(docs, ["doc_id"])
    kept = {r.doc_id for r in quality.judge(scored, quality.bands(scored)).where("kept").select("doc.doc_id").collect()}
    assert kept == set(range(114))


def test_bands_reject_junk_and_keep_prose(spark):
    rows = made_up_docs(random.Random(2))
    odd = [(1000, None, "en", "a", 0), (1001, "", None, None, None), (None, rows[0][1], None, "a", 1), rows[3], rows[3]]
    docs = spark.createDataFrame(rows + odd, SCHEMA).selectExpr("*", "1 AS kept", "2 AS n_words")
    scored = quality.score(docs, ["doc_id"])
    got = quality.judge(scored, quality.bands(scored)).select("doc.doc_id", "kept", "base_failed").collect()
    assert len(got) == len(rows) + len(odd)
    assert {r.doc_id for r in got if not r.kept} == {900, 901, 1000, 1001}
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and kept.count() == len(got) - 4


def test_empty_table(spark):
    assert quality.keep_good(spark.createDataFrame([], SCHEMA)).count() == 0
