"""Chunked encoding equals the library's encoding of whole texts, and decoding gives the text back."""

from __future__ import annotations

import random

import numpy as np
import sentencepiece

from deployscope.llm import pieces

PATH = pieces.model_path()


def made_up_texts(rng: random.Random) -> list[str]:
    """Invented texts with and without spaces, some of one repeated character."""
    words = ["internationalization", "the", "  ", "\n", "日本語の", "über", "x1y2", "\t", "—", "🙂", "ing", "    "]
    texts = ["", " ", "a", "   lead", "a" * 900, " " * 700, "\n" * 500, "日本" * 300, "🙂🙂" * 200]
    for joint in (" ", "", ""):
        texts += [joint.join(rng.choices(words, k=rng.randint(50, 400))) for _ in range(15)]
    return texts


def test_chunked_encoding_equals_whole(spark):
    texts = made_up_texts(random.Random(3))
    docs = spark.createDataFrame([*enumerate(texts), (1000, None), (None, "x"), (None, "x")], "row int, text string")
    model = sentencepiece.SentencePieceProcessor(model_file=PATH)
    rows = pieces.decode(pieces.encode(docs, PATH, chunk=97), PATH).collect()
    assert len(rows) == len(texts) + 3
    for r in rows:
        text = r.doc.text or ""
        assert r.ids == model.encode(text), text[:60]
        assert r.decoded == text
    checked = pieces.encode(docs, PATH, chunk=97, check=True).collect()
    assert sorted(checked, key=repr) == sorted(rows, key=repr)


def test_prefix_products_and_best_path():
    rng = np.random.default_rng(5)
    sizes = [1, 3, 4, 2, 5, 1, 2, 1]
    matrices = [rng.integers(-9, 0, s).astype(float) for s in zip(sizes, sizes[1:])]
    matrices[2][1, :] = pieces.IMPOSSIBLE
    total = matrices[0]
    for matrix, prefix in zip(matrices[1:], pieces.prefixes(matrices)[1:]):
        total = np.array([[max(total[i, k] + matrix[k, j] for k in range(matrix.shape[0])) for j in range(matrix.shape[1])] for i in range(total.shape[0])])
        assert (total == prefix).all()
    states = [0, *pieces.best_states(matrices)]
    assert sum(m[a, b] for m, a, b in zip(matrices, states, states[1:])) == total.max()


def test_stage_keeps_columns(spark):
    docs = spark.createDataFrame([(1, "a b", "x")], "doc_id long, text string, ids string")
    got = pieces.tokenized(docs)
    assert got.columns == ["doc_id", "text", "ids", "piece_ids", "round_trip"] and [r.round_trip for r in got.collect()] == [True]
    assert pieces.tokenized(docs.limit(0)).count() == 0
