"""Token counts of chunked texts against encoding each text at once."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

from deployscope.llm import token_counts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, n_tokens int, row string"


def test_equals_encoding_at_once(spark):
    rng = random.Random(6)
    parts = ["river", "It's", "we'Re", "naïve", "J̌", "日本語", "日", "!?", "...", "<|endoftext|>", "<|startoftext|>", "é", "12", "한", "😀", "́", "ΑΣ"]
    gaps = [[""], ["", " "], [" "], [" ", "\n\t", " "]]
    texts = [rng.choice(gaps[i % 4]).join(rng.choices(parts, k=rng.randint(50, 900))) for i in range(80)]
    texts = ["".join(p + rng.choice(gaps[i % 4]) for p in rng.choices(parts, k=700)) for i in range(40)] + texts
    texts += ["x" * 5_000, "a " * 3_000, " " * 4_000, "'" * 3_000, "́" * 3_000, "", None, "one"]
    docs = spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(texts)] + [(None, "a b", 0, None)] * 2, SCHEMA)
    tokenizer = Tokenizer.from_file(FILE)
    want = {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)} | {None: (3, 2)}
    got = token_counts.count_tokens(docs.repartition(4), FILE, chunk=300, overlap=80).collect()
    assert len(got) == len(texts) + 2
    assert {r.doc.doc_id: (r.n_bytes, r.n_tokens) for r in got} == want


def test_empty_table(spark):
    assert token_counts.count_tokens(spark.createDataFrame([], SCHEMA), FILE).collect() == []
