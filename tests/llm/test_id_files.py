"""Packed id files: equal to the tokenizer on whole texts, exact round trips, random access."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from deployscope.llm import id_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["", " \n ", "It's a TEST's end.", "naïve é ́x ΑΣ 日本語 12.5%", "a<|endoftext|>b <|startoftext|>", "x y z\x1cq\x85r", "ﬁn 'll don't " * 50, "J\u030c T\u0308x, H\u0331. J\u0591\u030c ÜBER École, END"]


def test_bits_round_trip():
    rng = np.random.default_rng(1)
    for bits in (1, 7, 16, 19, 32):
        ids = rng.integers(0, 1 << bits, 20_001).astype(np.uint32)
        sizes = np.array([0, 5, 9_000, 1, 10_995])
        file = id_files.IdFile(id_files.to_file(3, 4, [7, None, 1, 2, 3], sizes, ids, bits) + b"\n")
        got = [file.ids(i) for i in range(5)]
        assert [len(g) for g in got] == sizes.tolist() and (np.concatenate(got) == ids).all()
        assert (file.part, file.number, file.doc_ids[1]) == (3, 4, id_files.NULL_ID)


def test_whole_bytes_are_packed_like_single_bits():
    ids = np.random.default_rng(4).integers(0, 1 << 16, 5_001).astype(np.uint32)
    for bits in (8, 16, 24, 32):
        some = ids & np.uint32((1 << bits) - 1)
        plain = np.unpackbits(some.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :bits]
        packed = id_files.pack(some, bits)
        assert packed == np.packbits(plain, bitorder="little").tobytes()
        assert (id_files.unpack(np.frombuffer(packed, np.uint8), 4_000, bits) == some[:4_000]).all()


def test_files_hold_what_the_tokenizer_gives(spark):
    rng = random.Random(2)
    texts = TEXTS + [" ".join(rng.choices(["river", "Don't", "über", "x.y", "\n", "42"], k=rng.randint(0, 300))) for _ in range(60)]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    folder = id_files.new_folder(spark, "test-ids")
    id_files.write_ids(docs, FILE, folder)
    got = {r.doc_id: r for r in id_files.read_summary(spark, folder).collect()}
    tokenizer, start = Tokenizer.from_file(FILE), 0
    for doc_id, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        row = got[doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes())), text[:40]
        start += len(ids)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b", 1), (2, None, 1), (2, None, 1)], "doc_id long, text string, body int")
    folder = id_files.new_folder(spark, "test-ids")
    id_files.write_ids(docs, FILE, folder)
    assert sorted((r.doc_id or 0, r.start, r.n_tokens) for r in id_files.read_summary(spark, folder).collect()) == [(0, 0, 3), (2, 3, 1), (2, 4, 1)]
    empty = id_files.new_folder(spark, "test-ids")
    id_files.write_ids(docs.limit(0), FILE, empty)
    assert id_files.read_summary(spark, empty).count() == 0
