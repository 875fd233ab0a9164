"""Token ids of a corpus in packed binary files.

A file holds the ids of consecutive documents, each id in as few bits as the
vocabulary needs. Integers are little-endian:

    8 bytes     magic
    7 x int64   partition, number in the partition, bits an id, ids a block, documents, ids, blocks
    int64 each  doc_id of every document; the smallest int64 stands for null
    int64 each  first id of every document, and the end of the last
    int64 each  first byte of every block, counted from the packed ids
    the rest    packed ids, lowest bit first, and one line feed

A block starts at a whole byte, so any document can be read without the ids before it.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from deployscope.llm.shared import new_folder, row_slices, stored
from deployscope.sources.tables import read_table

MAGIC = b"IDBITS01"
END_ID = 1
BLOCK_IDS = 2048
#: A file is closed once it holds this many ids; a document is never split.
FILE_IDS = 4_000_000
#: Words whose ids a worker keeps.
KNOWN_WORDS = 1_000_000
NULL_ID = -(1 << 63)
_MARKED_CAPITAL = re.compile(rb"[A-Z](?=[\x80-\xff])")


def lower(text: bytes) -> bytes:
    """UTF-8 text with A to Z in lower case, but for capitals that a combining mark may follow.

    Some letters compose with a mark only in lower case (J and a caron), so the tokenizer has to see the capital.
    """
    low = text.lower()
    if b"\xcc" not in text and b"\xcd" not in text:  # the first bytes of all marks that compose with A to Z
        return low
    kept = bytearray(low)
    for match in _MARKED_CAPITAL.finditer(text):
        kept[match.start()] = text[match.start()]
    return bytes(kept)


class WordEncoder:
    """Encodes texts with a tokenizer whose tokens never span white space or case, each different word once."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.closes = np.zeros(tokenizer.get_vocab_size(), bool)  # tokens that end a run of letters
        self.closes[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.places: dict[bytes, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _add(self, words: list[bytes], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words))))
        self.ids = np.concatenate([self.ids, ids])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes, dtype=np.int64)])

    def _look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of known words in a row, and how many each has."""
        places = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        starts = self.starts[places]
        sizes = self.starts[places + 1] - starts
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)], sizes

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words: many runs of letters in one call, a run with a comma or full stop from its parts."""
        closed = [w for w in words if w[-1] in b".," and w[-2:-1].isalpha()]
        plain = set(words).difference(closed).union(*((w[:-1], w[-1:]) for w in closed)).difference(self.places)
        runs, others = [], []
        for word in sorted(plain):
            (runs if word.decode().isalpha() else others).append(word)
        lines = [b" ".join(runs[k:k + 200]).decode() for k in range(0, len(runs), 200)]
        found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)]
        ids = np.concatenate([np.empty(0, np.uint32), *found])
        ends = np.flatnonzero(self.closes[ids])
        if len(ends) == len(runs):
            self._add(runs, ids, np.diff(ends, prepend=-1))
        else:  # some letters fall apart when lower-cased, or this vocabulary marks no ends
            others = runs + others
        single = [e.ids for e in self.tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)]
        self._add(others, np.array([i for ids in single for i in ids], np.uint32), np.array([len(ids) for ids in single], np.int64))
        ids, sizes = self._look_up([part for w in closed for part in (w[:-1], w[-1:])])
        self._add(closed, ids, sizes.reshape(-1, 2).sum(axis=1))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has."""
        if len(self.places) > KNOWN_WORDS:
            self._forget()
        raw = [t.encode() for t in texts]
        split = [(t if b"<|" in t else lower(t)).split() for t in raw]  # special tokens are told by their case
        words = [w for part in split for w in part]
        self._learn(list(set(words).difference(self.places)))
        ids, sizes = self._look_up(words)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return ids, np.diff(ends[np.concatenate([[0], np.cumsum([len(part) for part in split], dtype=np.int64)])])


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return WordEncoder(Tokenizer.from_str(definition))


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The lowest ``bits`` bits of each id, one after the other, in blocks of whole bytes."""
    if bits % 8 == 0:
        return np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)[:, :bits // 8].tobytes()
    parts = []
    for at in range(0, len(ids), BLOCK_IDS):
        block = np.ascontiguousarray(ids[at:at + BLOCK_IDS], "<u4")
        parts.append(np.packbits(np.unpackbits(block.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes())
    return b"".join(parts)


def unpack(packed: np.ndarray, n: int, bits: int) -> np.ndarray:
    """The first ``n`` ids of some packed bytes that begin at a block."""
    if bits % 8 == 0:
        whole = np.zeros((n, 4), np.uint8)
        whole[:, :bits // 8] = packed[:n * bits // 8].reshape(n, bits // 8)
        return whole.view("<u4").reshape(n)
    flat = np.unpackbits(packed, count=n * bits, bitorder="little").reshape(n, bits)
    wide = np.zeros((n, 32), np.uint8)
    wide[:, :bits] = flat
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").reshape(n)


def to_file(part: int, number: int, doc_ids: list[int | None], sizes: np.ndarray, ids: np.ndarray, bits: int) -> bytes:
    """The bytes of one file, without the closing line feed."""
    blocks = -(-len(ids) // BLOCK_IDS)
    head = np.array([part, number, bits, BLOCK_IDS, len(doc_ids), len(ids), blocks], "<i8")
    names = np.array([NULL_ID if d is None else d for d in doc_ids], "<i8")
    starts = np.concatenate([[0], np.cumsum(sizes)]).astype("<i8")
    offsets = (np.arange(blocks) * (BLOCK_IDS * bits // 8)).astype("<i8")
    return b"".join([MAGIC, *(a.tobytes() for a in (head, names, starts, offsets)), pack(ids, bits)])


class IdFile:
    """One file's contents, with access to the ids of any document."""

    def __init__(self, content: bytes):
        if content[:8] != MAGIC:
            raise ValueError("not a file of packed ids")
        head = np.frombuffer(content, "<i8", 7, 8)
        self.part, self.number, self.bits, self.block, docs, self.n_ids, blocks = map(int, head)
        at = 64
        self.doc_ids = np.frombuffer(content, "<i8", docs, at)
        self.starts = np.frombuffer(content, "<i8", docs + 1, at + 8 * docs)
        self.offsets = np.frombuffer(content, "<i8", blocks, at + 16 * docs + 8)
        self.packed = np.frombuffer(content, np.uint8, offset=at + 16 * docs + 8 + 8 * blocks)

    def ids(self, doc: int) -> np.ndarray:
        """Ids of the document at position ``doc``, from the blocks that hold it."""
        start, end = int(self.starts[doc]), int(self.starts[doc + 1])
        if start == end:
            return np.empty(0, np.uint32)
        first = start // self.block
        return unpack(self.packed[self.offsets[first]:], end - first * self.block, self.bits)[start - first * self.block:]


def write_ids(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID) -> None:
    """Encode the documents (doc_id, text) in ascending doc_id order and write their ids to ``folder``.

    Every document gets ``end_id`` at its end; a null text is empty. Rows with
    equal ids follow each other by a hash of their text.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    bits = max(Tokenizer.from_str(definition).get_vocab_size() - 1, end_id).bit_length()
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = _encoder(shared.value), TaskContext.get().partitionId(), 0
        names: list[int | None] = []
        sizes: list[np.ndarray] = []
        ids: list[np.ndarray] = []

        def close() -> pa.RecordBatch:
            body = to_file(part, number, names, np.concatenate(sizes), np.concatenate(ids), bits)
            return pa.record_batch({"body": pa.array([body], pa.binary())})

        for batch in batches:
            for rows in row_slices(batch, "text"):
                found, counts = encoder.encode([t or "" for t in rows.column("text").to_pylist()])
                ids.append(np.insert(found, np.cumsum(counts), np.uint32(end_id)))
                sizes.append(counts + 1)
                names += rows.column("doc_id").to_pylist()
                if sum(map(len, ids)) >= FILE_IDS:
                    yield close()
                    names, sizes, ids, number = [], [], [], number + 1
        if names:
            yield close()

    order = ["doc_id", F.xxhash64("text")]
    bodies = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(files, "body binary")
    # The text writer copies the bytes of a string as they are and ends the record with a line feed.
    bodies.select(F.col("body").cast("string")).write.option("maxRecordsPerFile", 1).text(folder)


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column(0):
            file = IdFile(content.as_py())
            crcs = [zlib.crc32(file.ids(i).astype("<u4").tobytes()) for i in range(len(file.doc_ids))]
            n = len(crcs)
            yield pa.record_batch({
                "part": pa.array(np.full(n, file.part)), "number": pa.array(np.full(n, file.number)),
                "doc_id": pa.array(file.doc_ids, mask=file.doc_ids == NULL_ID), "start": pa.array(file.starts[:-1]),
                "n_tokens": pa.array(np.diff(file.starts)), "ids_crc32": pa.array(crcs, pa.int64())})


def read_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the files in ``folder``: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    files = spark.read.format("binaryFile").load(folder).select("content")
    rows = stored(files.mapInArrow(_contents, "part long, number long, doc_id long, start long, n_tokens long, ids_crc32 long"), "id-summary")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    totals = rows.groupBy("part", "number").agg(F.sum("n_tokens").alias("ids")).select(
        "part", "number", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    return rows.join(totals, ["part", "number"]).select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def document_ids(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all ``documents`` and return what the files hold for each.

    ``tokenizer_dir`` holds the tokenizer's file and defaults to the environment variable TOKENIZER_DIR.
    """
    folder = new_folder(spark, "token-ids")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_ids(read_table(spark, base_dir, "documents"), tokenizer, folder)
    return read_summary(spark, folder)
