"""SentencePiece encoding and decoding, with giant documents encoded chunk by chunk in parallel.

A giant text is cut every CHUNK characters. Exactly one piece holds the
character before a cut, so a cut's states are the pieces that could. For two
neighbouring cuts a transfer matrix says which pairs of states belong to one
valid encoding: 0 if encoding the text from the first piece to the end of the
second yields both, minus infinity if not. Whether pieces may follow each other
depends on neighbours alone, so the max-plus product of the matrices tells which
states the whole text has, and each chunk is then encoded between its own two.
Where no piece can cross a cut, as before a space, there is one state and
nothing to compare. The ids are those of encoding the text at once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deployscope.llm.shared import lists_of, numbered, row_slices, stored
from deployscope.sources.tables import read_table

CHUNK = 40_000
#: How far a cut may move to a place that no piece can cross.
REACH = 200
IMPOSSIBLE = -np.inf
SPACE = "▁"

State = tuple[int, int]


class Pieces:
    """A SentencePiece model with the encoding of parts of a text."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        known = (self.model.id_to_piece(i) for i in range(self.model.vocab_size()) if not self.model.is_control(i))
        self.known = frozenset(p for p in known)
        self.longest = max(map(len, self.known))

    def inner(self, text: str) -> list[int]:
        """Ids of a part that does not begin its text: a line feed keeps the space put before a text away from it."""
        return self.model.encode("\n" + text)[2:]

    def crossing(self, text: str, cut: int) -> list[State]:
        """Pieces that could hold the character before ``cut``, as start and end; one alone if none can cross."""
        marked = text[max(0, cut - self.longest):cut + self.longest].replace(" ", SPACE)
        at = min(cut, self.longest)
        spans = [(s, e) for s in range(max(0, at - self.longest), at) for e in range(at, min(len(marked), s + self.longest) + 1)
                 if e - s == 1 or marked[s:e] in self.known]
        if all(e == at for _, e in spans):
            return [(cut, cut)]
        return [(s - at + cut, e - at + cut) for s, e in spans]

    def cuts(self, text: str, chunk: int) -> list[tuple[int, list[State]]]:
        """Cuts of a text with their states, each moved to the next place that no piece crosses if one is near."""
        found = []
        for cut in range(chunk, len(text) - chunk // 2, chunk):
            near = (c for c in range(cut, min(cut + min(REACH, chunk // 4), len(text) - 1)) if text[c] == " " and text[c - 1] != " ")
            closed = next(near, cut)
            found.append((closed, self.crossing(text, closed)))
        return found

    def between(self, text: str, left: State, right: State) -> tuple[list[int], bool]:
        """Ids after the left state's piece up to the right one's, and whether both pieces come out as such."""
        ids = self.inner(text[left[0]:right[1]]) if left[0] else self.model.encode(text[:right[1]])
        ends = [(left, 0), (right, -1)]
        valid = all(s == e or (ids and self._is(ids, k, text[s:e])) for (s, e), k in ends)
        return (ids[1:] if left[1] > left[0] else ids), bool(valid)

    def _is(self, ids: list[int], k: int, text: str) -> bool:
        if self.model.is_byte(ids[k]):
            n = len(text.encode())
            part = ids[:n] if k == 0 else ids[-n:]
            return len(text) == 1 and self.model.decode(part) == text
        return self.model.id_to_piece(ids[k]) == text.replace(" ", SPACE)


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus product of two transfer matrices."""
    return (a[:, :, None] + b[None, :, :]).max(axis=1)


def prefixes(matrices: list[np.ndarray]) -> list[np.ndarray]:
    """Products of the first one, two, three ... matrices: pairs are combined first, as the product is associative."""
    if len(matrices) < 2:
        return matrices
    even = prefixes([product(a, b) for a, b in zip(matrices[::2], matrices[1::2])])
    return [matrices[0], *(even[k // 2] if k % 2 else product(even[k // 2 - 1], matrices[k]) for k in range(1, len(matrices)))]


def best_states(matrices: list[np.ndarray]) -> list[int]:
    """The state at the end of each chunk on the best path through all of them."""
    before = prefixes(matrices)
    states = [int(before[-1][0].argmax())]
    for k in range(len(matrices) - 1, 0, -1):
        states.append(int((before[k - 1][0] + matrices[k][:, states[-1]]).argmax()))
    return states[::-1]


@lru_cache(maxsize=1)
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


_DECODED = T.StructField("decoded", T.StringType())
_STATES = "array<struct<s:int,e:int>>"
_CHUNKS = f"row long, chunk int, text string, first boolean, lefts {_STATES}, rights {_STATES}"


def _encode_giants(giants: DataFrame, model, chunk: int) -> DataFrame:
    """Ids of each text (row, text) longer than a chunk: row, ids."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model.value)
        schema = pa.schema([("row", pa.int64()), ("chunk", pa.int32()), ("text", pa.string()), ("first", pa.bool_()),
                            *((side, pa.list_(pa.struct([("s", pa.int32()), ("e", pa.int32())]))) for side in ("lefts", "rights"))])
        for batch in batches:
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text")):
                text = text.as_py()
                states = [[(0, 0)], *(s for _, s in pieces.cuts(text, chunk)), [(len(text), len(text))]]
                for k, (lefts, rights) in enumerate(zip(states, states[1:])):
                    start, end = min(s for s, _ in lefts), max(e for _, e in rights)
                    sides = [[{"s": s - start, "e": e - start} for s, e in side] for side in (lefts, rights)]
                    yield pa.RecordBatch.from_pylist([{"row": row, "chunk": k, "text": text[start:end], "first": k == 0,
                                                       "lefts": sides[0], "rights": sides[1]}], schema)

    def part(pieces: Pieces, text: str, first: bool, left: dict, right: dict) -> tuple[list[int], bool]:
        shift = 0 if first else 1  # a part inside the text never begins at 0
        return pieces.between(" " * shift + text, (left["s"] + shift, left["e"] + shift), (right["s"] + shift, right["e"] + shift))

    def transfers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model.value)
        for batch in batches:
            for c in batch.to_pylist():
                alone = len(c["lefts"]) == len(c["rights"]) == 1
                matrix = [[0.0 if alone or part(pieces, c["text"], c["first"], a, b)[1] else IMPOSSIBLE for b in c["rights"]] for a in c["lefts"]]
                yield pa.record_batch({"row": pa.array([c["row"]]), "chunk": pa.array([c["chunk"]], pa.int32()),
                                       "matrix": pa.array([matrix], pa.list_(pa.list_(pa.float64())))})

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc in batch.to_pylist():
                ends = best_states([np.array(c["matrix"]) for c in doc["chunks"]])
                n = len(ends)
                yield pa.record_batch({"row": pa.array([doc["row"]] * n), "chunk": pa.array(range(n), pa.int32()),
                                       "left": pa.array([0, *ends[:-1]], pa.int32()), "right": pa.array(ends, pa.int32())})

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model.value)
        for batch in batches:
            for c in batch.to_pylist():
                ids, _ = part(pieces, c["text"], c["first"], c["lefts"][c["left"]], c["rights"][c["right"]])
                yield pa.record_batch({"row": pa.array([c["row"]]), "chunk": pa.array([c["chunk"]], pa.int32()),
                                       "ids": pa.array([ids], pa.list_(pa.int32()))})

    chunks = stored(giants.mapInArrow(split, _CHUNKS).repartition("row", "chunk"), "giant-chunks")
    matrices = chunks.mapInArrow(transfers, "row long, chunk int, matrix array<array<double>>")
    # One small matrix a chunk: a text of 2 GB, the most a string can be, has some 50,000.
    whole = matrices.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("chunk", "matrix"))).alias("chunks"))
    states = whole.mapInArrow(paths, "row long, chunk int, left int, right int")
    parts = chunks.join(states, ["row", "chunk"]).mapInArrow(chosen, "row long, chunk int, ids array<int>")
    return parts.groupBy("row").agg(F.flatten(F.transform(
        F.array_sort(F.collect_list(F.struct("chunk", "ids"))), lambda c: c["ids"])).alias("ids"))


def _broadcast(spark: SparkSession, model_file: str) -> Broadcast:
    with open(model_file, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _encoded(model: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc and ids of batches of doc and text."""
    processor = _pieces(model.value).model
    for batch in batches:
        for rows in row_slices(batch, "text", 500_000):
            found = processor.encode([t or "" for t in rows.column("text").to_pylist()], num_threads=1)
            sizes = np.array([len(f) for f in found])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc"), lists_of(np.concatenate([np.array(f, np.int32) for f in found]), sizes)], names=["doc", "ids"])


def _decoded(model: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of doc and ids with the text that the ids stand for."""
    processor = _pieces(model.value).model
    for batch in batches:
        for at in range(0, len(batch), 200):
            rows = batch.slice(at, 200)
            texts = [processor.decode(ids.values.to_pylist()) if len(ids) else "" for ids in rows.column("ids")]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], names=["doc", "ids", "decoded"])


def encode(docs: DataFrame, model_file: str, chunk: int = CHUNK, check: bool = False) -> DataFrame:
    """Every document as ``doc``, a struct of its columns, with ``ids``, the piece ids of its whole text.

    A null or empty text has no ids. With ``check`` the ids are decoded as
    well, as ``decode`` does it, but by the task that encodes them: a document then goes
    to Python once, and a core needs one Python worker, not two.
    """
    model = _broadcast(docs.sparkSession, model_file)
    source = docs.select(F.struct("*").alias("doc"), F.col("text").alias("text"))
    schema = T.StructType([source.schema["doc"], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    giant = F.coalesce(F.length("text") > 2 * chunk, F.lit(False))
    giants = numbered(source.where(giant).select("doc.*"), "giant-texts")
    ids = _encode_giants(giants.select("row", F.col("doc.text").alias("text")), model, chunk)
    whole = giants.join(ids, "row").select("doc", "ids")
    if check:
        both = T.StructType([*schema.fields, _DECODED])
        short = source.where(~giant).mapInArrow(lambda batches: _decoded(model, _encoded(model, batches)), both)
        return short.union(decode(whole, model_file))
    return source.where(~giant).mapInArrow(lambda batches: _encoded(model, batches), schema).union(whole)


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` (doc, ids) with ``decoded``, the text that the ids stand for.

    It equals the encoded text, but for the character U+2581, which the model reads as a space.
    """
    model = _broadcast(encoded.sparkSession, model_file)
    return encoded.mapInArrow(lambda batches: _decoded(model, batches), T.StructType([*encoded.schema.fields, _DECODED]))


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _round_trip() -> Column:
    return (F.col("decoded") == F.coalesce("doc.text", F.lit(""))).alias("round_trip")


def tokenized(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents with their columns, ``piece_ids``, and ``round_trip``, whether these decode to the text.

    Columns of these names are replaced.
    """
    path = model_path(tokenizer_dir)
    return encode(docs, path, check=True).select(
        *(F.col("doc")[c].alias(c) for c in docs.columns if c not in ("piece_ids", "round_trip")), F.col("ids").alias("piece_ids"), _round_trip())


def document_pieces(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every row of ``documents``, and whether they decode to its text."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    path = model_path(tokenizer_dir)
    return encode(docs, path, check=True).select(
        "doc.doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", _round_trip())
