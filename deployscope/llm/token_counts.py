"""Exact token counts, with huge documents encoded in overlapping chunks by many tasks.

A chunk begins anywhere, so its first tokens may be wrong. Where two
neighbouring chunks begin a word at the same place inside their overlap, both
go on alike, since the tokenizer looks at nothing before a word. There the
counts are spliced. A document with a cut that has no such place is encoded
again with wider overlaps between longer chunks, in the end as one chunk.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from deployscope.llm.id_files import WordEncoder
from deployscope.llm.shared import numbered, row_slices, stored
from deployscope.sources.tables import read_table

CHUNK = 50_000
OVERLAP = 1_000
WIDEN = 8
LIMIT = 2048
#: No token's form depends on more characters after it: the longest is a special token of 15.
LOOK_AHEAD = 32

_PLACES = "array<struct<at:long,before:long>>"
_CHUNKS = f"row long, chunk long, last boolean, total long, heads {_PLACES}, tails {_PLACES}"
_ARROW_PLACES = pa.list_(pa.struct([("at", pa.int64()), ("before", pa.int64())]))
_ARROW_CHUNKS = pa.schema([("row", pa.int64()), ("chunk", pa.int64()), ("last", pa.bool_()), ("total", pa.int64()),
                           ("heads", _ARROW_PLACES), ("tails", _ARROW_PLACES)])


def closed_before(char: str) -> bool:
    """Whether normalisation never joins ``char`` to the character before it, as it does marks and Hangul vowels."""
    return char.isascii() or (unicodedata.category(char)[0] in "LNPS" and not 0x1100 <= ord(char) < 0x1200 and ord(char) < 0x10000)


def word_starts(tokenizer: Tokenizer, text: str) -> tuple[np.ndarray, np.ndarray, int]:
    """Where words begin that may serve as splices, the tokens before each, and the tokens of the whole text."""
    found = tokenizer.encode(text, add_special_tokens=False)
    words = found.word_ids
    firsts = [k for k in range(len(words)) if k == 0 or words[k] != words[k - 1]]
    offsets = found.offsets
    chosen = [(offsets[k][0], k) for k in firsts if closed_before(text[offsets[k][0]])]
    places = np.array(chosen, np.int64).reshape(-1, 2)
    return places[:, 0], places[:, 1], len(words)


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return Tokenizer.from_str(definition)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(_tokenizer(definition))


def _chunk_counts(texts: DataFrame, definition: Broadcast, chunk: int, overlap: int) -> DataFrame:
    """Tokens of each text (row, text) as ``n_tokens``, null where some cut has no proven splice."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text")):
                text = text.as_py()
                for start in range(0, len(text), chunk):
                    yield pa.record_batch({"row": pa.array([row]), "chunk": pa.array([start // chunk]),
                                           "last": pa.array([start + chunk >= len(text)]), "text": pa.array([text[start:start + chunk + overlap]])})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            for row in (row for rows in row_slices(batch, "text") for row in rows.to_pylist()):
                start = row["chunk"] * chunk
                at, before, total = word_starts(tokenizer, row.pop("text"))
                head, tail = at < overlap - LOOK_AHEAD, (at >= chunk) & (at < chunk + overlap - LOOK_AHEAD)
                sides = {side: [{"at": int(a) + start, "before": int(b)} for a, b in zip(at[where], before[where])]
                         for side, where in (("heads", head), ("tails", tail))}
                yield pa.RecordBatch.from_pylist([row | {"total": total} | sides], _ARROW_CHUNKS)

    parts = texts.mapInArrow(split, "row long, chunk long, last boolean, text string").repartition("row", "chunk")
    counted = stored(parts.mapInArrow(encode, _CHUNKS), "chunk-tokens")
    left = counted.where("NOT last").select("row", (F.col("chunk") + 1).alias("chunk"), F.inline("tails")).withColumnRenamed("before", "left")
    right = counted.where("chunk > 0").select("row", "chunk", F.inline("heads")).withColumnRenamed("before", "right")
    splices = left.join(right, ["row", "chunk", "at"]).groupBy("row", "chunk").agg(
        F.min_by(F.col("left") - F.col("right"), "at").alias("tokens"))
    ends = counted.where("last").select("row", "chunk", F.col("total").alias("tokens"))
    return (splices.withColumn("cuts", F.lit(1)).unionByName(ends.withColumn("cuts", -F.col("chunk")))
            .groupBy("row").agg(F.when(F.sum("cuts") == 0, F.sum("tokens")).alias("n_tokens")))


def _huge_counts(texts: DataFrame, definition: Broadcast, chunk: int, overlap: int) -> DataFrame:
    """Tokens of each text of a stored table (row, text), however long; overlaps widen until all cuts are proven."""
    done = []
    while True:
        counted = stored(_chunk_counts(texts, definition, chunk, overlap), "document-tokens")
        done.append(counted.where("n_tokens IS NOT NULL"))
        open_ = counted.where("n_tokens IS NULL")
        if open_.isEmpty():
            return reduce(DataFrame.union, done)
        texts = texts.join(open_.select("row"), "row", "left_semi")
        chunk, overlap = chunk * WIDEN, overlap * WIDEN


def count_tokens(docs: DataFrame, tokenizer_file: str, chunk: int = CHUNK, overlap: int = OVERLAP, text: str = "text") -> DataFrame:
    """Every document as ``doc``, its other columns, with ``n_bytes`` and ``n_tokens`` of its whole text.

    The tokenizer must drop white space and case, as word_bpe_49k.json does. A
    null text counts as empty and has no tokens; repeated rows count each.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    body = F.coalesce(text, F.lit(""))
    source = docs.select(F.struct(*(c for c in docs.columns if c != text)).alias("doc"), F.octet_length(body).cast("long").alias("n_bytes"), body.alias("text"))
    schema = T.StructType([*source.schema.fields[:2], T.StructField("n_tokens", T.LongType())])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in batches:
            for rows in row_slices(batch, "text"):
                _, sizes = encoder.encode(rows.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([*rows.columns[:2], pa.array(sizes, pa.int64())], names=schema.names)

    huge = F.length("text") > chunk + overlap
    giants = numbered(source.where(huge), "huge-texts")
    tokens = _huge_counts(giants.select("row", "doc.text"), definition, chunk, overlap)
    return source.where(~huge).mapInArrow(counted, schema).union(giants.join(tokens, "row").select("doc.doc", "doc.n_bytes", "n_tokens"))


def document_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every row of ``documents``, and whether it exceeds LIMIT tokens.

    ``tokenizer_dir`` holds the tokenizer's file and defaults to the environment variable TOKENIZER_DIR.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read_table(spark, base_dir, "documents").select("doc_id", "text"), tokenizer).select(
        "doc.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"))
