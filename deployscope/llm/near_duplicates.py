"""Near-duplicate documents by SimHash fingerprints, found with a pigeonring filter.

A 64-bit fingerprint is a ring of four 16-bit segments. If two fingerprints
differ in at most three bits, then from some segment on the first one, two,
three and four segments differ in at most 0, 1, 2 and 3 bits: no chain exceeds
its share of the budget. So candidates must agree on a whole segment and on one
half of the next, which makes a 24-bit key to meet under, and must pass the
chain's budgets before the full distance counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deployscope.llm.components import components
from deployscope.llm.shared import numbered, row_slices, stored
from deployscope.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Fingerprints under one key are compared pair by pair up to this number, beyond it by looking up all their neighbours.
PAIRWISE = 16_384
_BLOCK = 50_000
_SEGMENT = np.uint64(0xFFFF)


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a text, A-Z lower-cased: a bit is set if over half the shingle hashes have it.

    A text with fewer words is one shingle; without words it is zero.
    """
    words = text.encode().lower().split()  # bytes: ASCII letters and white space only
    n = max(len(words) - shingle_words + 1, min(len(words), 1))
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), SEED)
                           for i in range(at, min(at + _BLOCK, n))], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` without its text column and with ``fingerprint`` as a signed long; a null text has no words."""
    schema = T.StructType([f for f in docs.schema if f.name != text] + [T.StructField("fingerprint", T.LongType())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t or "", shingle_words) for rows in row_slices(batch, text) for t in rows.column(text).to_pylist()]
            rest = batch.drop_columns([text])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(found, pa.int64())], names=schema.names)

    return docs.mapInArrow(hashed, schema)


def _chained(difference: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether the differing bits stay within the budgets of the chain that begins at segment ``first``."""
    turn = (first * 16).astype(np.uint64)
    ring = difference >> turn | difference << (np.uint64(64) - turn & np.uint64(63))
    within = (ring & _SEGMENT) == 0
    for length in (2, 3):
        chain = ring & np.uint64((1 << 16 * length) - 1)
        within &= np.bitwise_count(chain) <= MAX_BITS * length // 4
    return within & (np.bitwise_count(ring) <= MAX_BITS)


def _near(keys: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked fingerprints, given whole runs of equal keys."""
    starts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
    sizes = np.diff(starts, append=len(keys))
    left, right = [], []
    for start, size in zip(starts[sizes > PAIRWISE], sizes[sizes > PAIRWISE]):
        a, b = _neighbours(prints[start:start + size])
        left.append(a + start)
        right.append(b + start)
    ends = np.repeat(np.where(sizes > PAIRWISE, 0, starts + sizes), sizes)
    at = np.arange(len(keys))
    step = 1
    while len(at := at[at + step < ends[at]]):
        linked = at[_chained(prints[at] ^ prints[at + step], keys[at] >> 25)]
        left.append(linked)
        right.append(linked + step)
        step += 1
    return np.concatenate(left or [at]), np.concatenate(right or [at])


def _neighbours(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links among very many fingerprints of one key: each looks up every value up to three bits away.

    The bits they all share cannot differ, so at most 40 bits are tried: the
    work is in proportion to the fingerprints, not to their pairs.
    """
    order = np.argsort(prints)
    ranked = prints[order]
    varying = int(np.bitwise_or.reduce(prints ^ prints[0]))
    bits = [1 << b for b in range(64) if varying >> b & 1]
    left, right = [], []
    for n in range(1, MAX_BITS + 1):
        for flips in combinations(bits, n):
            sought = ranked ^ np.uint64(sum(flips))
            at = np.minimum(np.searchsorted(ranked, sought), len(ranked) - 1)
            hit = np.flatnonzero((ranked[at] == sought) & (ranked < sought))
            left.append(order[hit])
            right.append(order[at[hit]])
    return np.concatenate(left), np.concatenate(right)


def _spanning(prints: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Each linked fingerprint with the smallest one that these links lead to, in place of all pairs."""
    values, places = np.unique(prints.view(np.int64), return_inverse=True)
    a, b = places[a], places[b]
    low = np.arange(len(values))
    while (low[a] != low[b]).any():
        least = np.minimum(low[a], low[b])
        for ends in (a, b):
            np.minimum.at(low, low[ends], least)
            np.minimum.at(low, ends, least)
        low = low[low]
    moved = np.flatnonzero(low != np.arange(len(values)))
    return pa.record_batch({"a": values[low[moved]], "b": values[moved]})


def _link_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of a partition sorted by key; a run of equal keys may span batches."""
    keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
    for batch in batches:
        keys = np.concatenate([keys, batch.column(0).to_numpy()])
        prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
        whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if whole:
            yield _spanning(prints[:whole], *_near(keys[:whole], prints[:whole]))
            keys, prints = keys[whole:], prints[whole:]
    if len(keys):
        yield _spanning(prints, *_near(keys, prints))


def links(prints: DataFrame) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that connect all those within three bits of each other."""
    segment = [F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(0xFFFF) for i in range(4)]
    keys = [F.lit((2 * i + half) << 24) + F.shiftleft(segment[i], 8) + F.shiftright(segment[(i + 1) % 4], 8 * half).bitwiseAND(0xFF)
            for i in range(4) for half in (0, 1)]
    return (prints.select(F.explode(F.array(*keys)).alias("key"), "fingerprint")
            .repartition("key").sortWithinPartitions("key").mapInArrow(_link_runs, "a long, b long"))


def groups(prints: DataFrame) -> DataFrame:
    """Component of every distinct fingerprint in a stored table: fingerprint, component (a fingerprint)."""
    linked = stored(components(links(prints.select("fingerprint").distinct())), "near-duplicate-groups")
    return linked.withColumnRenamed("node", "fingerprint")


def first_documents(rows: DataFrame, order: str) -> DataFrame:
    """For every distinct fingerprint the smallest ``order`` value in its component, as ``first``."""
    lowest = rows.groupBy("fingerprint").agg(F.min(order).alias("low"))
    placed = stored(lowest.join(groups(rows), "fingerprint", "left")
                    .select("fingerprint", "low", F.coalesce("component", "fingerprint").alias("component")), "near-duplicate-lows")
    return placed.join(placed.groupBy("component").agg(F.min("low").alias("first")), "component").select("fingerprint", "first")


def keep_first(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, with all its columns: the one with the smallest doc_id.

    Documents without words form one group. A null doc_id comes before others;
    of rows with equal ids one stays.
    """
    rows = numbered(docs, "near-duplicate-rows")
    prints = stored(with_fingerprints(rows.select(F.struct("doc.doc_id", "row").alias("place"), F.col("doc.text").alias("text"))),
                    "fingerprints")
    first = first_documents(prints, "place").select("first.row").distinct()
    return rows.join(first.hint("shuffle_hash"), "row", "left_semi").select("doc.*")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and component of every row of ``documents``; a component is named by its smallest doc_id."""
    docs = read_table(spark, base_dir, "documents")
    prints = stored(with_fingerprints(docs.select("doc_id", "text")), "fingerprints")
    return prints.join(first_documents(prints, "doc_id"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("first").alias("component_id"))
