"""A Kneser-Ney language model of hashed word pairs, counted over the whole corpus.

Words are hashed into 2**20 classes. Every word of the corpus, with the two
before it, goes to the task of its pair's hash range, so the pairs spread over
as many tasks as the corpus needs; only totals per word class are broadcast.

A pair counts once for each different word seen before it, as Kneser-Ney does
for its lower orders: a text that the corpus holds a thousand times counts
once. The probability of a word leaves out its own occurrence, or every text
would look familiar to a model that was counted on it.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from deployscope.llm.shared import row_slices

WORD_BITS = 20
CLASSES = 1 << WORD_BITS
#: Bytes of text whose pairs one task counts.
RANGE_BYTES = 32_000_000
#: Documents that show which words are frequent; these get the lowest numbers, which take the least room.
FREQUENCY_DOCS = 2_000
FREQUENCY_CHARS = 4_000
_BLOCK = 1 << 15
#: Packed numbers from the first of these on take a second byte, from the second on a third.
_TWO_BYTES, _THREE_BYTES = 128, 128 + (112 << 8)
_PACKED = "part int, parts int, slice long, docs binary, body binary"


def word_classes(words: list[bytes]) -> np.ndarray:
    """Hashed class of each word."""
    return np.fromiter(map(zlib.crc32, words), np.uint64, len(words)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - WORD_BITS)


def ngrams(texts: list[str], numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An n-gram for each word of all texts, and how many each text has.

    It holds the numbers of the word before (highest bits), of the word, and of the word before both.
    """
    split = [t.encode().split() for t in texts]
    sizes = np.array([len(words) for words in split], np.int64)
    word = numbers[word_classes([w for words in split for w in words])].astype(np.uint64)
    firsts = (np.cumsum(sizes) - sizes)[sizes > 0]
    before = np.insert(word, 0, 0)[:-1]
    before[firsts] = numbers[0]  # class 0 also stands for the start of a text
    left = np.insert(before, 0, 0)[:-1]
    left[firsts] = numbers[0]
    return (before << np.uint64(WORD_BITS) | word) << np.uint64(WORD_BITS) | left, sizes


def _numbers(docs: DataFrame, text: str, rows: int) -> np.ndarray:
    """A number for each word class, low ones for words that are frequent in some of the documents."""
    some = docs.sample(min(1.0, FREQUENCY_DOCS / max(rows, 1)), seed=1).select(F.substring(text, 1, FREQUENCY_CHARS)).toArrow()
    words = [w for t in some.column(0).to_pylist() if t for w in t.encode().split()]
    numbers = np.empty(CLASSES, np.uint32)
    numbers[np.argsort(-np.bincount(word_classes(words).astype(np.int64), minlength=CLASSES), kind="stable")] = np.arange(CLASSES)
    return numbers


def _squeeze(values: np.ndarray) -> bytes:
    """Compressed bytes of some numbers, the lowest byte of each first, after their number and type."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return len(values).to_bytes(8, "little") + values.dtype.char.encode() + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _restore(body: bytes) -> np.ndarray:
    n, kind = int.from_bytes(body[:8], "little"), np.dtype(chr(body[8]))
    planes = np.frombuffer(pa.decompress(bytes(body[9:]), n * kind.itemsize, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(kind.itemsize, n).T).view(kind).reshape(n)


def squeeze_sparse(values: np.ndarray) -> bytes:
    """Compressed whole numbers below 2**32, of which many are zero: a bit for each, then the others less the smallest of them."""
    held = values > 0
    found = values[held]
    least = found.min() if len(found) else 0
    found -= least
    found = found.astype(np.min_scalar_type(found.max(initial=0)))
    return np.array([len(values), least], np.uint32).tobytes() + np.packbits(held).tobytes() + _squeeze(found)


def restore_sparse(body: bytes) -> np.ndarray:
    n, least = np.frombuffer(body[:8], np.uint32)
    end = 8 + -(-int(n) // 8)
    values = np.zeros(n, np.uint32)
    values[np.unpackbits(np.frombuffer(body[8:end], np.uint8), count=int(n)).astype(bool)] = _restore(body[end:]) + least
    return values


def _fields(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of the word before, of the word, and of the word before both."""
    before, word, left = (ngrams >> np.uint64(shift) & np.uint64(CLASSES - 1) for shift in (2 * WORD_BITS, WORD_BITS, 0))
    return before, word, left


def _shift(before: np.ndarray) -> np.ndarray:
    return before * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)


def hash_ranges(ngrams: np.ndarray, parts: int) -> np.ndarray:
    """The partition of each n-gram's pair. It also tells the remainder of the word's number, which need not be sent."""
    before, word, _ = _fields(ngrams)
    return ((word + _shift(before)) % np.uint64(parts)).astype(np.min_scalar_type(parts))


def pack(ngrams: np.ndarray, parts: int) -> bytes:
    """Compressed n-grams of one partition: one to three bytes for each number, fewer for frequent words.

    First bytes are far from evenly spread and the others nearly even, so each kind is compressed by itself.
    """
    before, word, left = _fields(ngrams)
    numbers = np.concatenate([before, word // np.uint64(parts), left]).astype(np.int32)
    two, three = numbers >= _TWO_BYTES, numbers >= _THREE_BYTES
    first, rest, most = numbers.astype(np.uint8), numbers[two] - _TWO_BYTES, numbers[three] - _THREE_BYTES
    first[two] = 128 + (rest >> 8)
    first[three] = 240 + (most >> 16)
    planes = [pa.compress(p.astype(np.uint8).tobytes(), "zstd", asbytes=True) for p in (first, rest & 255, most >> 8 & 255)]
    return b"".join([len(ngrams).to_bytes(8, "little"), *(len(p).to_bytes(8, "little") for p in planes[:2]), *planes])


def unpack(body: bytes, part: int, parts: int) -> np.ndarray:
    """The n-grams that ``pack`` got in partition ``part``."""
    n, second, third = (int.from_bytes(body[at:at + 8], "little") for at in (0, 8, 16))
    second += 24
    third += second

    def plane(packed: bytes, size: int) -> np.ndarray:
        return np.frombuffer(pa.decompress(bytes(packed), size, "zstd", asbytes=True), np.uint8).astype(np.uint64)

    numbers = plane(body[24:second], 3 * n)
    two, three = numbers >= 128, numbers >= 240
    most = (numbers[three] - np.uint64(240) << np.uint64(16)) + np.uint64(_THREE_BYTES)
    rest = plane(body[second:third], np.count_nonzero(two))
    most += (plane(body[third:], len(most)) << np.uint64(8)) + rest[three[two]]
    numbers[two] = (numbers[two] - np.uint64(128) << np.uint64(8)) + rest + np.uint64(_TWO_BYTES)
    numbers[three] = most
    before, word, left = numbers.reshape(3, n)
    of = np.uint64(parts)
    word = word * of + (np.uint64(part) + of - _shift(before) % of) % of
    return (before << np.uint64(WORD_BITS) | word) << np.uint64(WORD_BITS) | left


def count_ngrams(docs: DataFrame, describe: Callable[[pa.RecordBatch, list[str]], bytes], text: str = "text") -> DataFrame:
    """The n-grams of all texts, those of one pair in one partition. Null texts add nothing.

    A row holds the n-grams that a slice of documents has in one hash range,
    and how many of them each document has; ``parts`` is the number of ranges. One more row for each slice,
    without ``body``, holds what ``describe`` returns for its documents.
    """
    context = docs.sparkSession.sparkContext
    rows, size = docs.agg(F.count("*"), F.sum(F.octet_length(text))).first()
    parts = max(context.defaultParallelism, -(-(size or 0) // RANGE_BYTES))
    numbers = context.broadcast(_numbers(docs, text, rows))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows in row_slices(batch, text):
                texts = [t or "" for t in rows.column(text).to_pylist()]
                found, sizes = ngrams(texts, numbers.value)
                part = hash_ranges(found, parts)
                order = np.argsort(part, kind="stable")
                found, owners = found[order], np.repeat(np.arange(len(texts)), sizes)[order]
                ends = np.cumsum(np.bincount(part, minlength=parts))
                out = [(number % parts, parts, number, describe(rows, texts), None)]
                for k in np.flatnonzero(np.diff(ends, prepend=0)):
                    inside = slice(ends[k - 1] if k else 0, ends[k])
                    counts = np.bincount(owners[inside], minlength=len(texts))
                    out.append((k, parts, number, squeeze_sparse(counts), pack(found[inside], parts)))
                number += 1
                columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()))]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "parts", "slice", "docs", "body"])

    return docs.mapInArrow(spread, _PACKED).repartitionById(parts, F.col("part"))


def _pairs(rows: list[Row]) -> tuple[np.ndarray, np.ndarray]:
    """The different pairs in order, and how many different words stand before each."""
    found = np.empty(sum(int.from_bytes(row.body[:8], "little") for row in rows), np.uint64)
    at = 0
    for row in rows:
        ngrams = unpack(row.body, row.part, row.parts)
        found[at:at + len(ngrams)] = ngrams
        at += len(ngrams)
    found.sort()
    found = found[np.diff(found, prepend=~found[:1]) != 0]
    found >>= np.uint64(WORD_BITS)
    starts = np.flatnonzero(np.diff(found, prepend=~found[:1]))
    return found[starts], np.diff(starts, append=len(found))


def _classes(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (pairs >> np.uint64(WORD_BITS)).astype(np.int64), (pairs & np.uint64(CLASSES - 1)).astype(np.int64)


def _totals(pairs: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Per word class: counts of the pairs it begins, how many of them have count 1, 2, 3, 4 and more, and the pairs it ends."""
    first, second = _classes(pairs)
    begun = [np.bincount(first[np.minimum(n, 5) == k], minlength=CLASSES) for k in range(1, 6)]
    return np.stack([np.bincount(first, n, CLASSES).astype(np.int64), *begun, np.bincount(second, minlength=CLASSES)])


def _discounts(n1: float, n2: float, n3: float, n4: float) -> np.ndarray:
    """Discounts by count 0, 1, 2, 3 or more; half a count where the corpus is too small to tell."""
    if not (n1 and n2 and n3 and n4):
        return np.array([0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    found = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(found, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.95, 2.95])


@dataclass
class KneserNey:
    """What the probabilities need besides the counts of the pairs themselves."""

    begun: np.ndarray  # per word class, the counts of the pairs it begins
    free: np.ndarray  # what discounts take from those
    ended: np.ndarray  # per word class, the pairs it ends
    discounts: np.ndarray
    word_discounts: np.ndarray

    @classmethod
    def of(cls, totals: np.ndarray) -> KneserNey:
        by_count, ended = totals[1:6], totals[6]
        discounts = _discounts(*map(float, by_count[:4].sum(axis=1)))
        word_discounts = _discounts(*(float((ended == k).sum()) for k in (1, 2, 3, 4)))
        return cls(totals[0], discounts[[1, 2, 3, 3, 3]] @ by_count, ended, discounts, word_discounts)

    def __post_init__(self) -> None:
        self.n_pairs = int(self.ended.sum())
        self.free_words = float(self.word_discounts[np.minimum(self.ended, 3)].sum())

    def log_probability(self, pairs: np.ndarray, n: np.ndarray, left_out: int = 1) -> np.ndarray:
        """Natural log probability of the second word of each pair after the first.

        ``n`` is the count of each pair. By default one of it is left out, from
        all totals too, as if the corpus did not have the place that is scored.
        """
        first, second = _classes(pairs)
        rest = n - left_out
        gone = (n > 0) & (rest == 0)  # the whole pair is left out
        words, before = self.ended[second] - gone, self.ended[second]
        cut, cut_words = self.discounts[np.minimum(rest, 3)], self.word_discounts[np.minimum(words, 3)]
        free_words = self.free_words - self.word_discounts[np.minimum(before, 3)] + cut_words
        n_pairs = self.n_pairs - gone
        lower = np.where(n_pairs > 0, (words - cut_words + free_words / CLASSES) / np.maximum(n_pairs, 1), 1 / CLASSES)
        begun = self.begun[first] - left_out
        free = self.free[first] - self.discounts[np.minimum(n, 3)] + cut
        return np.log(np.where(begun > 0, (rest - cut + free * lower) / np.maximum(begun, 1), lower))


def fit(counted: RDD) -> np.ndarray:
    """Totals of the rows of ``count_ngrams``, from which ``KneserNey.of`` makes the model."""

    def totals(rows: Iterator) -> Iterator[tuple[int, bytes]]:
        found = _totals(*_pairs([r for r in rows if r.body is not None]))
        for at in range(0, CLASSES, _BLOCK):
            yield at, _squeeze(found[:, at:at + _BLOCK].ravel())

    def add(a: bytes, b: bytes) -> bytes:
        return _squeeze(_restore(a) + _restore(b))

    sums = np.zeros((7, CLASSES), np.int64)
    for at, body in counted.mapPartitions(totals).reduceByKey(add).collect():
        sums[:, at:at + _BLOCK] = _restore(body).reshape(7, -1)
    return sums


def log_perplexity(docs: DataFrame, describe: Callable[[pa.RecordBatch, list[str]], bytes]) -> DataFrame:
    """Sums of negative log probabilities: a row for each slice of documents, with what ``describe`` returned for them.

    ``sums`` lists arrays with a number for each document of the slice, to be added up by ``added``.
    """
    counted = count_ngrams(docs, describe).rdd  # one shuffle serves both the model and the scores
    totals = docs.sparkSession.sparkContext.broadcast(_squeeze(fit(counted).ravel()))

    def scored(rows: Iterator) -> Iterator[tuple[int, bytearray | None, bytes | None]]:
        model, bodies = KneserNey.of(_restore(totals.value).reshape(7, -1)), []
        for row in rows:
            if row.body is None:
                yield row.slice, row.docs, None
            else:
                bodies.append(row)
        pairs, n = _pairs(bodies)
        log_p = np.empty(len(pairs), np.float32)
        for at in range(0, len(pairs), _BLOCK):
            log_p[at:at + _BLOCK] = model.log_probability(pairs[at:at + _BLOCK], n[at:at + _BLOCK])
        for row in bodies:
            sizes = restore_sparse(row.docs)
            found = log_p[np.searchsorted(pairs, unpack(row.body, row.part, row.parts) >> np.uint64(WORD_BITS))]
            sums = np.bincount(np.repeat(np.arange(len(sizes)), sizes), -found, len(sizes)).astype(np.float32)
            # 12 bits of precision are plenty for a mean, and halve what goes back
            yield row.slice, None, squeeze_sparse(sums.view(np.uint32) + np.uint32(0x800) >> np.uint32(12))

    rows = docs.sparkSession.createDataFrame(counted.mapPartitions(scored), "slice long, docs binary, sums binary", verifySchema=False)
    return rows.groupBy("slice").agg(F.first("docs", ignorenulls=True).alias("docs"), F.collect_list("sums").alias("sums"))


def added(sums: list[bytes], n: int) -> np.ndarray:
    """The sum of each of ``n`` documents over all hash ranges."""
    return sum(((restore_sparse(s) << np.uint32(12)).view(np.float32).astype(np.float64) for s in sums), np.zeros(n))
