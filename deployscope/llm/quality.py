"""Quality rules for documents: word and repetition limits, then perplexity bands per language.

A language model of word pairs, counted over the whole corpus, scores each document.
Documents of a language whose perplexity lies far above (noise, symbol soup,
shouting) or far below (loops, boilerplate) that language's usual range go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deployscope.llm import perplexity
from deployscope.llm.shared import broadcast_if_small, stored
from deployscope.sources.tables import read_table

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
#: Half the width of a band, in robust standard deviations of the language.
BAND_WIDTH = 5.0
#: Least spreads of documents and of single words: a language with a few documents shows too little of its own.
MIN_SPREAD = 0.02
MIN_WORD_SPREAD = 1.0

_SYMBOLS = b"#*$%&|<>"
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words inside windows of ``window`` words that the list holds twice or more, the first ones included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    rolled = np.zeros(n, np.uint64)
    for k in range(window):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + (hashes[k:k + n] ^ hashes[k:k + n] >> np.uint64(29))
    order = np.argsort(rolled)
    same = np.diff(rolled[order]) == 0
    if not same.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    again = order[np.append(same, False) | np.insert(same, 0, False)]
    np.add.at(edges, again, 1)
    np.add.at(edges, again + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def measures(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words of a text."""
    raw = text.encode()
    words = raw.split()  # bytes split at ASCII white space only
    lines = [line for line in raw.split(b"\n") if line.strip()]
    blanks = len(raw) - sum(map(len, words))
    symbols = len(raw) - len(raw.translate(None, _SYMBOLS))
    return len(words), len(text) - blanks, symbols, len(lines) - len(set(lines)), repeated_words(words)


def score(docs: DataFrame, carry: list[str]) -> DataFrame:
    """Measures and log perplexity of every document, beside ``doc``, a struct of the columns in ``carry``.

    A null text counts as empty; an empty text has no perplexity.
    """
    source = docs.select(F.struct(*carry).alias("doc"), F.col("lang").cast("string").alias("lang"), "text")
    schema = T.StructType([source.schema["doc"], source.schema["lang"], *(T.StructField(m, T.LongType()) for m in _MEASURES),
                           T.StructField("log_ppl", T.DoubleType())])

    def describe(rows: pa.RecordBatch, texts: list[str]) -> bytes:
        found = np.array([measures(t) for t in texts], np.int64).reshape(-1, len(_MEASURES))
        held = pa.RecordBatch.from_arrays([*rows.columns[:2], *map(pa.array, found.T)], names=schema.names[:-1])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, held.schema) as writer:
            writer.write_batch(held)
        return sink.getvalue().to_pybytes()

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for held, sums in zip(batch.column("docs"), batch.column("sums")):
                rows = pa.ipc.open_stream(held.as_py()).read_next_batch()
                n = rows.column(2).to_numpy()
                total = perplexity.added(sums.as_py(), len(n))
                log_ppl = np.where(n > 0, total / np.maximum(n, 1), np.nan)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(log_ppl, from_pandas=True)], names=schema.names)

    return perplexity.log_perplexity(source, describe).mapInArrow(unpacked, schema)


def bands(scored: DataFrame) -> DataFrame:
    """Per language: median log perplexity, its spread, and the spread of a single word.

    Means over short texts vary more, by one over the square root of their
    length; the second spread widens the band for them. Medians of rounded
    values keep the state of a language small however many documents it has.
    """
    known = scored.where("log_ppl IS NOT NULL").select(F.coalesce("lang", F.lit("")).alias("band_lang"), "log_ppl", "n_words")
    middle = known.groupBy("band_lang").agg(F.percentile(F.round("log_ppl", 3), 0.5).alias("middle"))
    off = F.abs(F.col("log_ppl") - F.col("middle"))
    spread = known.join(broadcast_if_small(stored(middle, "perplexity-middle")), "band_lang").groupBy("band_lang", "middle").agg(
        F.greatest(F.lit(MIN_SPREAD), 1.4826 * F.percentile(F.round(off, 3), 0.5)).alias("spread"),
        F.greatest(F.lit(MIN_WORD_SPREAD), 1.4826 * F.percentile(F.round(off * F.sqrt("n_words"), 2), 0.5)).alias("word_spread"))
    return broadcast_if_small(stored(spread, "perplexity-bands"))


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def judge(scored: DataFrame, limits: DataFrame, width: float = BAND_WIDTH) -> DataFrame:
    """``scored`` with ``base_failed`` and ``kept``.

    Rows without a language form a band of their own, repeated rows are judged
    alike, and an empty table gives an empty one.
    """
    reach = width * F.greatest("spread", F.col("word_spread") / F.sqrt(F.greatest("n_words", F.lit(1))))
    inside = F.abs(F.col("log_ppl") - F.col("middle")) <= reach
    return (scored.withColumn("band_lang", F.coalesce("lang", F.lit("")))
            .join(limits, "band_lang", "left")
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False))))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules, with all their columns.

    Equal texts of a language get the same verdict, so digests of the failed
    texts find their rows, and texts need not travel beside their scores.
    """
    lang, digest = F.coalesce(F.col("lang").cast("string"), F.lit("")), F.unhex(F.md5(F.coalesce("text", F.lit(""))))
    scored = stored(score(docs.select("lang", "text", digest.alias("digest")), ["digest"]), "quality-scores")
    failed = judge(scored, bands(scored)).where("NOT kept").select(F.col("band_lang").alias("failed_lang"), F.col("doc.digest").alias("failed_text"))
    failed = stored(failed.distinct(), "failed-texts")
    return docs.join(failed, (lang == F.col("failed_lang")) & (digest == F.col("failed_text")), "left_anti")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and verdict of every row of ``documents``."""
    docs = read_table(spark, base_dir, "documents")
    scored = stored(score(docs, ["doc_id"]), "quality-scores")
    return judge(scored, bands(scored)).select(
        "doc.doc_id", *_MEASURES, "base_failed", "kept", "log_ppl",
        (F.col("middle") - BAND_WIDTH * F.col("spread")).alias("band_low"),
        (F.col("middle") + BAND_WIDTH * F.col("spread")).alias("band_high"))
