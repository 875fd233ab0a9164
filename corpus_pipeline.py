"""From raw documents to token ids: filter, deduplicate, mix and tokenize a corpus.

Each stage gets the documents that the one before kept, stored as Parquet, so a
lost executor never costs more than part of the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deployscope.llm import line_dedup, mixing, near_duplicates, pieces, quality
from deployscope.llm.shared import stored
from deployscope.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fail the word, repetition or perplexity rules."""
    return quality.keep_good(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove runs of three lines and more, or of parts of long lines, that an earlier document has."""
    return line_dedup.drop_repeated_lines(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return near_duplicates.keep_first(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source gives its target of words."""
    return mixing.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text, and whether they decode to it."""
    return pieces.tokenized(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_passages),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("source mixing", mix_sources),
    ("SentencePiece encoding and decoding", tokenize),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again before the next stage."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
