"""How document filters overlap: what each removes at every place of every order.

Filters are players of a removal game: a coalition is worth the documents that
fail at least one of its filters. One row of 32 such worths per source answers
everything. Differences of coalitions give the steps of an order, and the
game's potential, built up from smaller coalitions to larger ones, gives each
filter's Shapley value as the whole potential less the one without that filter.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deployscope.llm.shared import WORD, n_words
from deployscope.operators.joins import left_join_skip_nulls
from deployscope.sources.tables import read_table

FILTERS = "ABCDE"
ORDERS = ["".join(p) for p in permutations(FILTERS)]
ALL = (1 << len(FILTERS)) - 1
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5


def _text_failures(text: Column) -> Column:
    """Bits of the filters A to D that a text fails: too short, too repetitive, too many capitals, symbols."""
    words = n_words(text)
    distinct = F.size(F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))))
    failed = [words < MIN_WORDS, 100 * distinct < MIN_DISTINCT_PERCENT * words,
              100 * F.regexp_count(text, F.lit("[A-Z]")) > MAX_CAPITAL_PERCENT * F.length(text), text.rlike("[#$%&*|]")]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failed)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part, failed filters (``mask``) and labels: part, mask, good, toxic, n.

    Equal texts fail the same filters but for E, which spares the smallest
    doc_id. So copies are counted before they meet, and a text that fills a
    third of the table is a few rows. A null doc_id comes after all others;
    rows that share the smallest doc_id are all spared.
    """
    body = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), _text_failures(body).alias("mask"),
                        F.unhex(F.sha2(body, 256)).alias("digest"))
    marks = labels.groupBy("doc_id").agg(F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
                                         F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    marked = left_join_skip_nulls(texts, marks, "doc_id").fillna(False, ["good", "toxic"])
    same = ["digest", "part", "mask", "good", "toxic"]
    rows = marked.groupBy("doc_id", *same).agg(F.count("*").alias("n"))
    copies = rows.groupBy(*same).agg(
        F.sum("n").alias("n"), F.min(F.struct(F.isnull("doc_id").alias("last"), "doc_id", "n")).alias("first"))
    place = F.struct("first.last", "first.doc_id")
    spared = F.when(place == F.min(place).over(Window.partitionBy("digest")), F.col("first.n")).otherwise(0)
    copy_bit = 1 << FILTERS.index("E")
    split = F.array(F.struct("mask", F.col("spared").alias("n")),
                    F.struct((F.col("mask") + copy_bit).alias("mask"), (F.col("n") - F.col("spared")).alias("n")))
    return (copies.withColumn("spared", spared).select("part", "good", "toxic", F.inline(split))
            .groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n")))


def coalitions(counts: DataFrame) -> DataFrame:
    """Per part: ``total`` documents and, for each set of filters, how many it removes, good and toxic ones too."""

    def removed(which: Column) -> Column:
        return F.array(*(F.sum(F.when(which & (F.col("mask").bitwiseAND(c) != 0), F.col("n")).otherwise(0)) for c in range(ALL + 1)))

    return counts.groupBy("part").agg(
        F.sum("n").alias("total"), removed(F.lit(True)).alias("removed"),
        removed(F.col("good")).alias("good_removed"), removed(F.col("toxic")).alias("toxic_removed"))


def potentials(removed: Column) -> Column:
    """Potential of every coalition, times the number of orders, which makes it whole.

    A coalition's potential is its worth plus the potentials of the coalitions
    with one filter less, over its size.
    """
    bits = [1 << i for i in range(len(FILTERS))]

    def add(known: Column, coalition: Column) -> Column:
        smaller = sum((F.when(coalition.bitwiseAND(b) != 0, F.get(known, coalition - b)).otherwise(0) for b in bits), F.lit(0))
        total = F.get(removed, coalition) * factorial(len(FILTERS)) + smaller
        return F.concat(known, F.array((total / F.bit_count(coalition)).cast("long")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ALL)), F.array(F.lit(0).cast("long")), add)


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A row per part, order of the filters and step, with what that step's filter removes there.

    An empty table gives an empty result.
    """
    games = coalitions(failure_counts(docs, labels)).withColumn("potential", potentials(F.col("removed")))
    steps = (games.withColumn("filter_order", F.explode(F.array(*map(F.lit, ORDERS))))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS))))))
    prefix, letter = F.expr("left(filter_order, step - 1)"), F.expr("substring(filter_order, step, 1)")
    before = sum((F.when(F.contains(prefix, F.lit(f)), 1 << i).otherwise(0) for i, f in enumerate(FILTERS)), F.lit(0))
    own = sum((F.when(letter == f, 1 << i).otherwise(0) for i, f in enumerate(FILTERS)), F.lit(0))
    steps = steps.withColumns({"before": before, "own": own})

    def lost(worth: str) -> Column:
        return F.get(worth, F.col("before") + F.col("own")) - F.get(worth, F.col("before"))

    return steps.select(
        "part", "filter_order", "step",
        (F.col("total") - F.get("removed", F.col("before") + F.col("own"))).alias("kept"),
        lost("removed").alias("removed"),
        (F.get("removed", F.col("own")) - lost("removed")).alias("redundant"),
        (F.get("removed", F.lit(ALL)) - F.get("removed", ALL - F.col("own"))).alias("unique_fails"),
        lost("good_removed").alias("good_lost"), lost("toxic_removed").alias("toxic_lost"),
        (F.get("potential", F.lit(ALL)) - F.get("potential", ALL - F.col("own"))).alias("shapley"))


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit of all ``documents`` by source, with the marks in ``labels``."""
    return audit(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
