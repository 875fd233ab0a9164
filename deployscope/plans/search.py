"""Full-text search over pull-request titles with a stored word index.

The index holds one posting per word and title, sorted by word, so a search
reads only the blocks with its own words. Matches are ranked by BM25.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deployscope.operators.latest import latest_per_key, top_k_per_group
from deployscope.session import run_folder
from deployscope.sources.tables import read_table

PHRASES = ("checkout timeout", "refund webhook retry", "configuração")
PAGE = 20
#: How soon repeats of a word stop adding to a score, and how far long titles count less.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words(text: Column) -> Column:
    """Runs of Unicode letters, marks and digits, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0)), F.lower)


def write_index(pulls: DataFrame, folder: str) -> None:
    """Store the titles of the current pull requests, their postings (word, pr_id, times, length) and the totals."""
    spark = pulls.sparkSession
    now = latest_per_key(pulls.select("pr_id", "title", "merged_at", "_ingested_at"), ["pr_id"], [F.col("_ingested_at"), F.col("merged_at").isNotNull()])
    now.where("title IS NOT NULL").select("pr_id", "title").write.mode("errorifexists").parquet(f"{folder}/titles")
    titles = spark.read.parquet(f"{folder}/titles").withColumn("words", words(F.col("title"))).withColumn("length", F.size("words"))
    postings = titles.select("pr_id", "length", F.explode("words").alias("word")).groupBy("word", "pr_id", "length").agg(F.count("*").alias("times"))
    # The pull request is part of the order, so a word that most titles hold fills several files.
    postings.repartitionByRange("word", "pr_id").sortWithinPartitions("word", "pr_id").write.mode("errorifexists").parquet(f"{folder}/postings")
    titles.agg(F.count("*").alias("titles"), F.avg("length").alias("mean_length")).write.mode("errorifexists").parquet(f"{folder}/totals")


def search(spark: SparkSession, folder: str, phrases: Sequence[str], k: int = PAGE) -> DataFrame:
    """The ``k`` best titles for each phrase: phrase, position, pr_id, title, score.

    A title matches with any word of the phrase; equal scores go by the smaller pr_id.
    """
    totals = spark.read.parquet(f"{folder}/totals").first()
    asked = spark.createDataFrame([(p,) for p in phrases], "phrase string").select("phrase", F.explode(F.array_distinct(words(F.col("phrase")))).alias("word"))
    wanted = [r.word for r in asked.select("word").distinct().collect()]  # the words of the phrases
    hits = spark.read.parquet(f"{folder}/postings").where(F.col("word").isin(wanted))
    known = hits.groupBy("word").agg(F.count("*").alias("n"))
    rarity = F.log((totals.titles - F.col("n") + 0.5) / (F.col("n") + 0.5) + 1)
    size = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(totals.mean_length)
    weight = rarity * F.col("times") * (SATURATION + 1) / (F.col("times") + SATURATION * size)
    scored = hits.join(F.broadcast(asked.join(known, "word")), "word").groupBy("phrase", "pr_id").agg(F.sum(weight).alias("score"))
    best = top_k_per_group(scored, ["phrase"], [F.round("score", 6).desc(), F.col("pr_id")], k, F.xxhash64("pr_id"))
    found = spark.read.parquet(f"{folder}/titles").join(F.broadcast(best), "pr_id")  # k rows a phrase
    return found.select("phrase", F.col("rank").alias("position"), "pr_id", "title", "score")


def pull_text_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index all pull-request titles, then look up three phrases."""
    folder = run_folder(spark, "pull_text_search")
    write_index(read_table(spark, base_dir, "pulls"), folder)
    return search(spark, folder, PHRASES)
