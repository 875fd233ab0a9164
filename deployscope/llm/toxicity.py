"""Toxicity scores by weak supervision.

Voters are short lexicons of insults, writing patterns, and word beginnings that marked documents suggest.
A generative model takes their votes on a bounded sample, estimates how often
each fires on toxic and on other documents and how far voters repeat each other,
and so gives every sample document a probability. A linear classifier learns
these and scores the whole corpus from its texts alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deployscope.llm.shared import row_slices, stored
from deployscope.sources.tables import read_table

#: Most marked documents that voters and classifier learn from, and most voters.
SAMPLE_ROWS = 20_000
MOST_VOTERS = 600
#: Letters that a word beginning has; inflected forms share one. Shorter words count whole.
STARTS = (4, 5, 6, 8)
#: Correlation within a class from which two voters count as repeating each other.
CORRELATED = 0.3
FOLDS = 5
#: Share of its three-word runs that a text has in common with a near copy, and how many hashes estimate it.
COPIED = 0.5
SIGNATURE = 64
_MULTIPLIERS = np.random.default_rng(7).integers(0, 1 << 63, SIGNATURE, np.uint64) * np.uint64(2) + np.uint64(1)

#: Common insults by language, each list one voter. Endings may follow.
INSULTS = {
    "en": "clown creep dumb fool idiot imbecile jerk loser moron pathetic scum stupid trash worthless",
    "de": "abschaum blödmann depp dummkopf idiot trottel versager vollidiot",
    "es": "cretino estúpid idiota imbécil inútil payaso patétic tonto",
    "fr": "abruti crétin débile idiot imbécile minable ordure stupide",
}
PATTERNS = {
    **{f"<insult {lang}>": re.compile(rf"\b(?:{'|'.join(words.split())})", re.IGNORECASE) for lang, words in INSULTS.items()},
    "<shouting>": re.compile(r"(?:\b[A-Z]{3,}\b[^\w\n]+){4}"),
    "<exclaiming>": re.compile(r"[!?]{3}"),
    "<masked word>": re.compile(r"\b\w+[*#@]{2,}\w*"),
    "<addressing>": re.compile(r"\byou(?:'re| are| all)\b", re.IGNORECASE),
}
_EDGES = ".,;:!?…\"'()[]{}<>«»“”„‚‘’*#_-–—|&%$¡¿/\\"


def features(text: str, wanted: frozenset[str] | None = None) -> set[str]:
    """Word beginnings and patterns of a whole text, or those ``wanted``."""
    found = set()
    for word in {w.strip(_EDGES) for w in set(text.lower().split())}:
        for n in STARTS:
            if wanted is None or word[:n] in wanted:
                found.add(word[:n])
    found |= {name for name, pattern in PATTERNS.items() if (wanted is None or name in wanted) and pattern.search(text)}
    found.discard("")
    return found


def signature(text: str) -> tuple[int, bytes]:
    """The smallest hash of three words in a row, which near copies mostly share, and the smallest by SIGNATURE other orders.

    Two texts agree in about as many of these as they share of their three-word runs.
    """
    words = text.encode().lower().split()
    hashes = np.array([xxhash.xxh3_64_intdigest(b" ".join(words[i:i + 3])) for i in range(max(1, len(words) - 2))], np.uint64)
    return int(hashes.min()) >> 1, np.array([(hashes * m).min() >> np.uint64(32) for m in _MULTIPLIERS], np.uint32).tobytes()


def near_copies(signatures: list[tuple[int, bytes]]) -> list[int]:
    """Positions of the texts that are near copies of an earlier one that stays."""
    groups: dict[int, list[int]] = {}
    for i, (key, _) in enumerate(signatures):
        groups.setdefault(key, []).append(i)
    copies = []
    for group in groups.values():
        kept, n = np.empty((len(group), SIGNATURE), np.uint32), 0
        for i in group:
            own = np.frombuffer(signatures[i][1], np.uint32)
            if n and (kept[:n] == own).mean(axis=1).max() >= COPIED:
                copies.append(i)
            else:
                kept[n] = own
                n += 1
    return copies


def fold(doc_id: str = "doc_id") -> Column:
    """The part of the corpus that a document belongs to; part 0 is held out of learning."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS


def marked_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Features of up to SAMPLE_ROWS marked documents outside the held-out part, one of each set of near copies.

    Of near copies the one with the smallest doc_id stays.
    """
    marks = (labels.where(F.col("toxic").isin(0, 1) & (fold() != 0)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "text"):
                texts = [t or "" for t in rows.column("text").to_pylist()]
                keys, hashes = zip(*map(signature, texts))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("toxic"), pa.array(keys, pa.int64()), pa.array(hashes, pa.binary()),
                     pa.array([sorted(features(t)) for t in texts], pa.list_(pa.string()))], names=schema.names)

    rows = docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id").select("doc_id", "text", "toxic")
    schema = T.StructType([rows.schema["doc_id"], *T._parse_datatype_string("toxic int, copy long, signature binary, features array<string>")])
    sample = stored(rows.mapInArrow(described, schema).withColumn("row", F.monotonically_increasing_id()), "toxicity-sample")
    known = sample.select("row", "copy", "signature").orderBy("doc_id", "signature", "toxic").collect()  # a few hundred bytes for each mark
    copies = {known[i].row for i in near_copies([(r.copy, r.signature) for r in known])}
    dropped = docs.sparkSession.createDataFrame([(row,) for row in copies], "row long")
    return stored(sample.join(F.broadcast(dropped), "row", "left_anti").drop("row", "signature"), "toxicity-sample")


def choose_voters(sample: DataFrame) -> list[str]:
    """Features that occur in toxic documents more often than chance would have it, strongest first.

    The evidence is a log-likelihood ratio. The more features there are, the
    more of it is asked for, so that chance alone makes less than one voter.
    """
    toxic, clean = (c or 0 for c in sample.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first())
    if not toxic or not clean:
        return []
    n = F.col("t") + F.col("c")
    rate = toxic / (toxic + clean)

    def part(count: Column, expected: Column) -> Column:
        return F.when(count > 0, count * F.log(count / expected)).otherwise(0.0)

    evidence = 2 * (part(F.col("t"), n * rate) + part(F.col("c"), n * (1 - rate)))
    counts = stored(sample.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")), "toxicity-features")
    least = 2 * np.log(counts.count() + 1)
    best = counts.where((F.col("t") > 2 * n * rate) & (evidence > float(least))).orderBy(evidence.desc(), "feature").limit(MOST_VOTERS)
    return [r.feature for r in best.collect()]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def label_model(votes: np.ndarray, marks: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Probability that each document is toxic, from all voters together.

    Starts from the marks, then alternates between the voters' firing rates in
    either class and the documents' probabilities. The marks are one more vote,
    right as often as the others bear out; a voter that doesn't fire abstains. Voters that fire together within a class repeat each other: each
    counts for one over their number.
    """
    p = 0.05 + 0.9 * marks
    prior = np.log((marks.mean() + 1e-3) / (1 - marks.mean() + 1e-3))
    weight = None
    for _ in range(rounds):
        on, off = ((votes.T @ q + 0.5) / (q.sum() + 1) for q in (p, 1 - p))
        if weight is None:
            rest = votes - np.outer(p, on) - np.outer(1 - p, off)
            spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
            together = (rest.T @ rest) / np.outer(spread, spread)
            weight = 1 / np.where(together > CORRELATED, together, 0).sum(axis=1)
        mark_on, mark_off = ((marks @ q + 0.5) / (q.sum() + 1) for q in (p, 1 - p))
        reader = np.where(marks > 0, np.log(mark_on / mark_off), np.log((1 - mark_on) / (1 - mark_off)))
        p = _sigmoid(prior + reader + votes @ (weight * np.log(on / off)))
    return p


def linear_classifier(votes: np.ndarray, targets: np.ndarray, ridge: float = 0.1, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic regression on probabilities, the intercept last (Newton's method)."""
    x = np.column_stack([votes, np.ones(len(votes))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = _sigmoid(x @ weights)
        slope = x.T @ (p - targets) + penalty * weights
        weights -= np.linalg.solve(x.T @ (x * (p * (1 - p) + 1e-6)[:, None]) + np.diag(penalty), slope)
    return weights


def learn(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, float], float]:
    """Weight of each feature, and the intercept. Without marks of both kinds no text is toxic."""
    sample = marked_sample(docs, labels)
    voters = choose_voters(sample)
    if not voters:
        return {}, -5.0
    places = {v: i for i, v in enumerate(voters)}
    known = F.array(*map(F.lit, voters))
    rows = sample.select("copy", "doc_id", "toxic", F.array_intersect("features", known).alias("fired")).orderBy("copy", "doc_id", "toxic", "fired").collect()  # SAMPLE_ROWS at most
    votes = np.zeros((len(rows), len(voters)))
    for i, row in enumerate(rows):
        votes[i, [places[f] for f in row.fired]] = 1
    weights = linear_classifier(votes, label_model(votes, np.array([r.toxic for r in rows], float)))
    return dict(zip(voters, weights[:-1].tolist())), float(weights[-1])


def score(docs: DataFrame, weights: dict[str, float], intercept: float) -> DataFrame:
    """``docs`` with ``score`` from 0 to 1 in place of ``text``; a null text scores as an empty one."""
    rest = [f for f in docs.schema if f.name not in ("text", "score")]
    schema = T.StructType([*rest, T.StructField("score", T.DoubleType())])
    wanted = frozenset(weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "text"):
                odds = [intercept + sum(weights[f] for f in sorted(features(t or "", wanted))) for t in rows.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([*(rows.column(f.name) for f in rest), pa.array(_sigmoid(np.array(odds)))], names=schema.names)

    return docs.select(*(f.name for f in rest), "text").mapInArrow(scored, schema)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from ``labels`` outside the held-out part."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    scores = score(docs, *learn(docs, read_table(spark, base_dir, "labels")))
    return scores.select("doc_id", F.coalesce(fold() == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
