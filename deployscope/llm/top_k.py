"""Exact top-k search by inner product with a uniform threshold in three phases.

A vector's score is the sum of partial scores over LISTS runs of dimensions.
Queries and rows meet in cells of bounded size, and each cell

1. takes the best rows of each partial list and reports their full scores. The
   k-th best of these is a safe cutoff, as k rows reach it, whichever cells they
   come from. So one cell in FIRST_CELLS does this, and the others never do;
2. gets the cutoff and collects the rows with a partial score of at least one
   LISTS-th of it. A row that reaches the cutoff has such a list;
3. adds up the remaining lists of those rows and reports its k best.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deployscope.llm.shared import stored
from deployscope.sources.tables import read_table

K = 20
LISTS = 4
CELL_ROWS = 1024
CELL_QUERIES = 2048
FIRST_CELLS = 8
#: Queries scored at a time inside a cell.
STEP = 256
QUERY_STEP = 20
SCALE = 64


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones are filled up with zeros."""
    vectors = column.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    flat = vectors.flatten().to_numpy()
    if (sizes == width).all():
        return flat.reshape(len(vectors), width)
    out = np.zeros((len(vectors), width), flat.dtype)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def _partial_scores(queries: pa.Table, rows: pa.Table):
    """For some queries at a time: their positions, and their partial scores with all rows, list by list.

    Doubles are exact here unless components are huge; then integers are multiplied.
    """
    width = max(int(np.max(t["vector"].combine_chunks().value_lengths().to_numpy(), initial=1)) for t in (queries, rows))
    a, b = _matrix(queries["vector"], width), _matrix(rows["vector"], width)
    largest = [float(np.abs(x.astype(float)).max(initial=0)) for x in (a, b)]
    if largest[0] * largest[1] * width < 2**53:
        a, b = a.astype(float), b.astype(float)
    runs = np.array_split(np.arange(width), LISTS)
    own = queries["row"].to_numpy()[:, None] == rows["row"].to_numpy()
    for at in range(0, len(a), STEP):
        here = slice(at, at + STEP)
        yield here, own[here], [a[here][:, run] @ b[:, run].T for run in runs]


def _first_scores(k: int):
    """Phase 1 of a cell: full scores of rows that lead a partial list, the k best for each query."""

    def scores(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        for here, own, lists in _partial_scores(queries, rows):
            total = sum(lists)
            leads = np.zeros(total.shape, bool)
            for part in lists:
                best = np.argpartition(-part, min(k, part.shape[1] - 1), axis=1)[:, :k + 1]
                np.put_along_axis(leads, best, True, axis=1)
            at, column = np.nonzero(leads & ~own)
            found.append(_best(queries["row"].to_numpy()[here][at], total[at, column], column, k))
        ids, values, _ = (np.concatenate(x) for x in zip(*found))
        return pa.table({"row": ids.astype(np.int64), "score": values.astype(np.int64)})

    return scores


def _best(query: np.ndarray, score: np.ndarray, tie: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k highest scores of each query, smaller ``tie`` first; also their positions."""
    order = np.lexsort((tie, -score, query))
    ranked = query[order]
    place = np.arange(len(ranked)) - np.searchsorted(ranked, ranked)
    order = order[place < k]
    return query[order], score[order], order


def _final_scores(k: int):
    """Phases 2 and 3 of a cell: rows over the uniform threshold, then those over the cutoff, the k best for each query."""

    def scores(queries: pa.Table, rows: pa.Table) -> pa.Table:
        cutoffs = queries["cutoff"].to_numpy()
        ids = pc.fill_null(rows["vec_id"], np.iinfo(np.int64).min).to_numpy()
        found = []
        for here, own, lists in _partial_scores(queries, rows):
            cutoff = cutoffs[here][:, None]
            enough = np.zeros(own.shape, bool)
            for part in lists:
                enough |= part >= cutoff / LISTS
            at, column = np.nonzero(enough & ~own)
            total = sum(part[at, column] for part in lists)
            reach = total >= cutoff[at, 0]
            at, column, total = at[reach], column[reach], total[reach]
            query, score, order = _best(at, total, ids[column], k)
            found.append((queries["query_id"].to_numpy()[here][query], queries["row"].to_numpy()[here][query], column[order], score))
        query_id, query_row, column, score = (np.concatenate(x) for x in zip(*found))
        return pa.table({"query_id": query_id, "row": query_row, "vec_id": rows["vec_id"].take(pa.array(column)), "score": score.astype(np.int64)})

    return scores


def search(vectors: DataFrame, is_query, k: int = K) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query row: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and vector, an array of longs; ``is_query`` is a
    condition on it. A query's own row is no result; ties go to the smaller
    vec_id, a null one first. With fewer rows all are returned.
    """
    rows = stored(vectors.select("vec_id", "vector", F.coalesce(is_query, F.lit(False)).alias("asks"),
                                 F.monotonically_increasing_id().alias("row")), "search-vectors")
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    row_cells, query_cells = -(-n // CELL_ROWS) or 1, -(-asking // CELL_QUERIES) or 1

    def cell(own: int, others: int, first: bool) -> list:
        """A row's own cell number on one side and every number of the other side."""
        mine = F.pmod(F.xxhash64("row"), F.lit(own)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return [mine.alias("q"), every.alias("r")] if first else [every.alias("q"), mine.alias("r")]

    def met(queries: DataFrame, job, schema: str, cells: int) -> DataFrame:
        """What ``job`` finds where the queries meet the first ``cells`` cells of rows."""
        asked = queries.select("*", *cell(query_cells, cells, True)).groupBy("q", "r")
        against = rows.select("row", "vec_id", "vector", *cell(row_cells, query_cells, False)).where(F.col("r") < cells).groupBy("q", "r")
        return asked.cogroup(against).applyInArrow(lambda a, b: job(a, b) if len(a) and len(b) else _NOTHING[schema], schema)

    queries = rows.where("asks").select("row", F.col("vec_id").alias("query_id"), "vector")
    by_score = Window.partitionBy("row").orderBy(F.desc("score"))
    cutoffs = (met(queries, _first_scores(k), "row long, score long", -(-row_cells // FIRST_CELLS)).withColumn("place", F.row_number().over(by_score))
               .where(F.col("place") <= k).groupBy("row").agg(F.min(F.when(F.col("place") == k, F.col("score"))).alias("cutoff")))
    least = F.lit(-float("inf"))
    bounded = stored(queries.join(cutoffs, "row", "left").withColumn("cutoff", F.coalesce(F.col("cutoff").cast("double"), least)), "search-cutoffs")
    final = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return (met(bounded, _final_scores(k), "query_id long, row long, vec_id long, score long", row_cells)
            .withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


_NOTHING = {schema: pa.table({field.split()[0]: pa.array([], pa.int64()) for field in schema.split(", ")})
            for schema in ("row long, score long", "query_id long, row long, vec_id long, score long")}


def scaled(embeddings: DataFrame, embedding: str = "embedding") -> DataFrame:
    """vec_id and vector, the components times SCALE rounded down; rows with a null or non-finite component are left out."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return embeddings.where(F.col(embedding).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        "vec_id", F.transform(embedding, lambda x: F.floor(SCALE * x.cast("double"))).alias("vector"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector of ``embeddings`` among all others."""
    return search(scaled(read_table(spark, base_dir, "embeddings")), F.col("vec_id") % QUERY_STEP == 0)
