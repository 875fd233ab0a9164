"""PCA whitening of embeddings with distributed block matrices.

Components become whole numbers first, so that sums and deviations are exact.
The centred rows form a BlockMatrix; its transpose times itself gives the
scatter, whose eigenvectors are found locally, as it has one row and column per
dimension only. Multiplying the blocks by the whitening matrix projects every row.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deployscope.llm.shared import numbered, stored
from deployscope.sources.tables import read_table

COMPONENTS = 32
SCALE = 64
SHIFT = 1_000_000
BLOCK_ROWS = 1024


def whole_numbers(table: DataFrame, vector: str = "embedding") -> DataFrame:
    """``table`` with ``x``, its vectors as whole numbers; rows whose vector is null, empty or not all finite go."""
    finite = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) != float("inf")), F.lit(False)))
    return table.where(finite & (F.size(vector) > 0)).withColumn(
        "x", F.transform(vector, lambda c: F.floor(SCALE * c.cast("double")) + SHIFT))


def with_index(rows: DataFrame) -> DataFrame:
    """Stored rows numbered without gaps as ``index``: the place in a partition plus the rows of those before it."""
    part = F.shiftright("row", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a partition
    starts = rows.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return rows.withColumn("part", part).join(F.broadcast(starts), "part").withColumn(
        "index", F.col("start") + F.col("row").bitwiseAND((1 << 33) - 1)).drop("part", "start", "row")


def scatter(blocks: BlockMatrix, parallelism: int) -> np.ndarray:
    """Transpose times itself, in sums over ``parallelism`` runs of blocks.

    PySpark's own ``multiply`` leaves out the number of runs, and would then
    bring all blocks together in one task.
    """
    splits = max(1, min(parallelism, -(-blocks.numRows() // blocks.rowsPerBlock)))
    turned = blocks.transpose()
    product = turned._java_matrix_wrapper.call("multiply", blocks._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, blocks.colsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray()


def _directions(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns; directions without variance go."""
    values, axes = np.linalg.eigh(covariance)
    least = len(values) * np.finfo(float).eps * max(values[-1], 0)
    chosen = [k for k in range(len(values) - 1, -1, -1) if values[k] > least][:most]
    return values[chosen], axes[:, chosen]


def whiten(table: DataFrame, components: int = COMPONENTS, vector: str = "embedding") -> DataFrame:
    """Whitened coordinates of every row of finite numbers, one row per component.

    Returns ``doc``, a struct of the other columns, component (from 1), n,
    deviation, whitened, explained and identity_error. Shorter vectors count as
    filled up with zeros, and repeated rows count each. Directions without
    variance have no coordinate, so a table of equal vectors, of one row or of
    none gives an empty result. ``deviation`` is null where it exceeds a long.
    """
    context = table.sparkSession.sparkContext
    others = F.struct(*(c for c in table.columns if c != vector)).alias("other")
    whole = numbered(whole_numbers(table.select(others, F.col(vector).alias("vector")), "vector").select("other", "x"), "whole-vectors")
    rows = with_index(whole).select("doc.other", "doc.x", "index")
    n, width = whole.agg(F.count("*"), F.coalesce(F.max(F.size("doc.x")), F.lit(0))).first()
    x = F.concat("x", F.array_repeat(F.lit(SHIFT).cast("long"), F.lit(width) - F.size("x")))
    sums = rows.select(x.alias("x")).agg(F.count("*"), *(F.sum(F.get("x", F.lit(i))) for i in range(width))).first()[1:]
    off = F.zip_with(x, F.array(*(F.lit(s).cast("long") for s in sums)), lambda value, total: n * value - total)
    deviation = F.aggregate("off", F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    centred = stored(rows.withColumn("off", off).select(
        "other", "index", F.transform("off", lambda d: d / n).alias("centred"), deviation.alias("deviation")), "centred-vectors")

    coordinates, explained, error = None, np.empty(0), 0.0
    if n:
        vectors = MLUtils.convertVectorColumnsFromML(centred.select("index", array_to_vector("centred").alias("vector")), "vector")
        blocks = IndexedRowMatrix(vectors, n, width).toBlockMatrix(BLOCK_ROWS, width)
        covariance = scatter(blocks, 4 * context.defaultParallelism) / n
        values, axes = _directions(covariance, components)
        explained = values / max(np.trace(covariance), np.finfo(float).tiny)
    if len(explained):
        whitening = Matrices.dense(width, len(values), (axes / np.sqrt(values)).ravel("F"))
        projected = blocks.multiply(BlockMatrix(context.parallelize([((0, 0), whitening)], 1), width, len(values)))
        found = projected.toIndexedRowMatrix().rows.map(lambda row: (row.index, row.vector.toArray().tolist()))
        coordinates = stored(found.toDF("index long, whitened array<double>"), "whitened-vectors")
        error = float(np.abs(scatter(projected, 4 * context.defaultParallelism) / n - np.eye(len(values))).max())
    else:
        coordinates = centred.limit(0).select("index", F.col("centred").alias("whitened"))
    return (centred.drop("centred").join(coordinates, "index")
            .select(F.col("other").alias("doc"), "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("doc", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(F.array(*(F.lit(float(e)) for e in explained)).cast("array<double>"), F.col("place")).alias("explained"),
                    F.lit(error).alias("identity_error")))


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first whitened coordinates of every usable row of ``embeddings``."""
    return whiten(read_table(spark, base_dir, "embeddings").select("vec_id", "embedding")).select(
        "doc.vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
