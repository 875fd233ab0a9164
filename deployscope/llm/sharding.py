"""Balanced shards of a corpus: contiguous ranges of one global order, cut at equal shares of the bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deployscope.llm.shared import stored
from deployscope.sources.tables import read_table

SHARDS = 8
#: Groups of equal texts over this fraction of a shard are placed first, so that the rest evens the shards out.
HEAVY = 1 / 64


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each row's partition, and the bytes and rows before it in that partition."""
    part, size, rows = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        ends = np.cumsum(batch.column("size").to_numpy()) + size
        n = len(ends)
        before = np.concatenate([[size], ends[:-1]]) if n else ends
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(n, part, np.int32)), pa.array(before.astype(np.int64)), pa.array(np.arange(rows, rows + n))],
            names=[*batch.schema.names, "part", "start", "place"])
        size, rows = int(ends[-1]) if n else size, rows + n


def in_order(docs: DataFrame) -> DataFrame:
    """Sort ``docs`` (size, same, heavy, doc_id and more) globally; add ``start`` and ``place``.

    These are the bytes and rows before each row over the whole table: the sums
    inside a partition plus the totals of the partitions before it.
    """
    order = [F.desc_nulls_last("heavy"), F.col("same"), F.col("doc_id")]
    schema = T.StructType([*docs.schema.fields, T.StructField("part", T.IntegerType()),
                           T.StructField("start", T.LongType()), T.StructField("place", T.LongType())])
    local = stored(docs.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_running, schema), "shard-order")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a partition
    totals = local.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).select(
        "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"))
    return local.join(F.broadcast(totals), "part").withColumns(
        {"start": F.col("start") + F.col("bytes_before"), "place": F.col("place") + F.col("rows_before")}
    ).drop("part", "bytes_before", "rows_before")


def _cuts(ordered: DataFrame, total: int, shards: int) -> list[float]:
    """Byte positions between the shards: equal shares, moved to the nearer end of a group of equal texts.

    A group larger than a whole share is cut where the share ends, as no shard could hold it evenly.
    """
    share = total / shards
    crossing = ordered.where(F.floor(F.col("start") / share) < F.floor((F.col("start") + F.col("size")) / share)).select("same")
    groups = [r.same for r in crossing.distinct().limit(shards + 1).collect()]  # a row for each cut at most
    spans = [(r.low, r.high) for r in ordered.where(F.col("same").isin(groups)).groupBy("same").agg(
        F.min("start").alias("low"), F.max(F.col("start") + F.col("size")).alias("high")).collect()]
    cuts = []
    for k in range(1, shards):
        cut = k * share
        for low, high in spans:
            if low < cut < high and high - low <= share:
                cut = low if cut - low <= high - cut else high
        cuts.append(cut)
    return sorted(cuts)


def _steps(value: Column, bounds: list[float]) -> Column:
    """How many of the bounds ``value`` has reached."""
    return sum(((value >= b).cast("int") for b in bounds), F.lit(0))


def byte_shards(docs: DataFrame, shards: int = SHARDS, text: str = "text") -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    A document counts its UTF-8 bytes and one more; a null text counts as empty.
    Equal texts stay together. Returns doc_id, size, text_crc32, shard and slot,
    the gapless position inside the shard; an empty table gives an empty one.
    """
    body = F.coalesce(text, F.lit(""))
    sized = stored(docs.select("doc_id", (F.octet_length(body) + F.lit(1)).cast("long").alias("size"),
                               F.crc32(body.cast("binary")).alias("text_crc32"), F.xxhash64(body).alias("same")), "shard-sizes")
    total = sized.agg(F.sum("size")).first()[0] or 1
    least = max(1, int(HEAVY * total / shards))
    heavy = (sized.groupBy("same").agg(F.sum("size").alias("heavy")).where(F.col("heavy") >= least)
             .limit(shards * int(1 / HEAVY) + shards))  # no more can be that large
    ordered = stored(in_order(sized.join(F.broadcast(heavy), "same", "left")), "shard-places")
    placed = ordered.withColumn("shard", _steps(F.col("start"), _cuts(ordered, total, shards)))
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every row of ``documents`` under the law of equal bytes."""
    return byte_shards(read_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
