"""What several corpus operators share: scans, stored intermediate tables, bounded text slices."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deployscope.session import store_root

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def new_folder(spark: SparkSession, job: str) -> str:
    """A path for one run of ``job`` in the shared folder that ``spark.checkpoint.dir`` names."""
    return f"{store_root(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that outlive any executor, and nothing
    upstream is computed twice.
    """
    path = new_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def n_words(text: str | Column) -> Column:
    """Number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def slices(texts: list[str], limit: int, overlap: int = 0) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Cut texts into groups of pieces with about ``limit`` characters in all.

    Yields the index of each piece's text and the pieces. A piece that does not
    begin its text starts with the ``overlap`` characters before it, so memory
    stays bounded for texts of any length.
    """
    owners: list[int] = []
    pieces: list[str] = []
    size = 0
    for i, text in enumerate(texts):
        for at in range(0, len(text), limit):
            piece = text[max(0, at - overlap):at + limit]
            owners.append(i)
            pieces.append(piece)
            size += len(piece)
            if size >= limit:
                yield np.array(owners), pieces
                owners, pieces, size = [], [], 0
    if pieces:
        yield np.array(owners), pieces


def broadcast_if_small(table: DataFrame, most_rows: int = 20_000) -> DataFrame:
    """Mark a stored table of short rows for broadcast if it has at most ``most_rows``, else leave it to Catalyst."""
    return F.broadcast(table) if table.limit(most_rows + 1).count() <= most_rows else table


def numbered(df: DataFrame, job: str) -> DataFrame:
    """Store ``df`` as ``doc``, a struct of its columns, beside ``row``, a number that no other row has.

    Stored once, the numbers stay the same in every later step, so they tell
    rows apart even where ids are null or repeat.
    """
    return stored(df.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), job)


def row_slices(batch: pa.RecordBatch, text: str, limit: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows with about ``limit`` characters of text each, a longer text alone."""
    ends = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(batch):
        done = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(at, end - at)
        at = end


def lists_of(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Arrow lists of the given sizes that share out ``values`` in order."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values))
