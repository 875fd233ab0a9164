"""Removal of passages that repeat across a corpus, found by windows of three lines.

A line of more than LINE_WORDS words counts as several, cut at sentence ends. So
every passage of more than twice that many words has a window, even on one line.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deployscope.llm.shared import row_slices, stored
from deployscope.sources.tables import read_table

WINDOW_LINES = 3
LINE_WORDS = 25
#: The two halves of a window's hash.
WINDOW = ["window", "window_low"]
#: A window that is more than one in COMMON of all is looked up where it stands instead of meeting its copies in one task.
COMMON = 10_000
#: A run of words up to a sentence end, else as many as a unit may have. No unit but a line's last has fewer than 8.
_UNIT = re.compile(rb"\s*+(?:(?:\S++\s*+){8,%d}?(?:(?<=[.!?]\s)|(?<=[.!?][\"')]\s))|(?:\S++\s*+){1,%d})" % (LINE_WORDS, LINE_WORDS))


def units(lines: list[bytes]) -> list[tuple[int, bytes]]:
    """Line number and bytes of every unit: a line with words, or each part of a long one."""
    found = []
    for i, line in enumerate(lines):
        words = line.split(None, LINE_WORDS)
        if len(words) > LINE_WORDS:
            found += [(i, part) for part in _UNIT.findall(line)]
        elif words:
            found.append((i, line))
    return found


def windows(text: str, units_each: int = WINDOW_LINES) -> tuple[list[int], list[int], list[int], list[int]]:
    """Both halves of a 128-bit hash, first unit and last unit of every run of ``units_each`` units."""
    parts = [part.strip() for _, part in units(text.encode().split(b"\n"))]
    runs = range(len(parts) - units_each + 1)
    hashes = [xxhash.xxh3_128_intdigest(b"\n".join(parts[k:k + units_each])) for k in runs]
    halves = [(h >> 64) - (1 << 63) for h in hashes], [(h & (1 << 64) - 1) - (1 << 63) for h in hashes]
    return *halves, list(runs), [k + units_each - 1 for k in runs]


def _all_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in row_slices(batch, "text", 500_000):
            owners, columns = [], ([], [], [], [])
            for i, text in enumerate(part.column("text").to_pylist()):
                found = windows(text or "")
                owners += [i] * len(found[0])
                for column, values in zip(columns, found):
                    column += values
            ids = part.select(["doc_id", "row"]).take(pa.array(owners, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns[:2]), *ids.columns, *(pa.array(c, pa.int32()) for c in columns[2:])],
                names=["window", "window_low", "doc_id", "row", "first_unit", "last_unit"])


def repeated_lines(rows: DataFrame) -> DataFrame:
    """For each document (doc_id, row, text) with passages to remove: doc_id, row, spans (first and last unit of each).

    Of all equal windows the one with the smallest doc_id, row and unit stays.
    """
    texts = rows.select("doc_id", "row", "text")
    schema = T.StructType([*(T.StructField(c, T.LongType()) for c in WINDOW), texts.schema["doc_id"], texts.schema["row"],
                           T.StructField("first_unit", T.IntegerType()), T.StructField("last_unit", T.IntegerType())])
    found = stored(texts.mapInArrow(_all_windows, schema), "line-windows")
    place = F.struct("doc_id", "row", "first_unit")
    known = stored(found.groupBy(*WINDOW).agg(F.min(place).alias("original"), F.count("*").alias("times")).where("times > 1"), "repeated-windows")
    most = found.count() // COMMON
    common = F.broadcast(known.where(F.col("times") > most).drop("times"))  # at most COMMON rows
    rare = known.where(F.col("times") <= most).drop("times")
    repeated = found.join(common, WINDOW).unionByName(found.join(common, WINDOW, "left_anti").join(rare, WINDOW))
    later = repeated.where(~place.eqNullSafe(F.col("original")))
    return later.groupBy("doc_id", "row").agg(F.collect_list(F.struct("first_unit", "last_unit")).alias("spans"))


def without_spans(text: str, spans: list[tuple[int, int]]) -> tuple[str, int]:
    """The text without the units that the spans cover, and how many lines lost all or part of their words."""
    lines = text.encode().split(b"\n")
    found = units(lines)
    gone, touched = set(), set()
    for first, last in spans:
        gone.update(range(first, last + 1))
        touched.update(range(found[first][0], found[last][0] + 1))
    rest: dict[int, bytes] = {}
    for k, (i, part) in enumerate(found):
        if i in touched and k not in gone:
            rest[i] = rest.get(i, b"") + part
    kept = [rest[i].rstrip() if i in touched else line for i, line in enumerate(lines) if i not in touched or i in rest]
    return b"\n".join(kept).decode(), len(touched)


def _pruned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in row_slices(batch, "text"):
            spans = [s and [(x["first_unit"], x["last_unit"]) for x in s] for s in rows.column("spans").to_pylist()]
            done = [without_spans(t, s) if s else (t, 0) for t, s in zip(rows.column("text").to_pylist(), spans)]
            yield pa.record_batch({"doc": rows.column("doc"), "text": pa.array([t for t, _ in done], pa.string()),
                                   "n_removed": pa.array([n for _, n in done], pa.int64())})


def deduplicate_lines(docs: DataFrame) -> DataFrame:
    """Every document as ``doc``, its other columns, its ``text`` without repeated passages, and ``n_removed``, the lines taken out or cut.

    A text of fewer than three units, so of 50 words at most, has no window and
    stays, as does a null text. A full copy of an earlier document becomes empty, and a
    line repeated four times or more in a row shrinks to its first occurrence.
    Rows with the same doc_id and text are one document and lose the same lines.
    """
    rows = docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("doc"), "text", F.xxhash64("text").alias("row"))
    spans = repeated_lines(rows.select("doc.doc_id", "row", "text")).toDF("of", "of_row", "spans").hint("shuffle_hash")
    schema = T.StructType([rows.schema["doc"], T.StructField("text", T.StringType()), T.StructField("n_removed", T.LongType())])
    same = F.col("doc.doc_id").eqNullSafe(F.col("of")) & (F.col("row") == F.col("of_row"))
    return rows.join(spans, same, "left").select("doc", "text", "spans").mapInArrow(_pruned, schema)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """All documents with their columns, repeated passages removed; n_chars follows the new text where there is one."""
    done = deduplicate_lines(docs)
    size = F.length("text").cast(dict(docs.dtypes).get("n_chars", "long"))
    new = {"text": F.col("text"), "n_chars": F.when(F.col("n_removed") > 0, size).otherwise(F.col("doc")["n_chars"])}
    return done.select(*(new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row of ``documents``: doc_id, text without the passages seen before, lines removed or cut."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return deduplicate_lines(docs).select("doc.doc_id", "text", "n_removed")
