"""Stored tables that are replaced whole or by partition, without touching files of earlier runs.

Every write goes to a new folder. Only then does the session's catalog point the
table's name, or one partition of it, at that folder. So readers never see half
a write and never read replaced files, which are left for their owner to expire.
With a metastore the names outlive the session.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Text keys get folders of this name. Spark would store an empty text and null in the same folder.
TEXT_KEY = "_part"


def text_part(value: Column | str) -> Column:
    """The partition of a text key, in letters and digits; null is apart from every text, the empty one included."""
    return F.coalesce(F.concat(F.lit("t"), F.hex(value)), F.lit("null"))


def create_database(spark: SparkSession, name: str, folder: str) -> None:
    """Have a database for tables that are stored under ``folder``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{folder}'")


def _write(rows: DataFrame, folder: str, keys: Sequence[str]) -> str:
    """Write to a new subfolder; rows of a partition meet first, so its files follow its size, not the number of tasks."""
    path = f"{folder}/{uuid.uuid4().hex}"
    together = rows.hint("rebalance", *map(F.col, keys)) if keys else rows
    together.write.mode("errorifexists").partitionBy(*keys).parquet(path)
    return path


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _stored(rows: DataFrame, key: str | None) -> tuple[DataFrame, list[str]]:
    """The rows as they are stored, and the columns that become folders."""
    if key is None or dict(rows.dtypes)[key] != "string":
        return rows, [key] if key else []
    return rows.withColumn(TEXT_KEY, text_part(key)), [TEXT_KEY]


def replace_table(rows: DataFrame, table: str, folder: str, key: str | None = None, check: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Replace all of ``table`` and return it, stored by ``key`` if there is one.

    ``check`` gets the written rows; if it raises, the table stays as it was.
    """
    spark = rows.sparkSession
    stored, parts = _stored(rows, key)
    path = _write(stored, folder, parts)
    if parts and spark.read.schema(stored.schema).parquet(path).isEmpty():
        path = _write(stored, folder, [])  # a folder without partitions has no columns to read
    written = spark.read.schema(stored.schema).parquet(path).select(*rows.columns)
    if check is not None:
        check(written)
    columns = ", ".join(f"`{c}`" for c in rows.columns)
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT {columns} FROM parquet.`{path}`")
    return written


def replace_partitions(rows: DataFrame, table: str, folder: str, key: str, values: Sequence, one_by_one: bool = False) -> DataFrame:
    """Replace the partitions of ``table`` whose ``key`` is one of ``values``; return the table with all its partitions.

    ``rows`` holds no other values. A value without rows leaves no partition.
    ``one_by_one`` writes each partition by a filter of ``rows``, with no shuffle
    or sort; that pays where the filter reads little else than the partition.
    """
    spark = rows.sparkSession
    stored, (part,) = _stored(rows, key)
    names = [str(value) if part == key else "null" if value is None else f"t{value.encode().hex().upper()}" for value in values]
    if one_by_one:
        path = f"{folder}/{uuid.uuid4().hex}"
        for value, name in zip(values, names):
            stored.where(F.col(key).eqNullSafe(F.lit(value))).drop(part).write.mode("errorifexists").parquet(f"{path}/{part}={name}")
    else:
        path = _write(stored, folder, [part])
    filled = {str(r[0]) for r in spark.read.schema(stored.schema).parquet(path).select(part).distinct().collect()}
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({fields}) USING parquet PARTITIONED BY (`{part}`) LOCATION '{folder}/table'")
    for name in names:
        if name in filled:
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (`{part}` = '{name}') LOCATION '{path}/{part}={name}'")
            spark.sql(f"ALTER TABLE {table} PARTITION (`{part}` = '{name}') SET LOCATION '{path}/{part}={name}'")
        else:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (`{part}` = '{name}')")
    return spark.table(table).select(*rows.columns)


def replace_buckets(rows: DataFrame, table: str, folder: str, key: str, spread: str) -> DataFrame:
    """Replace all of ``table``, stored in buckets of ``key``, one for each shuffle partition, and return it.

    Tables with the same number of buckets are joined and grouped by ``key``
    without a shuffle. Rows without a key are written by many tasks, chosen by ``spread``.
    """
    spark = rows.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = F.coalesce(F.col(key), F.xxhash64(spread))
    spark.sql(f"DROP TABLE IF EXISTS {table}")  # the files stay, as the table is external
    (rows.repartition(buckets, writer).write.bucketBy(buckets, key).sortBy(key).option("path", f"{folder}/{uuid.uuid4().hex}")
     .format("parquet").saveAsTable(table))
    return spark.table(table)
