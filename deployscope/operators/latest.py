"""Latest-row-per-key selection and skew-safe top-k, both without a full sort of a group.

Picking "the newest snapshot per key" with ``row_number()`` over a window puts
every row of a key into one task and sorts it. Taking ``max`` of a struct whose
leading fields are the ordering instead runs as an ordinary aggregate with a
map-side partial step, so a key holding a third of all rows is reduced on every
mapper before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is greatest.

    ``order`` lists columns compared left to right, larger wins (use
    ``c.isNotNull()`` to prefer present values). A column given by its name
    travels once, not both for the order and in its row. Rows tying on the whole
    order tuple are broken by the remaining columns, so the result is deterministic.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    named = {o: f"_w._o{i}" for i, o in enumerate(order) if isinstance(o, str)}
    packed = F.struct(
        *[(F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order)],
        F.struct(*[F.col(c) for c in rest if c not in named]).alias("_row"),
    )
    winners = df.groupBy(*keys).agg(F.max(packed).alias("_w"))
    return winners.select(*keys, *[F.col(named.get(c, f"_w._row.{c}")).alias(c) for c in rest]).select(*df.columns)


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt_of: Column,
    buckets: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, with a ``rank`` column.

    Exact and skew-safe: rows are first ranked within ``(group, salt)`` sub-groups
    (``salt_of`` must be a deterministic column such as a hash of the row key), and
    only each sub-group's first ``k`` survive. The true top ``k`` of a group is
    contained in the union of its sub-groups' top ``k``, so the final ranking runs
    over at most ``buckets * k`` rows per group instead of the whole group.
    """
    groups = list(groups)
    salted = df.withColumn("_salt", F.pmod(salt_of, F.lit(buckets)))
    w1 = Window.partitionBy(*groups, "_salt").orderBy(*order)
    pre = salted.withColumn("_r1", F.row_number().over(w1)).filter(F.col("_r1") <= k)
    w2 = Window.partitionBy(*groups).orderBy(*order)
    ranked = pre.withColumn("rank", F.row_number().over(w2)).filter(F.col("rank") <= k)
    return ranked.drop("_salt", "_r1")
