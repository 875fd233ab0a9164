"""Join helpers for nullable keys.

A sort-merge join hashes every null key to the same task, so a left join whose
key is often null (deploys without a pull request, branches naming no issue)
sends all of those rows to one reducer although none of them can match.
``left_join_skip_nulls`` routes them around the join instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null keys as equal; the result has one copy of each key."""
    keys = list(keys)
    renamed = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond: Column | None = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_rk_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_rk_{k}" for k in keys])


def left_join_skip_nulls(left: DataFrame, right: DataFrame | Sequence[DataFrame], on: str | Sequence[str]) -> DataFrame:
    """``left`` left-joined to ``right`` (one frame or several in turn) on ``on``, nulls bypassing.

    Rows whose key has a null part cannot match, so they are split off once,
    given null right-hand columns and appended; the result equals the chain of
    plain left joins.
    """
    keys = [on] if isinstance(on, str) else list(on)
    rights = [right] if isinstance(right, DataFrame) else list(right)
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    joined = left.filter(~any_null)
    extra = []
    for r in rights:
        joined = joined.join(r, keys, "left")
        extra += [f for f in r.schema.fields if f.name not in keys]
    bypass = left.filter(any_null).select(
        *[F.col(c) for c in left.columns], *[F.lit(None).cast(f.dataType).alias(f.name) for f in extra]
    )
    return joined.unionByName(bypass)
