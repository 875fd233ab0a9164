"""Percentiles and means from counts per value, against numpy's linear-interpolation quantiles."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from deployscope.operators.quantiles import count_values, mean, percentile

PROBS = [0.0, 0.25, 0.5, 0.95, 1.0]


def brute(groups: dict, probs):
    out = {}
    for key, values in groups.items():
        vs = np.array([v for v in values if v is not None], dtype=float)
        out[key] = [float(np.quantile(vs, p, method="linear")) for p in probs] if len(vs) else None
    return out


@pytest.fixture(scope="module")
def odd_rows(spark):
    rng = np.random.default_rng(7)
    rows = []
    rows += [("one", 5.0)]
    rows += [("two", 1.0), ("two", 4.0)]
    rows += [("ties", 3.0)] * 40 + [("ties", 1.0)] * 3 + [("ties", 9.0)] * 2
    rows += [("nulls", None), ("nulls", 2.5), ("nulls", None), ("nulls", -1.5)]
    rows += [("only_null", None)]
    rows += [(None, float(x)) for x in rng.integers(0, 20, size=31)]
    rows += [("spread", float(x)) for x in rng.exponential(300.0, size=997)]
    return rows


def summary(df, keys):
    return count_values(df, keys, "v").groupBy(*keys).agg(
        percentile("v", PROBS).alias("q"), mean("v").alias("mean"), F.sum("n_rows").alias("n")).collect()


def test_percentiles_and_means_match_numpy(spark, odd_rows):
    groups: dict = {}
    for g, v in odd_rows:
        groups.setdefault(g, []).append(v)
    want = brute(groups, PROBS)
    got = {r.g: r for r in summary(spark.createDataFrame(odd_rows, "g string, v double"), ["g"])}
    assert set(got) == set(want)
    for g, values in groups.items():
        present = [v for v in values if v is not None]
        assert got[g].n == len(values)
        assert got[g].q == (pytest.approx(want[g]) if present else None)
        assert got[g].mean == (pytest.approx(np.mean(present)) if present else None)


def test_matches_spark_percentile_bit_for_bit(spark, odd_rows):
    df = spark.createDataFrame(odd_rows, "g string, v double")
    assert {r.g: r.q for r in summary(df, ["g"])} == {r.g: r.q for r in df.groupBy("g").agg(F.percentile("v", PROBS).alias("q")).collect()}


def test_lead_time_scans_the_fact_once(spark, sf_small):
    from deployscope.plans import metrics

    plan = metrics.lead_time(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


def test_left_join_skip_nulls_equals_left_join(spark):
    from deployscope.operators.joins import left_join_skip_nulls

    left = spark.createDataFrame([(1, 10), (2, None), (3, 30), (4, None), (5, 10)], "id long, k long")
    r1 = spark.createDataFrame([(10, "a"), (30, "b")], "k long, x string")
    r2 = spark.createDataFrame([(10, 1.5)], "k long, y double")
    plain = left.join(r1, "k", "left").join(r2, "k", "left")
    got = left_join_skip_nulls(left, [r1, r2], "k")
    want = sorted(plain.collect(), key=lambda r: r["id"])
    assert sorted(got.select(*plain.columns).collect(), key=lambda r: r["id"]) == want
    assert {f.name: f.dataType for f in got.schema} == {f.name: f.dataType for f in plain.schema}
