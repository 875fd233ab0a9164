"""Sinks, reloads and streams: round trips, idempotent reruns and restarts.

Streaming tests land a real table in several files (a split made for the
test), stop after some files and restart with the same checkpoint; the final
stored result must equal the batch computation over the whole table.
"""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from deployscope.operators import staging as S
from deployscope.plans import pipeline
from deployscope.sources import csv_io, raw_store
from deployscope.sources.published import replace_partitions, replace_table
from deployscope.sources.tables import read_table
from deployscope.streaming import jobs
from tests.conftest import data_root


@pytest.fixture(scope="module")
def base(sf_small) -> str:
    return sf_small


def sorted_rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def land_in_parts(spark, base, name, folder, parts, order_by):
    """Write ``name`` as ``parts`` files under ``folder``; return the file-writing callables."""
    df = read_table(spark, base, name).withColumn("_part", F.pmod(F.xxhash64(*order_by), F.lit(parts)))
    writers = []
    for i in range(parts):
        def write(i=i):
            df.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{folder}/_tmp{i}")
            part = [f for f in os.listdir(f"{folder}/_tmp{i}") if f.endswith(".parquet")][0]
            os.rename(f"{folder}/_tmp{i}/{part}", f"{folder}/{name}-{i}.parquet")
        writers.append(write)
    return writers


# --- CSV ------------------------------------------------------------------------------------------


def test_csv_round_trip_keeps_text_exactly(spark, scratch_dir):
    # Made-up repository rows with commas, quotes, line breaks, blanks and Unicode.
    rows = [
        (1, 'a,"quoted" name', "org", " padded ", None, "api", "high", "none", "none", None, dt.date(2020, 1, 2)),
        (2, "multi\nline", None, "Ωmega ✓", "Go", "", None, "low", "tool_a", dt.date(2025, 3, 1), None),
    ]
    df = spark.createDataFrame(rows, pipeline.REPOSITORY_SCHEMA)
    path = csv_io.write_csv(df, f"{scratch_dir}/repos")
    back = csv_io.read_typed_csv(spark, path, pipeline.REPOSITORY_SCHEMA)
    want = [tuple(None if v == "" else v for v in r) for r in rows]
    assert sorted_rows(back) == sorted(want, key=lambda t: t[0])
    text = csv_io.read_csv_as_text(spark, path, df.columns).filter("repository_id = '1'").first()
    assert text.repo_name == 'a,"quoted" name' and text.squad == " padded " and text.creation_date == "2020-01-02"


def test_csv_export_reads_back_the_table(spark, base):
    repos = read_table(spark, base, "repositories")
    out = pipeline.csv_export(spark, base)
    typed = out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in pipeline.REPOSITORY_SCHEMA.fields])
    assert sorted_rows(typed) == sorted_rows(repos)


def test_typed_scan_rejects_a_wrong_header_and_a_missing_file(spark, scratch_dir):
    df = spark.createDataFrame([(1, "x")], "b long, a string")
    path = csv_io.write_csv(df, f"{scratch_dir}/wrong")
    with pytest.raises(Exception, match="header|CSV"):
        csv_io.read_typed_csv(spark, path, csv_io.T.StructType([
            csv_io.T.StructField("a", csv_io.T.StringType()), csv_io.T.StructField("b", csv_io.T.LongType())])).collect()
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        csv_io.read_typed_csv(spark, f"{scratch_dir}/missing", csv_io.DEPLOY_FACT_SCHEMA).collect()


def test_typed_scan_reads_both_null_spellings(spark, scratch_dir, base):
    facts = read_table(spark, base, "deploy_facts")
    text = facts.select(*[
        F.when(F.col(c).isNull() & (F.col("deploy_id") % 2 == 0), F.lit("NULL"))
        .otherwise(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS") if c == "timestamp_deploy"
                   else F.when(F.col(c), "True").otherwise("False") if c in ("is_rollback", "is_hotfix")
                   else F.col(c).cast("string")).alias(c)
        for c in facts.columns
    ])
    path = csv_io.write_csv(text, f"{scratch_dir}/facts")
    back = csv_io.read_typed_csv(spark, path, csv_io.DEPLOY_FACT_SCHEMA)
    assert back.count() == facts.count()
    assert sorted_rows(back) == sorted_rows(facts.withColumn("pr_title", F.nullif("pr_title", F.lit(""))))


# --- stored star and raw store ----------------------------------------------------------------------


def test_star_load_is_idempotent_and_per_scenario(spark, base, scratch_dir):
    facts = read_table(spark, base, "deploy_facts")
    repos, engs = read_table(spark, base, "repositories"), read_table(spark, base, "engineers")
    store = f"{scratch_dir}/star"
    first = sorted_rows(pipeline.load_star(spark, facts, repos, engs, store, "star_test"))
    again = sorted_rows(pipeline.load_star(spark, facts, repos, engs, store, "star_test"))
    assert first == again
    n_distinct = {r.scenario: r.n for r in facts.distinct().groupBy("scenario").agg(F.count("*").alias("n")).collect()}
    assert {r[0]: r[2] for r in first if r[1] == "fact_deploys"} == n_distinct
    assert all(r[2] == 731 for r in first if r[1] == "dim_time")
    # A scenario whose keys clash stores nothing; the others stay as they were.
    clash = facts.filter("scenario = 'a'").limit(1).withColumn("lead_time_minutes", F.lit(-1))
    bad = facts.filter("scenario = 'a'").unionByName(clash)
    pipeline.load_star(spark, bad, repos, engs, store, "star_test")
    stored = spark.table("star_test.fact_deploys")
    assert sorted_rows(stored.groupBy("scenario").count()) == sorted(
        n_distinct.items())


def test_raw_day_load_replaces_only_its_day(spark, sf_mid, scratch_dir):
    base = sf_mid
    store = f"{scratch_dir}/raw"
    d1, d2 = dt.date(2025, 6, 15), dt.date(2025, 6, 16)
    one = sorted_rows(pipeline.load_raw_day(spark, base, store, d1, "raw_test"))
    pipeline.load_raw_day(spark, base, store, d2, "raw_test")
    files_before = {os.path.join(d, f) for d, _, fs in os.walk(store) for f in fs}
    again = sorted_rows(pipeline.load_raw_day(spark, base, store, d1, "raw_test"))
    assert one == again
    files_after = {os.path.join(d, f) for d, _, fs in os.walk(store) for f in fs}
    # The rerun added a load and deleted nothing.
    assert files_before < files_after
    pulls = read_table(spark, base, "pulls")
    stored = spark.table("raw_test.pulls")
    for d in (d1, d2):
        assert stored.filter(F.col("ingest_date") == d).count() == pulls.filter(F.to_date("_ingested_at") == d).count()


def test_monthly_snapshots_match_a_rescan(spark, base, scratch_dir):
    pulls = read_table(spark, base, "pulls")
    path = f"{scratch_dir}/snap"
    pipeline.store_monthly_snapshots(pulls, path, "snapshots_test")
    # Writing one month again leaves the others as they were.
    stored = pipeline.store_monthly_snapshots(pulls, path, "snapshots_test", dt.date(2024, 9, 1), dt.date(2024, 9, 1))
    p = pulls.toPandas()
    p["_m"], p["_c"] = p.merged_at.notna(), p.closed_at.notna()
    for month in (dt.date(2024, 1, 1), dt.date(2024, 9, 1), dt.date(2025, 12, 1)):
        nxt = (pd.Timestamp(month) + pd.offsets.MonthBegin(1))
        seen = p[p._ingested_at < nxt].sort_values(["pr_id", "_ingested_at", "_m", "_c"]).groupby("pr_id").tail(1)
        want = seen.state.value_counts().to_dict()
        got = {r.state: r["count"] for r in stored.filter(F.col("snapshot_month") == month).groupBy("state").count().collect()}
        assert got == want


def test_monthly_snapshots_of_odd_rows(spark, scratch_dir):
    at = dt.datetime
    rows = [
        (1, "open", None, None, at(2024, 1, 9)), (1, "open", None, None, at(2024, 1, 9)),  # the same row twice
        (1, "merged", at(2024, 1, 9), None, at(2024, 1, 9)), (1, None, None, None, at(2024, 4, 1)),
        (2, "open", None, None, None), (None, "closed", None, None, at(2024, 3, 31, 23)), (3, "open", None, None, at(2024, 5, 1))]
    pulls = spark.createDataFrame(rows, "pr_id long, state string, merged_at timestamp_ntz, closed_at timestamp_ntz, _ingested_at timestamp_ntz")
    first, last = dt.date(2024, 1, 1), dt.date(2024, 4, 1)
    found = pipeline.store_monthly_snapshots(pulls, scratch_dir, "odd_snapshots_test", first, last).select("snapshot_month", "pr_id", "state")
    early = [(1, "merged"), (2, "open")]
    want = [(dt.date(2024, m, 1), *row) for m, rows in enumerate(
        [early, early, [*early, (None, "closed")], [(1, None), (2, "open"), (None, "closed")]], 1) for row in rows]
    assert sorted_rows(found) == sorted(want, key=lambda t: tuple((x is None, str(x)) for x in t))
    none = pipeline.store_monthly_snapshots(pulls.limit(0), scratch_dir, "no_snapshots_test", first, last)
    assert none.columns == ["snapshot_month", *pulls.columns] and none.count() == 0


def test_rows_that_months_repeat_are_not_shuffled(spark, base):
    months = raw_store.monthly_snapshots(read_table(spark, base, "pulls"))
    assert "Exchange" not in months._jdf.queryExecution().executedPlan().toString()


# --- streams ------------------------------------------------------------------------------------------


def test_raw_ingest_survives_a_restart(spark, base, scratch_dir):
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    writers = land_in_parts(spark, base, "deploy_feed", landing, 3, ["event_id"])
    writers[0]()
    writers[1]()
    sink, ckpt = f"{scratch_dir}/raw", f"{scratch_dir}/ckpt"
    jobs.run_until_caught_up(jobs.start_raw_ingest(jobs.table_stream(spark, landing, "deploy_feed"), sink, ckpt))
    writers[2]()
    jobs.run_until_caught_up(jobs.start_raw_ingest(jobs.table_stream(spark, landing, "deploy_feed"), sink, ckpt))
    jobs.run_until_caught_up(jobs.start_raw_ingest(jobs.table_stream(spark, landing, "deploy_feed"), sink, ckpt))
    got = spark.read.parquet(sink)
    src = read_table(spark, base, "deploy_feed")
    assert got.count() == src.count() == got.select("event_id").distinct().count()
    assert sorted_rows(got.drop("ingest_date"), src.columns) == sorted_rows(src)


def test_metric_refresh_equals_batch_with_late_rows(spark, base, scratch_dir):
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    writers = land_in_parts(spark, base, "deploy_facts", landing, 3, ["deploy_id"])
    root = f"{scratch_dir}/refresh"
    for i, w in enumerate(writers):
        w()
        stream = jobs.table_stream(spark, landing, "deploy_facts", max_files_per_trigger=1)
        jobs.run_until_caught_up(jobs.start_metric_refresh(stream, root))
    got = jobs.read_monthly_metrics(spark, root)
    want = jobs.monthly_production_metrics(read_table(spark, base, "deploy_facts"))
    cols = want.columns
    assert [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in sorted_rows(got, cols)] == \
        [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in sorted_rows(want, cols)]


def test_deploy_upsert_is_order_free_and_restartable(spark, base, scratch_dir):
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    writers = land_in_parts(spark, base, "deploy_feed", landing, 3, ["event_id"])
    root = f"{scratch_dir}/upsert"
    for w in reversed(writers):
        w()
        jobs.run_until_caught_up(jobs.start_deploy_upsert(jobs.table_stream(spark, landing, "deploy_feed"), root))
    got = jobs.current_deploy_state(spark, f"{root}/state")
    want = S.staged_deploys(read_table(spark, base, "deploy_feed"))
    assert sorted_rows(got, want.columns) == sorted_rows(want)


def test_pulls_merge_equals_batch(spark, base, scratch_dir):
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    writers = land_in_parts(spark, base, "pulls", landing, 2, ["pr_id", "_ingested_at"])
    root = f"{scratch_dir}/pulls"
    for w in writers:
        w()
        jobs.run_until_caught_up(jobs.start_pulls_merge(jobs.table_stream(spark, landing, "pulls"), root))
    got = jobs.current_pulls_state(spark, f"{root}/state")
    want = S.current_pulls(read_table(spark, base, "pulls"))
    assert sorted_rows(got, want.columns) == sorted_rows(want)


def test_streamed_alerts_equal_batch(spark, base, scratch_dir):
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    writers = land_in_parts(spark, base, "deploy_feed", landing, 3, ["event_id"])
    root = f"{scratch_dir}/alerts"
    for w in writers:
        w()
        jobs.run_until_caught_up(jobs.start_failure_alerts(jobs.table_stream(spark, landing, "deploy_feed"), root))
    got = jobs.read_alerts(spark, root)
    want = jobs.batch_failure_alerts(read_table(spark, base, "deploy_feed"))
    assert sorted_rows(got) == sorted_rows(want)


def test_raw_retention_reports_and_deletes_nothing(spark, base):
    out = raw_store.retention_report(read_table(spark, base, "deploy_feed"), dt.date(2026, 3, 15), 24)
    assert out.agg(F.sum("rows")).first()[0] == read_table(spark, base, "deploy_feed").count()
    assert all(r.expired == (r.ingest_date < dt.date(2024, 3, 15)) for r in out.collect())


def test_odd_tables_load(spark):
    odd = os.path.join(data_root(), "odd")
    assert pipeline.star_schema_load(spark, odd).count() >= 0


def test_a_replaced_partition_may_be_empty(spark, scratch_dir):
    def load(rows: list, values: list):
        return replace_partitions(spark.createDataFrame(rows, "k string, v int"), "emptied_test", scratch_dir, "k", values)

    load([("a", 1), ("a", 2), ("b", 3)], ["a", "b"])
    load([], ["a"])
    assert sorted(load([("b", 4)], ["b"]).collect()) == [("b", 4)]
    plan = spark.table("emptied_test")
    assert len(plan.inputFiles()) == 1  # replaced files are not read again


def test_stream_reads_a_table_stored_as_a_folder(spark, sf_small, scratch_dir):
    table = spark.read.parquet(f"{sf_small}/deploy_feed.parquet")
    table.repartition(3).write.parquet(f"{scratch_dir}/deploy_feed.parquet")
    stream = jobs.table_stream(spark, scratch_dir, "deploy_feed")
    query = (stream.writeStream.format("memory").queryName("folder_table").trigger(availableNow=True)
             .option("checkpointLocation", f"{scratch_dir}/checkpoint").start())
    jobs.run_until_caught_up(query)
    assert spark.table("folder_table").count() == table.count()


def test_text_keys_keep_their_values(spark, scratch_dir):
    rows = [("01", 1), ("1", 2), (None, 3), ("", 4), ("a/b='x' %", 5)]
    df = spark.createDataFrame(rows, "scenario string, x int")
    whole = replace_table(df, "typed_test", f"{scratch_dir}/whole", "scenario")
    parts = replace_partitions(df, "typed_parts_test", f"{scratch_dir}/parts", "scenario", [k for k, _ in rows])
    single = replace_partitions(df, "typed_single_test", f"{scratch_dir}/single", "scenario", [k for k, _ in rows], one_by_one=True)
    for back in (whole, parts, single, spark.table("typed_test")):
        assert sorted((r.x, r.scenario) for r in back.collect()) == [(x, k) for k, x in rows]


def test_files_of_a_partition_do_not_grow_with_the_tasks(spark, scratch_dir):
    df = spark.range(0, 4000, 1, 40).select((F.col("id") % 5).alias("month"), "id")
    back = replace_table(df, "files_test", scratch_dir, "month")
    assert back.count() == 4000 and len(back.inputFiles()) <= 10


def test_an_empty_table_can_be_stored(spark, scratch_dir):
    assert replace_table(spark.createDataFrame([], "k date, v int"), "empty_test", scratch_dir, "k").count() == 0
    assert spark.table("empty_test").columns == ["k", "v"]


def test_a_failed_check_publishes_nothing(spark, scratch_dir):
    fact = spark.sql("SELECT 1L AS deploy_id, TIMESTAMP_NTZ '2025-01-02 00:00:00' AS timestamp_deploy")
    pipeline.write_deploy_fact(fact, "fact_test", scratch_dir)
    with pytest.raises(ValueError, match="deploy_id 1 appears 2 times"):
        pipeline.write_deploy_fact(fact.union(fact), "fact_test", scratch_dir)
    assert spark.table("fact_test").count() == 1


def test_alerts_survive_a_stop_between_merge_and_write(spark, scratch_dir, monkeypatch):
    def feed(event: int, day: int):  # made-up failing deploy whose date is corrected by a later event
        payload = (f'{{"deploy_id": 7, "repository_id": 1, "environment": "production", "status": "failure", '
                   f'"created_at": "2025-06-0{day}T10:00:00Z"}}')
        return spark.createDataFrame([(event, payload)], "event_id long, payload string").withColumn(
            "_ingested_at", F.lit(f"2025-06-0{event + 2} 00:00:00").cast("timestamp_ntz"))

    root = f"{scratch_dir}/alerts"
    handle = jobs.alert_handler(f"{root}/state", f"{root}/quarantine", f"{root}/daily_rates")
    handle(feed(1, 1), 0)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(jobs, "daily_failure_rates", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            handle(feed(2, 2), 1)
    handle(feed(2, 2), 1)
    want = jobs.batch_failure_alerts(feed(1, 1).union(feed(2, 2)))
    assert sorted_rows(jobs.read_alerts(spark, root)) == sorted_rows(want)
