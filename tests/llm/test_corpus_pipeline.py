"""The corpus pipeline end to end on the smallest tables."""

from __future__ import annotations

import corpus_pipeline
from deployscope.sources.tables import read_table


def test_stages_narrow_and_tokenize(spark, sf_small):
    docs = read_table(spark, sf_small, "documents")
    done = corpus_pipeline.run(spark, sf_small)
    assert done.columns == [*docs.columns, "piece_ids", "round_trip"]
    rows = done.collect()
    assert {r.doc_id for r in rows} < {r.doc_id for r in docs.select("doc_id").collect()}
    assert all(len(r.piece_ids) > 0 for r in rows if r.text.strip())
    assert all(r.round_trip for r in rows)


def test_odd_and_empty_tables(spark, scratch_dir):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    text = " ".join(f"word{i}" for i in range(60))
    odd = [(None, text, None, None, None), (1, None, "en", "a", 0), (2, "", "en", None, 0), (3, text, "en", "a", 1), (3, text, "en", "a", 1)]
    for name, rows in (("odd", odd), ("empty", [])):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}/documents.parquet")
        done = corpus_pipeline.run(spark, f"{scratch_dir}/{name}").collect()
        assert all(r.round_trip for r in done) and bool(done) == bool(rows)
