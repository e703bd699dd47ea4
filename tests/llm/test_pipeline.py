"""The corpus pipeline on the smallest tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_a_shrinking_set_of_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    columns, ids = docs.columns, {r["doc_id"] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf_small).checkpoint()
        kept = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert kept and kept <= ids, name
        assert name == corpus_pipeline.STAGES[-1][0] or docs.columns == columns
        ids = kept
    assert docs.where("not exact").count() == 0
