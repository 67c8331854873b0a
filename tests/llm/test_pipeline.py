"""The corpus pipeline from raw documents to tokens."""

from __future__ import annotations

import os

import corpus_pipeline
from tablelens.llm import contamination, jobs


def test_pipeline_stages_hand_on_documents(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    columns, n = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_small).checkpoint()
        assert docs.columns == columns
    assert 0.5 * n < docs.count() <= n
    assert contamination.find_leaks(docs, jobs.benchmark_items(spark, sf_small)).count() == 0
    tokens = corpus_pipeline.run(spark, sf_small)
    assert {r["doc_id"] for r in tokens.select("doc_id").collect()} == {r["doc_id"] for r in docs.select("doc_id").collect()}
