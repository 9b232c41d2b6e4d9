"""The whole pipeline on small tables."""

from __future__ import annotations

import pytest
from conftest import data_dir

import corpus_pipeline
from freightdesk.llm import queries
from freightdesk.session import materialize


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_each_stage_keeps_whole_documents(spark, scale):
    folder = data_dir(scale)
    docs = whole = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == whole.columns
        kept = materialize(kept)
        assert kept.count() and set(kept.collect()) <= set(docs.collect())
        docs = kept
    assert docs.count() < 0.95 * whole.count()
    packed = corpus_pipeline.run(spark, folder)
    assert {r[0] for r in packed.select("doc_id").distinct().collect()} == {r[0] for r in docs.select("doc_id").collect()}


def test_empty_tables_give_an_empty_result(spark, scratch):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{data_dir('odd')}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
    assert queries.document_languages(spark, scratch).count() == queries.document_quality(spark, scratch).count() == 0
