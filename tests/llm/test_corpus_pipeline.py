"""The corpus pipeline over the small tables."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_columns_and_reach_tokens(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, apply in corpus_pipeline.STAGES[:2]:
        kept = apply(spark, docs, folder)
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= docs.count()
        docs = kept
    result = corpus_pipeline.run(spark, folder)
    assert result.where("size(ids) > 0 AND decoded <> ''").count() > 0.8 * docs.count()
