"""The whole pipeline on the smallest tables."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no SentencePiece model")
def test_pipeline_ends_with_ids(spark, small_dir):
    docs = corpus_pipeline.run(spark, small_dir)
    assert docs.count() > 0 and docs.where("size(ids) < 2").isEmpty()
    assert docs.groupBy("doc_id").count().where("count > 3").isEmpty()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no SentencePiece model")
def test_columns_of_any_name_pass_all_stages(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).where("doc_id < 50")
    docs = docs.withColumns({name: F.concat(F.lit(f"{name} "), "doc_id") for name in ("n_words", "kept", "ids", "copies", "class_id", "others")})
    names = docs.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES, 1):
        docs = stage(spark, docs, small_dir).checkpoint()
        if number < len(corpus_pipeline.STAGES):
            assert docs.columns == names
    assert docs.where("size(_ids) < 2").isEmpty() and docs.count() > 0
    for name in ("n_words", "kept", "ids", "copies", "class_id", "others"):
        assert docs.where(F.col(name) != F.concat(F.lit(f"{name} "), "doc_id")).isEmpty()
