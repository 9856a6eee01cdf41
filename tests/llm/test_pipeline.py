"""Stages keep columns and clean documents; their decisions take effect, on odd rows too."""

import os

import pytest

import corpus_pipeline
from tierline.llm.jobs import table


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_stages(spark, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    docs = table(spark, folder, "documents")
    columns, counts = docs.dtypes, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "pipeline-test")
        assert docs.dtypes == columns
        counts.append(docs.count())
    assert counts[0] >= counts[1] > counts[2] >= counts[3] == counts[4] > 0.6 * counts[0]
    assert docs.where("text like '%[EMAIL]%'").count() > 0
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_no_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = table(spark, folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_rows_without_keys_and_repeated_rows(spark):
    rows = [(None, "a b c d e f", "en", "s", 1), (None, "a b c d e f", "en", "s", 1), (None, None, None, None, None), (7, "g h", "en", "s", 1), (7, "g h", "en", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert corpus_pipeline.drop_near_copies(spark, docs, "").count() == 3
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert corpus_pipeline.drop_benchmark_leaks(spark, docs, folder).count() == 5
