"""The corpus pipeline, stage by stage."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from callprep.llm.common import read_table, stored


def test_stages_keep_the_columns_and_run_through(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = read_table(spark, folder, "documents")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
        assert docs.columns == columns
        if name != "mixing":
            assert 0 < docs.count() <= left
            left = docs.count()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_repeated_and_null_ids_lose_no_document(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 8))) for _ in range(500)]
    texts = [" ".join(rng.choices(words, k=120)) for _ in range(8)]  # made up for the test
    # a row stored twice, one id for two texts, null ids with and without a copy
    ids = [(0, 0), (0, 0), (1, 1), (1, 2), (None, 3), (None, 4), (None, 4), (5, 5), (None, 5), (6, 6), (7, 7)]
    docs = spark.createDataFrame([(i, texts[k], "xx", "web") for i, k in ids], "doc_id long, text string, lang string, source string")
    want = sorted([(0, 0), (1, 1), (1, 2), (None, 3), (None, 4), (5, 5), (6, 6), (7, 7)], key=lambda x: x[1])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, ""))
        if name != "quality":
            assert sorted(((r["doc_id"], texts.index(r["text"])) for r in docs.collect()), key=lambda x: x[1]) == want, name
        else:
            assert docs.count() == len(ids)


def test_stages_send_texts_to_python_in_small_batches(spark):
    docs = spark.createDataFrame([(1, "some words", "en", "web")], "doc_id long, text string, lang string, source string")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    for name, stage in corpus_pipeline.STAGES:
        if name in ("near_copies", "repeated_passages", "packing"):
            spark.conf.set(setting, "10000")
            stage(spark, docs, "")
            assert int(spark.conf.get(setting)) <= 1000, name
