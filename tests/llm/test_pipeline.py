"""The stages in a row, and their results on each other."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, data_root, docs):
    folder = os.path.join(data_root, "sf0.01")
    rows, before = docs, docs.count()
    for _, stage in corpus_pipeline.STAGES[:3]:
        rows = stage(spark, rows, folder).cache()
        assert tuple(rows.columns) == corpus_pipeline.COLUMNS
        assert 0.7 * before < rows.count() <= before
    assert rows.where(F.col("n_chars") != F.length("text")).count() == 0
    mixed = corpus_pipeline.mixed(spark, rows, folder)
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] == 2
    assert corpus_pipeline.tokens(spark, mixed, folder).count() == mixed.count()


def test_repeated_rows_count_once(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(i, f"{text} {i} " * (i + 1), "en", "ab"[i % 2], 1) for i in range(4)] + [(9, "nine " * 8, "en", "a", 1)] * 30
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    once = corpus_pipeline.one_of_each(spark, docs, "")
    assert once.where("doc_id = 9").count() == 1
    mixed = corpus_pipeline.mixed(spark, docs, "")
    assert tuple(mixed.columns) == corpus_pipeline.COLUMNS
    assert mixed.where("doc_id = 9").count() <= 2 * 30


def test_documents_without_an_id_stay(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text, "en", "a", 1), (2, text, "en", "a", 1), (None, text, "en", "a", 1), (None, f"{text}. {text}", "en", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    once = corpus_pipeline.one_of_each(spark, docs, "")
    found = corpus_pipeline.no_repeated_passages(spark, once, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == [(0, text), (0, f"{text}. {text}"), (1, text)]


def test_odd_documents_pass_every_stage(spark, data_root, odd_docs):
    folder = os.path.join(data_root, "sf0.01")
    for docs in (odd_docs.withColumn("n_chars", F.length("text").cast("long")), odd_docs.limit(0).withColumn("n_chars", F.lit(0).cast("long"))):
        rows, empty = docs.select(*corpus_pipeline.COLUMNS), docs.isEmpty()
        for _, stage in corpus_pipeline.STAGES:
            found = stage(spark, rows, folder)
            assert found.isEmpty() or not empty
