import os

import pytest

# Made up for these tests: odd texts that every operator must take.
ODD = [None, "", " \n\t ", "one", "Ünï cödé ▁ 🙂", "a\u0000b", "word " * 30_000, "same same same\n" * 20]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, text, ["en", None, "de"][i % 3], ["a", None][i % 2], 7, "x") for i, text in enumerate(ODD * 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score int, bucket string").cache()


@pytest.fixture(scope="session")
def docs(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))


@pytest.fixture(scope="session")
def labels(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "labels.parquet"))
