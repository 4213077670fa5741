"""From crawled documents to training tokens.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. All but the last return the columns of
``documents``. :func:`run` writes each stage's result and gives it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import jobs, mixing, near_duplicates, passages, pieces, quality
from tidemark.session import checkpointed as saved
from tidemark.session import work_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that a classifier trained on the table ``labels`` takes for junk."""
    return quality.good_documents(docs.select(*COLUMNS), spark.read.parquet(f"{data_dir}/labels.parquet"))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one row of those that repeat an id and its text.

    Documents without an id can't be named in a group; of them, only those with equal texts become one.
    """
    named = docs.where("doc_id is not null")
    others = near_duplicates.near_duplicates(named).where("not kept").select("doc_id")
    repeated = saved(named.groupBy("doc_id").count().where("count > 1").select("doc_id").join(others, "doc_id", "left_anti"))
    # Only texts that may be repeated are grouped; all others pass by.
    once = named.join(others.unionByName(repeated), "doc_id", "left_anti")
    again = named.join(repeated, "doc_id", "left_semi").unionByName(docs.where("doc_id is null"))
    again = again.groupBy("doc_id", "text").agg(F.min(F.struct("lang", "source", "n_chars")).alias("rest"))
    return once.select(*COLUMNS).unionByName(again.select("doc_id", "text", "rest.*"))


def no_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that an earlier document has, and documents of which nothing is left."""
    found = passages.remove_repeated_passages(docs, keep=("lang", "source"))
    left = found.where("n_removed = 0 or n_removed < n_sentences")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to their target weights; documents of small sources come twice."""
    found = mixing.mix_sources(docs, jobs.document_size(), jobs.draw_weight(), keep=("text", "lang", "source", "n_chars"))
    return found.where("copies > 0").select(*COLUMNS, F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy")


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each document, with the place in the text that each piece comes from."""
    return pieces.encode_documents(docs, jobs.tokenizer_model())


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicates", one_of_each),
    ("repeated passages", no_repeated_passages),
    ("source mix", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; intermediate results go to the shared work folder."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
