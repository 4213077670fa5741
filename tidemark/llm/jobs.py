"""The operators of this package applied to the tables of a data folder, with production settings.

Each job takes ``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet`` and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import language, mixing, near_duplicates, neighbours, outliers, passages, pieces, quality, simhash, toxicity
from tidemark.llm.common import in_share

TOKENIZER = "piece_bpe_32k.model"


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder``, by default that of the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), "rb") as file:
        return file.read()


def document_size() -> Column:
    """A document's number of words."""
    return F.size(outliers.words_of(F.coalesce(F.col("text"), F.lit(""))))


def draw_weight() -> Column:
    """What a document weighs in the mix: less the more symbols its text has, and no less than a tenth."""
    symbols = F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(r"[#*$%&|<>]"))
    return F.greatest(F.lit(0.1), 1 - 10 * symbols / F.greatest(F.length("text"), F.lit(1)))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near-duplicates of each other: at least 80 % of their runs of four words are shared."""
    return near_duplicates.near_duplicates(_read(spark, data_dir, "documents"), shingle_words=4)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learnt from two thirds of the labels."""
    docs, labels = _read(spark, data_dir, "documents"), _read(spark, data_dir, "labels")
    return quality.quality_scores(docs, labels, in_share(F.col("doc_id"), 3, 1))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass simple rules and are no outliers among their language and source."""
    return outliers.rule_filter(_read(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs sources 3, 1, 2 in turn and is half as large again."""
    return mixing.mix_sources(_read(spark, data_dir, "documents"), document_size(), draw_weight())


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again; digests tell whether anything changed between runs.

    ``n_bytes`` is how much of the text the pieces cover, ``offsets_hash`` a hash of where each one starts.
    """
    encoded = pieces.encode_documents(_read(spark, data_dir, "documents"), tokenizer_model(), decode=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.element_at("offsets", -1).alias("n_bytes"),
        F.xxhash64("offsets").alias("offsets_hash"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, for judging an embedding."""
    return neighbours.nearest(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has as well."""
    return passages.remove_repeated_passages(_read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language by its letters, learnt from three quarters of the documents that name theirs."""
    return language.languages(_read(spark, data_dir, "documents"), in_share(F.col("doc_id"), 4, 2))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, and its offending sentences, learnt from two thirds of the labels."""
    docs, labels = _read(spark, data_dir, "documents"), _read(spark, data_dir, "labels")
    return toxicity.toxicity_scores(docs, labels, in_share(F.col("doc_id"), 3, 1))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have the same or almost the same SimHash fingerprint: a quick look for copies with small edits."""
    return simhash.similar_fingerprints(_read(spark, data_dir, "documents"))
