"""A document quality classifier: regularised quadratic discriminant analysis of document statistics.

Each text becomes a short vector of transformed statistics. Each class is a normal distribution, fitted
from counts, sums and products that Spark adds up over all training rows. Its covariance is shrunk towards
its diagonal, and a document's score is the difference of the two log densities, computed from the
covariances' Cholesky factors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import map_chunks, saved, texts

FEATURES = (
    "words", "word_length", "symbols", "marks", "digits", "capitals", "repeated_words", "repeated_lines", "common_words",
)
_SYMBOLS = b"#*$%&|<>@^~_=+{}[]\\/"
_MARKS = b".,;:!?\"'()-"
_DIGITS = b"0123456789"
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Shares are taken as logarithms, above this one, so that rare and frequent differ by similar steps.
_LEAST_SHARE = 1e-3


def _statistics(text: str | None) -> list[float]:
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    n, size = max(len(words), 1), max(len(data), 1)
    lines = [line for line in data.split(b"\n") if line.strip()]
    share = lambda chars: (len(data) - len(data.translate(None, chars))) / size
    shares = (
        share(_SYMBOLS), share(_MARKS), share(_DIGITS), share(_CAPITALS),
        1 - len(set(words)) / n if words else 0.0,
        1 - len(set(lines)) / len(lines) if lines else 0.0,
        sum(len(word) < 4 for word in words) / n,
    )
    return [np.log1p(len(words)), np.log1p(sum(map(len, words)) / n), *np.log(np.array(shares) + _LEAST_SHARE)]


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``features``, the statistics named in :data:`FEATURES`; null counts as empty text."""
    chunk = lambda rows: {"doc_id": rows["doc_id"], "features": [_statistics(t) for t in rows["text"]]}
    return map_chunks(texts(docs, id_col, text_col), chunk, "doc_id long, features array<double>")


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Two fitted normal distributions; ``factors`` are the inverses of their Cholesky factors."""

    log_odds: float
    means: np.ndarray
    factors: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of ``features``."""
        density = [
            np.log(np.diag(factor)).sum() - 0.5 * (((features - mean) @ factor.T) ** 2).sum(axis=1)
            for mean, factor in zip(self.means, self.factors, strict=True)
        ]
        return 1 / (1 + np.exp(-np.clip(self.log_odds + density[1] - density[0], -500, 500)))


def fit(rows: DataFrame, label: str = "label", shrinkage: float = 0.1) -> QuadraticDiscriminant:
    """Fit the classes from columns ``features`` and ``label`` (0 or 1; rows with other labels are left out).

    One aggregate over all rows; only its sums reach the driver. A class without rows takes the other's
    distribution, and without any rows every score is one half.
    """
    size = len(FEATURES)
    x = [F.col("features")[i] for i in range(size)]
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = rows.where(F.col(label).isin(0, 1)).groupBy(F.col(label).alias("label")).agg(
        F.count("*"), *map(F.sum, x), *(F.sum(x[i] * x[j]) for i, j in pairs)
    )
    classes = {}
    for label_value, n, *found in sums.collect():
        mean = np.array(found[:size]) / n
        products = np.zeros((size, size))
        for (i, j), total in zip(pairs, found[size:], strict=True):
            products[i, j] = products[j, i] = total / n
        classes[label_value] = (n, mean, products - np.outer(mean, mean))
    if not classes:
        classes[1] = (1, np.zeros(size), np.eye(size))
    classes = {k: classes.get(k, classes.get(1 - k)) for k in (0, 1)}
    factors = []
    for _, _, covariance in classes.values():
        spread = np.diag(np.maximum(np.diag(covariance), 0) + 1e-2)
        factors.append(np.linalg.inv(np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * spread + 1e-4 * np.eye(size))))
    log_odds = float(np.log(classes[1][0] / classes[0][0]))
    return QuadraticDiscriminant(log_odds, np.stack([c[1] for c in classes.values()]), np.stack(factors))


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    held_out: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    ``labels`` has the id and a 0/1 label of some documents. Rows for which ``held_out``, a condition on
    ``doc_id``, is true teach nothing. ``score`` is the probability of label 1, also for null and empty
    texts; ``predicted`` is 1 from one half on. Null labels are left out; repeated rows count repeatedly.
    """
    found = saved(document_statistics(docs, id_col, text_col).withColumn("held_out", held_out))
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("label"))
    model = fit(found.where(~F.col("held_out")).join(known, "doc_id"))

    def chunk(rows: dict[str, list]) -> dict[str, object]:
        scores = model.score(np.array(rows["features"], dtype=float))
        return {"doc_id": rows["doc_id"], "held_out": rows["held_out"], "score": scores, "predicted": (scores >= 0.5).astype(int)}

    return map_chunks(found, chunk, "doc_id long, held_out boolean, score double, predicted int")


def good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """The documents that are likelier to have label 1 than 0, with all their columns; learns from all labels."""
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("label"))
    model = fit(document_statistics(docs, id_col, text_col).join(known, "doc_id"))
    place = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([_statistics(text.as_py()) for text in batch.column(place)]).reshape(-1, len(FEATURES))
            yield batch.filter(pa.array(model.score(found) >= 0.5))

    return docs.mapInArrow(keep, docs.schema)
