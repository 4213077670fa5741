"""Toxicity by multiple-instance learning: documents have labels, sentences get scores.

A sentence is toxic with a probability that depends on its words, and a document is toxic if any sentence
is (noisy-or). Training fits the word weights so that the documents' probabilities match their labels; the
sentence scores then show where the offence lies.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import map_chunks, saved, texts

_SENTENCE = re.compile(r"(?<=[.!?])\s+|\n")
_WORD = re.compile(r"\w+")
# Besides whole words, their first letters count, so that new endings of a known stem are recognised.
STEMS = (4, 5, 6, 7)
# Words whose terms a task keeps at hand.
REMEMBERED = 200_000


def terms(words: Iterable[str]) -> set[str]:
    """The words and their stems (marked by a trailing dash)."""
    found = set(words)
    return found | {f"{word[:n]}-" for word in found for n in STEMS if len(word) > n}


def _document_counts(rows: DataFrame, name: str) -> DataFrame:
    """In how many documents each term occurs: ``term`` and ``name``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals: Counter[str] = Counter()
            for text in batch.column(0).to_pylist():
                totals.update(terms(_WORD.findall((text or "").lower())))
            yield pa.RecordBatch.from_pydict({"term": pa.array(totals, pa.string()), "n": pa.array(totals.values(), pa.int64())})

    return rows.select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias(name))


def vocabulary(rows: DataFrame, size: int = 4096, least: int = 4) -> list[str]:
    """The terms that tell toxic documents from others, by document counts over ``rows`` (``text``, ``label``).

    A term must occur in ``least`` toxic documents and be ten times as frequent there. The ``size`` most
    frequent of those are taken.
    """
    documents = {label: n for label, n in rows.groupBy("label").count().collect()}
    odds = documents.get(1, 1) / max(documents.get(0, 1), 1)
    toxic = _document_counts(rows.where("label = 1"), "toxic").where(F.col("toxic") >= least)
    both = toxic.join(_document_counts(rows.where("label = 0"), "clean"), "term", "left").fillna(0, ["clean"])
    telling = both.where(F.col("toxic") >= 10 * odds * (F.col("clean") + 0.5))
    return sorted(row.term for row in telling.orderBy(F.desc("toxic"), "term").select("term").limit(size).collect())


class SentenceModel:
    """Weights of terms; a sentence's score is a logistic function of their sum."""

    def __init__(self, known: list[str], weights: np.ndarray, bias: float):
        self.index, self.weights, self.bias = {term: i for i, term in enumerate(known)}, weights, bias
        self.seen: dict[str, list[int]] = {}

    def numbers(self, words: Iterable[str]) -> set[int]:
        """The numbers of the known terms among ``words``; frequent words are looked up once."""
        found: set[int] = set()
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
        for word in words:
            own = self.seen.get(word)
            if own is None:
                own = self.seen[word] = [self.index[term] for term in terms([word]) if term in self.index]
            if own:
                found.update(own)
        return found

    def instances(self, text: str | None) -> list[tuple[str, list[int]]]:
        """The sentences that hold known terms, with the terms' numbers."""
        text = text or ""
        if not self.numbers(set(_WORD.findall(text.lower()))):
            return []
        found = ((s.strip(), sorted(self.numbers(_WORD.findall(s.lower())))) for s in _SENTENCE.split(text))
        return [(sentence, own) for sentence, own in found if own]

    def score(self, own: list[int]) -> float:
        return float(1 / (1 + np.exp(-(self.bias + self.weights[own].sum()))))


def train(bags: list[list[list[int]]], labels: np.ndarray, shares: np.ndarray, size: int, steps: int = 300, rate: float = 0.1, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Fit term weights and bias to document labels through the noisy-or of sentence scores (Adam).

    ``shares`` says how much each document counts.
    """
    sentence = np.array([i for i, s in enumerate(s for bag in bags for s in bag) for _ in s], dtype=np.int64)
    term = np.array([t for bag in bags for s in bag for t in s], dtype=np.int64)
    bag_of = np.repeat(np.arange(len(bags)), [len(bag) for bag in bags])
    weights = np.append(np.ones(size), -2.0)
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        z = weights[-1] + np.bincount(sentence, weights[term], minlength=len(bag_of))
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean = np.exp(np.bincount(bag_of, np.log1p(-np.minimum(p, 1 - 1e-9)), minlength=len(bags)))
        toxic = np.clip(1 - clean, 1e-9, 1)
        # Derivative of the log-likelihood by each sentence's logit.
        slope = shares[bag_of] * p * np.where(labels[bag_of] == 1, (clean / toxic)[bag_of], -1.0)
        gradient = np.append(np.bincount(term, slope[sentence], minlength=size), slope.sum()) / max(shares.sum(), 1)
        gradient[:-1] -= decay * weights[:-1]
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        weights += rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def fit(rows: DataFrame, shares: dict[int, float]) -> SentenceModel:
    """Fit a model to ``text`` and ``label``; what the driver gets is, for each row, the known terms by sentence.

    A row counts as ``shares`` says for its label.
    """
    known = vocabulary(rows)
    blank = SentenceModel(known, np.zeros(len(known)), 0.0)

    def chunk(part: dict[str, list]) -> dict[str, object]:
        return {"label": part["label"], "bag": [[own for _, own in blank.instances(text)] for text in part["text"]]}

    bags = map_chunks(rows.select("text", "label"), chunk, "label int, bag array<array<int>>").where(F.size("bag") > 0)
    found = sorted((row.label, row.bag) for row in bags.collect())
    weights, bias = train([bag for _, bag in found], np.array([label for label, _ in found]), np.array([shares[label] for label, _ in found]), len(known))
    return SentenceModel(known, weights, bias)


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", threshold: float = 0.7,
    sample: int = 10_000,
) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score``, ``predicted`` and ``sentences``.

    ``labels`` has the id and a 0/1 label of some documents; null labels are left out, as are rows for
    which ``held_out``, a condition on ``doc_id``, is true. Of each label, at most ``sample`` documents are
    used for training, drawn by a hash of their ids; they count as much as all documents of the label, so that scores
    don't depend on how many were drawn. ``predicted`` is 1 from ``threshold`` on, and
    ``sentences`` lists the sentences that reach it, with their scores. Null and empty texts, and those
    without a known term, score 0.
    """
    docs = texts(docs, id_col, text_col)
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    known = known.where(~held_out)
    shares = {label: max(n / sample, 1.0) for label, n in known.groupBy("label").count().collect()}
    drawn = [known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id")).limit(sample) for label in (0, 1)]
    model = fit(saved(docs.join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id").select("text", "label")), shares)
    # Plain values, which tasks can read without this package; each makes its model from them once.
    shared = docs.sparkSession.sparkContext.broadcast((list(model.index), model.weights, model.bias))
    made: list[SentenceModel] = []

    def chunk(rows: dict[str, list]) -> dict[str, object]:
        if not made:
            made.append(SentenceModel(*shared.value))
        found = [[(s, made[0].score(own)) for s, own in made[0].instances(text)] for text in rows["text"]]
        scores = np.array([1 - np.prod([1 - p for _, p in own]) for own in found], dtype=float)
        return {
            "doc_id": rows["doc_id"],
            "held_out": rows["held_out"],
            "score": scores,
            "predicted": (scores >= threshold).astype(int),
            "sentences": [[{"sentence": s, "score": p} for s, p in own if p >= threshold] for own in found],
        }

    schema = "doc_id long, held_out boolean, score double, predicted int, sentences array<struct<sentence: string, score: double>>"
    return map_chunks(docs.withColumn("held_out", held_out), chunk, schema)
