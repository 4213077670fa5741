"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import map_chunks, texts

ORDERS = (1, 2, 3)
HASH_BITS = 14
# Characters turned into n-grams at a time: bounds the memory of a task whatever the length of a text.
_PIECE = 1 << 17
_SPACE = np.uint64(ord(" "))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _letters(text: str) -> np.ndarray:
    """The lower-cased text as code points, ASCII characters that are no letters blanked, between two spaces."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    return np.where((codes < 128) & ((codes < ord("a")) | (codes > ord("z"))), _SPACE, codes)


def _grams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The buckets of all character n-grams, a piece at a time, and the number of the text that each comes from."""
    held, size = [], 0
    for number, text in enumerate(texts):
        codes = _letters(text)
        # Pieces of a long text overlap by an n-gram less one; each n-gram belongs to the piece that it starts in.
        for at in range(0, len(codes), _PIECE):
            part, last = codes[at : at + _PIECE + ORDERS[-1] - 1], at + _PIECE >= len(codes)
            for order in ORDERS:
                n = len(part) - order + 1 if last else _PIECE
                code = np.full(max(n, 0), np.uint64(order))
                for k in range(order):
                    code = (code + part[k : k + len(code)]) * _STEP
                held.append((number, (code >> np.uint64(64 - HASH_BITS)).astype(np.int64)))
            size += len(part)
            if size >= _PIECE:
                yield _joined(held)
                held, size = [], 0
    if held:
        yield _joined(held)


def _joined(held: list[tuple[int, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    numbers, grams = zip(*held, strict=True)
    return np.concatenate(grams), np.repeat(numbers, [len(g) for g in grams])


def log_likelihoods(texts: list[str], table: np.ndarray) -> np.ndarray:
    """For each text the sum of its n-grams' rows in ``table``, which has a column per language."""
    total = np.zeros((len(texts), table.shape[1]))
    for grams, numbers in _grams(texts):
        # Equal n-grams of a text are counted first: a sparse matrix of texts by buckets, times the table.
        cells, counts = np.unique(numbers << HASH_BITS | grams, return_counts=True)
        rows, columns = cells >> HASH_BITS, cells & (1 << HASH_BITS) - 1
        starts = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
        total[rows[starts]] += np.add.reduceat(table[columns] * counts[:, None], starts)
    return total


def fit(docs: DataFrame, text_col: str = "text", label_col: str = "lang", smoothing: float = 0.5) -> tuple[list[str], np.ndarray]:
    """The languages and the logarithm of each n-gram bucket's probability in each of them.

    All rows with a text and a language count. Each task sends one vector of counts per language, whose
    size is fixed, and Spark adds them up.
    """
    size = 1 << HASH_BITS

    def count(batches):
        import pyarrow as pa

        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, labels = (column.to_pylist() for column in batch.columns)
            for label in set(labels):
                for grams, _ in _grams([text for text, own in zip(texts, labels, strict=True) if own == label]):
                    totals[label] = totals.get(label, 0) + np.bincount(grams, minlength=size)
        for label, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"label": pa.repeat(label, len(used)), "bucket": used, "n": total[used].astype(np.int64)})

    rows = docs.select(F.col(text_col).cast("string").alias("text"), F.col(label_col).cast("string").alias("label")).dropna()
    sums = rows.mapInArrow(count, "label string, bucket long, n long").groupBy("label", "bucket").agg(F.sum("n").alias("n"))
    packed = sums.groupBy("label").agg(F.collect_list("bucket").alias("bucket"), F.collect_list("n").alias("n")).orderBy("label")
    names, logs = [], []
    for label, buckets, n in packed.collect():
        total = np.full(size, smoothing)
        total[buckets] += n
        names.append(label)
        logs.append(np.log(total / total.sum()))
    return names, np.array(logs).reshape(len(names), size)


def languages(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang") -> DataFrame:
    """Name every text's language: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``.

    Learns from the documents that have a text and a language and for which ``held_out``, a condition on
    ``doc_id``, is false. ``score`` is the probability of the named language. A text that is null or has
    no letter is ``und`` with score 0, as is every text when there is nothing to learn from.
    """
    own = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(label_col).alias("lang"))
    names, logs = fit(own.where(~held_out))
    table = np.ascontiguousarray(logs.T)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def chunk(rows: dict[str, list]) -> dict[str, object]:
        found = [("und", 0.0)] * len(rows["text"])
        told = [i for i, text in enumerate(rows["text"]) if names and text and any(map(str.isalpha, text))]
        total = log_likelihoods([rows["text"][i] for i in told], shared.value)
        for i, own in zip(told, total, strict=True):
            best = int(own.argmax())
            found[i] = names[best], float(1 / np.exp(own - own[best]).sum())
        return {"doc_id": rows["doc_id"], "held_out": rows["held_out"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}

    marked = texts(docs, id_col, text_col).withColumn("held_out", held_out)
    return map_chunks(marked, chunk, "doc_id long, held_out boolean, lang_pred string, score double")
