"""Exact nearest neighbours by cosine, as a block matrix join with quantised products.

Queries and candidates are packed into blocks. For each pair of blocks, one product of 8-bit matrices gives
every cosine up to a known error. Only candidates that can still be among the nearest within that error are
computed again from the original vectors, and heaps keep the best of each query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Numbers in a block, and queries whose heaps a task holds at a time.
BLOCK_VALUES = 1 << 19
HELD = 50_000


def _blocks(rows: DataFrame) -> DataFrame:
    """Pack the rows (``vec_id``, ``vector``) of each partition into blocks of one vector length."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[int, np.ndarray]]] = {}
        give = lambda size, own: pa.RecordBatch.from_pydict({
            "size": pa.array([size], pa.int32()),
            "ids": [np.array([i for i, _ in own], np.int64).tobytes()],
            "vectors": [np.stack([v for _, v in own]).tobytes()],
        })
        for batch in batches:
            for i, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                values = vector.values.to_numpy()
                held.setdefault(len(values), []).append((i, values))
                if len(held[len(values)]) * len(values) >= BLOCK_VALUES:
                    yield give(len(values), held.pop(len(values)))
        for size, own in held.items():
            yield give(size, own)

    return rows.mapInArrow(pack, "size int, ids binary, vectors binary")


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as 8-bit integers, the scale of each, and the length of what rounding lost."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    whole = np.rint(unit / scale).astype(np.int8)
    return whole, scale[:, 0], np.linalg.norm(unit - whole * scale, axis=1)


def cosines(vector: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Cosines in double precision, summed in one order whatever the block, so that equal vectors tie."""
    scale = np.sqrt((vector * vector).sum()) * np.sqrt((others * others).sum(axis=1))
    return (others * vector).sum(axis=1) / scale


def _tile(queries: tuple, candidates: tuple, count: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the ids and cosines of the candidates that may be among its ``count`` nearest."""
    (query_ids, query_vectors, query_whole, query_scale, query_lost), (ids, vectors, whole, scale, lost) = queries, candidates
    # Products of 8-bit integers add up exactly in single precision as long as vectors have up to 1,040 numbers.
    kind = np.float32 if vectors.shape[1] <= 1040 else np.float64
    other = np.ascontiguousarray(whole.T, kind)
    for at in range(0, len(query_ids), 256):
        near = (query_whole[at : at + 256].astype(kind) @ other) * query_scale[at : at + 256, None] * scale
        error = query_lost[at : at + 256, None] + (1 + query_lost[at : at + 256, None]) * lost + 1e-5
        sure = near - error
        for row, query in enumerate(query_ids[at : at + 256]):
            sure[row, ids == query] = -np.inf
        if len(ids) > count:
            least = np.partition(sure, len(ids) - count, axis=1)[:, len(ids) - count]
        else:
            least = np.full(len(sure), -np.inf)
        for row, query in enumerate(query_ids[at : at + 256]):
            left = np.flatnonzero((near[row] + error[row] >= least[row]) & (ids != query))
            yield int(query), ids[left], cosines(query_vectors[at + row], vectors[left])


def nearest(vectors: DataFrame, is_query: Column, count: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``count`` nearest other vectors of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``is_query`` is a condition on the table's columns. Nearest is largest cosine in double precision, ties going to the smaller id. Vectors that are
    null, empty or zero, or hold null or non-finite numbers take no part, and vectors are only compared with
    those of the same length. Rows that repeat an id count once. Every candidate block meets every query
    block in one of many partitions; each side is read and packed once.
    """
    values = F.col("vector")
    sound = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(values, lambda v: v != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks"))
    rows = rows.where(sound).dropDuplicates(["vec_id"])
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidates = _blocks(rows.select("vec_id", "vector")).withColumn("part", (F.monotonically_increasing_id() + F.spark_partition_id()) % parts)
    queries = _blocks(rows.where("asks").select("vec_id", "vector").coalesce(max(1, parts // 8))).select(
        F.col("size"), F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"),
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list[tuple[float, int]]] = {}

        def give() -> pa.RecordBatch:
            found = [(query, -i, score) for query, heap in heaps.items() for score, i in heap]
            heaps.clear()
            query, i, score = zip(*found, strict=True) if found else ((), (), ())
            return pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(i, pa.int64()), pa.array(score, pa.float64())], ["query_id", "vec_id", "score"])

        def load(ids: bytes, data: bytes, size: int) -> tuple:
            own = np.frombuffer(data).reshape(-1, size)
            return np.frombuffer(ids, np.int64), own, *quantised(own)

        for batch in batches:
            for row in range(batch.num_rows):
                size, ids, data, query_ids, query_data = (batch.column(n)[row].as_py() for n in ("size", "ids", "vectors", "query_ids", "query_vectors"))
                for query, others, scores in _tile(load(query_ids, query_data, size), load(ids, data, size), count):
                    merged = heaps.get(query, []) + list(zip(scores.tolist(), (-others).tolist(), strict=True))
                    heaps[query] = heapq.nlargest(count, merged)
                if len(heaps) >= HELD:
                    yield give()
        yield give()

    found = candidates.join(queries, ["size", "part"]).mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
