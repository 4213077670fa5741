"""Hard negatives for training embeddings: vectors of another label that are almost as near as a positive.

The search goes through R-trees packed by Sort-Tile-Recursive (STR).

1. Rows are packed into blocks. A block is cut into tiles of equal size along one coordinate after the other; each
   tile is a leaf with its minimum bounding box, and groups of leaves have larger boxes up to the block's own.
2. A box bounds every coordinate, so it gives an interval for the inner product with an anchor.
3. Every anchor block meets every candidate block. For each anchor, a queue takes the box with the highest bound
   first, and leaves out boxes outside all score windows or strictly below the worst result kept so far.
4. The first search finds each anchor's positives. Their scores set the windows of the second one.

Coordinates are rounded down to whole steps, so that inner products are exact and every run gives the same ties.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import saved

# Numbers in a block, rows in a leaf, boxes under a larger one, and anchors whose results a task holds at a time.
BLOCK_VALUES = 1 << 17
LEAF, FAN = 128, 8
HELD = 50_000
_PACKED = "size int, ids binary, labels binary, vectors binary, windows binary"


def tile_order(vectors: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """The order in which every ``leaf`` consecutive rows are one tile; the widest coordinates are cut first."""
    coordinates = np.argsort(-vectors.std(axis=0), kind="stable").tolist()

    def cut(rows: np.ndarray, depth: int) -> list[np.ndarray]:
        tiles = math.ceil(len(rows) / leaf)
        if tiles <= 1 or depth == len(coordinates):
            return [rows]
        slabs = math.ceil(tiles ** (1 / (len(coordinates) - depth)))
        rows = rows[np.argsort(vectors[rows, coordinates[depth]], kind="stable")]
        step = leaf * math.ceil(tiles / slabs)
        return [part for at in range(0, len(rows), step) for part in cut(rows[at : at + step], depth + 1)]

    return np.concatenate(cut(np.arange(len(vectors)), 0))


class Boxes:
    """The R-tree of a block whose rows are in tile order: leaves first, the root last."""

    def __init__(self, vectors: np.ndarray):
        starts = np.arange(0, len(vectors), LEAF)
        low, high = np.minimum.reduceat(vectors, starts), np.maximum.reduceat(vectors, starts)
        lows, highs, self.children = [low], [high], [range(0)] * len(starts)
        self.leaves, first = len(starts), 0
        while len(low) > 1:
            starts = np.arange(0, len(low), FAN)
            self.children += [range(first + at, first + min(at + FAN, len(low))) for at in starts.tolist()]
            first += len(low)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            lows.append(low)
            highs.append(high)
        self.low, self.high = np.concatenate(lows).T, np.concatenate(highs).T

    def products(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest inner product that each anchor can have with a vector in each box."""
        above, below = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return above @ self.low + below @ self.high, above @ self.high + below @ self.low


def _pack(rows: DataFrame) -> DataFrame:
    """Blocks of one vector length from rows of ``vec_id``, ``label``, ``vector`` and ``windows`` in a fixed order."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple]] = {}

        def give(own: list[tuple]) -> pa.RecordBatch:
            ids, labels, vectors, windows = zip(*own, strict=True)
            vectors = np.stack(vectors)
            order = tile_order(vectors)
            # Anchors can have fewer positives than others: empty windows fill the gap.
            most = max(map(len, windows))
            filled = np.array([[*w, *[(np.inf, -np.inf)] * (most - len(w))] for w in windows], float)
            columns = np.array(ids, np.int64), np.array(labels, np.int64), vectors, filled
            data = [pa.array([column[order].tobytes()], pa.binary()) for column in columns]
            return pa.RecordBatch.from_arrays([pa.array([vectors.shape[1]], pa.int32()), *data], ["size", "ids", "labels", "vectors", "windows"])

        for batch in batches:
            ids, labels, vectors, windows = (batch.column(n) for n in range(4))
            for i, label, vector, own in zip(ids.to_pylist(), labels.to_pylist(), vectors, windows.to_pylist(), strict=True):
                values = vector.values.to_numpy()
                block = held.setdefault(len(values), [])
                block.append((i, label, values, [(w["low"], w["high"]) for w in own]))
                if len(block) * len(values) >= BLOCK_VALUES:
                    yield give(held.pop(len(values)))
        for block in held.values():
            yield give(block)

    return rows.select("vec_id", "label", "vector", "windows").mapInArrow(pack, _PACKED)


class _Kept:
    """The best ``count`` results of an anchor in each of its windows."""

    def __init__(self, windows: np.ndarray, count: int):
        self.count, self.windows = count, windows.tolist()
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in self.windows]
        self.least = [low for low, _ in self.windows]

    def useful(self, low: float, high: float) -> bool:
        """Whether scores from ``low`` to ``high`` can add to any window; those equal to its worst result can."""
        return any(high >= least and low <= top for least, (_, top) in zip(self.least, self.windows, strict=True))

    def add(self, score: float, vec_id: int) -> None:
        for n, (heap, (low, high)) in enumerate(zip(self.heaps, self.windows, strict=True)):
            if low <= score <= high:
                if len(heap) < self.count:
                    heapq.heappush(heap, (score, -vec_id))
                else:
                    heapq.heappushpop(heap, (score, -vec_id))
                if len(heap) == self.count:
                    self.least[n] = heap[0][0]


def _search_block(kept: _Kept, anchor: tuple, lows: list[float], highs: list[float], boxes: Boxes, block: tuple, same_label: bool) -> None:
    """Best-first search of one block for one anchor."""
    (anchor_id, label, vector), (ids, labels, vectors) = anchor, block
    root = len(boxes.children) - 1
    queue = [(-highs[root], root)]
    while queue:
        high, node = heapq.heappop(queue)
        if -high < min(kept.least):
            return
        if not kept.useful(lows[node], -high):
            continue
        if node >= boxes.leaves:
            for child in boxes.children[node]:
                if kept.useful(lows[child], highs[child]):
                    heapq.heappush(queue, (-highs[child], child))
            continue
        rows = slice(node * LEAF, (node + 1) * LEAF)
        scores = vectors[rows] @ vector
        fits = (scores >= min(kept.least)) & ((labels[rows] == label) == same_label) & (ids[rows] != anchor_id)
        for row in np.flatnonzero(fits).tolist():
            kept.add(float(scores[row]), int(ids[rows][row]))


def _search(candidates: DataFrame, anchors: DataFrame, count: int, same_label: bool) -> DataFrame:
    """The best ``count`` candidates in each window of each anchor: ``anchor_id``, ``window``, ``vec_id``, ``score``, ``rank``.

    Anchor and candidate blocks meet in the cells of a grid; with fewer anchors than candidates, it has more columns
    than rows, so that neither side is copied much.
    """
    parts = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    down = max(1, math.isqrt(parts // 50))
    across = max(1, parts // down)
    place = (F.monotonically_increasing_id() + F.spark_partition_id()).alias("place")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = candidates.select("*", place, every(down).alias("row")).withColumn("cell", F.col("row") * across + F.col("place") % across)
    names = {name: f"anchor_{name}" for name in ("ids", "labels", "vectors", "windows")}
    right = anchors.withColumnsRenamed(names).select("*", place, every(across).alias("column"))
    right = right.withColumn("cell", F.col("place") % down * across + F.col("column"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, _Kept] = {}
        latest: tuple = (None, None, None)

        def give() -> pa.RecordBatch:
            rows = [(a, n, -i, score) for a, kept in found.items() for n, heap in enumerate(kept.heaps) for score, i in heap]
            found.clear()
            columns = zip(*rows, strict=True) if rows else ((),) * 4
            kinds = pa.int64(), pa.int32(), pa.int64(), pa.float64()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["anchor_id", "window", "vec_id", "score"])

        for batch in batches:
            for n in range(batch.num_rows):
                row = {name: batch.column(name)[n].as_py() for name in batch.schema.names}
                if row["ids"] != latest[0]:
                    vectors = np.frombuffer(row["vectors"]).reshape(-1, row["size"])
                    block = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64), vectors
                    latest = row["ids"], block, Boxes(vectors)
                _, block, boxes = latest
                ids, labels = (np.frombuffer(row[name], np.int64) for name in ("anchor_ids", "anchor_labels"))
                vectors = np.frombuffer(row["anchor_vectors"]).reshape(-1, row["size"])
                windows = np.frombuffer(row["anchor_windows"]).reshape(len(ids), -1, 2)
                lows, highs = boxes.products(vectors)
                for n_anchor, anchor_id in enumerate(ids.tolist()):
                    kept = found.get(anchor_id) or found.setdefault(anchor_id, _Kept(windows[n_anchor], count))
                    if kept.useful(lows[n_anchor, -1], highs[n_anchor, -1]):
                        anchor = anchor_id, labels[n_anchor], vectors[n_anchor]
                        _search_block(kept, anchor, lows[n_anchor].tolist(), highs[n_anchor].tolist(), boxes, block, same_label)
                if len(found) >= HELD:
                    yield give()
        yield give()

    columns = ["size", "ids", "labels", "vectors", *names.values()]
    met = left.drop("windows", "place", "row").join(right.drop("place", "column"), ["size", "cell"]).select(*columns)
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    found = met.mapInArrow(run, "anchor_id long, window int, vec_id long, score double")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _share_of(score: str, percent: int, up: bool) -> Column:
    """``percent`` of a whole score, rounded to a whole number without leaving whole numbers."""
    times = F.col(score) * (-percent if up else percent)
    floor = ((times - F.pmod(times, F.lit(100))) / 100).cast("double")
    return -floor if up else floor


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    steps: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Negatives for each anchor and positive: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    A score is the inner product with the anchor, in which each coordinate counts as ``floor(steps * x)``. An
    anchor's positives are its ``positives`` highest other rows of the same label. Its negatives for a positive are the
    ``negatives`` highest rows of other labels whose score lies within the two percentages ``window`` of the
    positive's. Ties go to the smaller id; where there are fewer, all are returned. ``is_anchor`` is a condition on the
    table's columns. Rows with a null id or label, or whose vector is null, empty or holds null or non-finite numbers,
    take no part; vectors are only compared with those of the same length. Of rows that repeat an id, the one with the
    smallest label and vector counts. Scores beyond 2^53 are rounded. Other columns are ignored.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks"),
    )
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size("vector") > 0)
    rows = rows.where(sound & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "asks")).alias("row")).select("vec_id", "row.*")
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * steps).cast("double")))
    # In a fixed order, so that a task that runs again packs the same blocks.
    rows = saved(rows.sortWithinPartitions("label", F.col("vector")[0], "vec_id"))

    every = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    candidates = saved(_pack(rows.withColumn("windows", every)))
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    anchors = rows.where("asks")
    asking = saved(_pack(anchors.withColumn("windows", every).coalesce(max(1, parts // 8))))
    near = _search(candidates, asking, positives, same_label=True)
    near = saved(near.select("anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").cast("long").alias("positive_score")))

    low, high = (_share_of("positive_score", percent, up) for percent, up in zip(window, (True, False), strict=True))
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(F.struct("place", low.alias("low"), high.alias("high")))).alias("windows"))
    anchors = anchors.join(windows, "vec_id").sortWithinPartitions("vec_id")
    asking = saved(_pack(anchors.coalesce(max(1, parts // 8))))
    found = _search(candidates, asking, negatives, same_label=False).withColumn("place", F.col("window") + 1)
    return near.join(found, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").cast("long").alias("negative_score")
    )
