"""Near-duplicate documents by MinHash bands, odd sketches and an exact check.

Two documents are linked when their sets of word shingles have at least the given Jaccard similarity.

1. Each set gets MinHash samples. Bands of samples name the buckets in which similar sets meet, and all
   samples are folded into a parity bitmap (an odd sketch): the more samples differ, the more bits of the
   exclusive or of two bitmaps are set.
2. Documents with the same set are one node, named by their smallest id.
3. In every bucket, nodes are compared with two leaders rather than with each other, so a bucket of n
   copies costs 2n comparisons. The groups found so are merged. Where a bucket still holds different groups, a
   second pass compares its nodes with those that share one of their rarest shingles: similar sets must, while
   pages that have only a template in common don't. It passes on only pairs that are links.
4. Sketches that differ too much drop a pair; the rest are confirmed on the full sets.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import map_chunks, saved, texts
from tidemark.llm.components import connected_components
from tidemark.llm.hashing import mix, shingle_sets

BANDS, ROWS = 32, 4
SAMPLES = BANDS * ROWS
SKETCH_BITS = 512
# Counters that tell frequent shingles from rare ones, each for all shingles whose hash ends alike. The driver holds them.
COUNTERS = 1 << 18
# Shingles sampled at a time: bounds memory for very long texts.
_COLUMNS = 4096


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest of the shingles' values under each of :data:`SAMPLES` hash functions."""
    seeds = mix(np.arange(1, 2 * SAMPLES + 1, dtype=np.uint64)).astype(np.uint32)
    factors, shifts = seeds[:SAMPLES, None] | np.uint32(1), seeds[SAMPLES:, None]
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(SAMPLES, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(values), _COLUMNS):
        np.minimum(low, (values[at : at + _COLUMNS] * factors + shifts).min(axis=1), out=low)
    return low


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Fold each row of MinHash samples into a bitmap of the positions that an odd number of samples hit."""
    n, k = samples.shape
    position = mix(samples.astype(np.uint64) * np.uint64(k) + np.arange(k, dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    position = position.astype(np.int64) + np.arange(n)[:, None] * SKETCH_BITS
    hits = np.bincount(position.ravel(), minlength=n * SKETCH_BITS).reshape(n, SKETCH_BITS) & 1
    return np.packbits(hits.astype(np.uint8), axis=1).view(np.int64)


def estimated_similarity(different_bits: float) -> float:
    """The Jaccard similarity that a number of different sketch bits speaks for."""
    share = min(2 * different_bits / SKETCH_BITS, 1 - 1e-9)
    return 1 + SKETCH_BITS / (4 * SAMPLES) * float(np.log(1 - share))


def most_different_bits(similarity: float) -> int:
    """Different bits beyond which a pair can't have ``similarity``: six standard deviations from it."""
    least = similarity - 6 * (similarity * (1 - similarity) / SAMPLES + 1 / (8 * SAMPLES)) ** 0.5
    return max((n for n in range(SKETCH_BITS // 2) if estimated_similarity(n) >= least), default=0)


def _signatures(shingle_words: int):
    def chunk(rows: dict[str, list]) -> dict[str, object]:
        sets = shingle_sets(rows["text"], shingle_words)
        samples = np.stack([minhashes(s) for s in sets])
        bands = mix(samples.astype(np.uint64).reshape(len(sets), BANDS, ROWS)[:, :, 0] + np.arange(BANDS, dtype=np.uint64))
        for row in range(1, ROWS):
            bands = mix(bands + samples.reshape(len(sets), BANDS, ROWS)[:, :, row])
        with np.errstate(over="ignore"):
            first = [int(mix(s).sum(dtype=np.uint64).astype(np.int64)) for s in sets]
            second = [int(mix(~s).sum(dtype=np.uint64).astype(np.int64)) for s in sets]
        return {
            "doc_id": rows["doc_id"],
            "n_shingles": [len(s) for s in sets],
            "key_1": first,
            "key_2": second,
            "bands": list(bands.view(np.int64)),
            "sketch": list(odd_sketches(samples)),
        }

    return chunk


def _sets(shingle_words: int):
    def chunk(rows: dict[str, list]) -> dict[str, object]:
        sets = shingle_sets(rows["text"], shingle_words)
        return {"node": rows["doc_id"], "shingles": [s.view(np.int64) for s in sets]}

    return chunk


def _different_bits(a: str, b: str) -> Column:
    words = range(SKETCH_BITS // 64)
    return reduce(lambda x, y: x + y, (F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in words))


def _enough(both: Column, a: Column, b: Column, similarity: float) -> Column:
    """Whether sets of sizes ``a`` and ``b`` that share ``both`` elements are similar."""
    return 100 * both >= round(100 * similarity) * (a + b - both)


def _mixed(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` occurs in more than one group."""
    ends = rows.groupBy(key).agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return rows.join(ends.where("low != high").select(key), key)


def rarest(shingles: np.ndarray, counts: np.ndarray, similarity: float) -> np.ndarray:
    """The rarest shingles of a set, rarest first: so many that any two similar sets have one in common.

    All sets order their shingles alike, by ``counts`` and then by hash. Similar sets share at least ``shared``
    shingles, so the first of them comes early enough in both. Wrong counts cost time, not links.
    """
    shared = -(-round(100 * similarity) * len(shingles) // 100)
    return shingles[np.lexsort((shingles, counts[shingles & (COUNTERS - 1)]))[: len(shingles) - shared + 1]]


def _rare_shingles(sets: DataFrame, similarity: float) -> DataFrame:
    """The rarest shingles of each set: ``node``, ``component``, ``n`` (its size), ``shingle``, ``at`` (its place)."""
    found = sets.select(F.explode("shingles").alias("shingle"))
    found = found.groupBy(F.col("shingle").bitwiseAND(COUNTERS - 1).alias("ending")).count().toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["ending"].to_numpy()] = found["count"].to_numpy()

    def chunk(rows: dict[str, list]) -> dict[str, object]:
        own = [rarest(np.array(s, np.int64), counts, similarity) for s in rows["shingles"]]
        sizes = list(map(len, own))
        return {
            "node": np.repeat(np.array(rows["node"], np.int64), sizes),
            "component": np.repeat(np.array(rows["component"], np.int64), sizes),
            "n": np.repeat([len(s) for s in rows["shingles"]], sizes),
            "shingle": np.concatenate(own),
            "at": np.concatenate([np.arange(n) for n in sizes]),
        }

    return map_chunks(sets, chunk, "node long, component long, n long, shingle long, at long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """One row per document id: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id reachable through links, the document itself included; ``kept``
    marks that document. A text with fewer words than a shingle is one shingle. Null, empty and blank texts
    have no shingle and are linked with nothing. Ids are integers, not null; rows that repeat an id and its
    text count once. Other columns are ignored.
    """
    docs = texts(docs, id_col, text_col)
    schema = "doc_id long, n_shingles long, key_1 long, key_2 long, bands array<long>, sketch array<long>"
    signed = saved(map_chunks(docs, _signatures(shingle_words), schema).dropDuplicates(["doc_id"]))
    filled = signed.where("n_shingles > 0")
    same = ["key_1", "key_2", "n_shingles"]
    first = filled.groupBy(*same).agg(F.min("doc_id").alias("node"))
    members = saved(filled.select("doc_id", *same).join(first, same).select("doc_id", "node"))
    alone = members.where("doc_id = node").select("node")
    nodes = saved(
        signed.withColumnRenamed("doc_id", "node").join(alone, "node", "left_semi").select("node", "bands", "sketch")
    )

    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    buckets = saved(buckets.join(shared, "bucket"))
    met = buckets.select("node").distinct()
    sketches = nodes.join(met, "node", "left_semi").select("node", "sketch")
    sets = saved(
        map_chunks(
            docs.join(met, docs["doc_id"] == met["node"], "left_semi").dropDuplicates(["doc_id"]),
            _sets(shingle_words),
            "node long, shingles array<long>",
        )
    )

    def links(pairs: DataFrame) -> DataFrame:
        """The pairs that are similar enough, by sketch and then by full set."""
        pairs = pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        for side in "ab":
            pairs = pairs.join(sketches.select(F.col("node").alias(side), F.col("sketch").alias(f"sketch_{side}")), side)
        close = pairs.where(_different_bits("sketch_a", "sketch_b") <= most_different_bits(similarity)).select("a", "b")
        for side in "ab":
            close = close.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"set_{side}")), side)
        both = F.size(F.array_intersect("set_a", "set_b"))
        return close.where(_enough(both, F.size("set_a"), F.size("set_b"), similarity)).select("a", "b")

    leaders = buckets.groupBy("bucket").agg(F.array(F.min("node"), F.min_by("node", F.xxhash64("node", "bucket"))).alias("b"))
    edges = saved(links(buckets.join(leaders, "bucket").select(F.col("node").alias("a"), F.explode("b").alias("b"))))
    groups = connected_components(edges)
    grouped = buckets.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = saved(sets.join(_mixed(grouped, "bucket").select("node", "component").distinct(), "node"))
    rare = _mixed(saved(_rare_shingles(apart, similarity)), "shingle").join(sketches, "node")
    other = rare.select("shingle", *(F.col(c).alias(f"{c}_b") for c in ("node", "component", "n", "at", "sketch")))
    # From the first rare shingle that two sets share, they share no more than what follows it.
    follow = F.least(F.col("n") - F.col("at"), F.col("n_b") - F.col("at_b"))
    rest = rare.join(
        other,
        (rare["shingle"] == other["shingle"])
        & (F.col("component") < F.col("component_b"))
        & _enough(follow, F.col("n"), F.col("n_b"), similarity)
        & (_different_bits("sketch", "sketch_b") <= most_different_bits(similarity)),
    )
    edges = edges.unionByName(links(rest.select(F.col("node").alias("a"), F.col("node_b").alias("b"))))
    groups = connected_components(edges)

    return (
        signed.select("doc_id", "n_shingles")
        .join(members, "doc_id", "left")
        .join(groups, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
