"""Near-duplicate documents by SimHash fingerprints, found through a hierarchical index in Gray order.

Two documents are linked when their 64-bit fingerprints differ in a few bits only.

1. Equal fingerprints are one entry, named by its smallest document id.
2. Fingerprints that differ in at most d bits agree on one of d + 1 blocks of bits. Each block's values are the
   top nodes of the index: entries that share a masked bit pattern, and that a shuffle brings together. A node
   with too many entries is split again by the bits it doesn't fix yet.
3. Below such a node, entries are sorted by Gray rank, so that neighbours differ in few bits. Runs of neighbours
   get an upper node with the bits that all of them share, runs of nodes another one, up to a single root.
4. The index is joined with itself from the root down. The bits in which two nodes are known to differ add up on
   the way, and a pair of nodes beyond the limit drops out with everything below it. So does a pair whose entries
   are linked already, which keeps large groups of similar entries cheap.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import map_chunks, saved
from tidemark.llm.components import connected_components

BITS = 64
SEED = 42
# Entries below one top node that a task takes as they are; nodes with more are split by further bits.
CROWDED = 1 << 20
# Nodes under an upper node, and pairs of nodes compared at a time.
FAN = 4
PAIRS = 1 << 16
# Word runs hashed at a time: bounds memory for very long texts.
_RUNS = 1 << 16
_FOLD = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit number.

    A bit is set if it is set in over half of the hashes (XXH64) of the text's runs of ``shingle_words`` words,
    repeated runs included. Words lie between ASCII white space, A-Z count as a-z. A text with fewer words is one
    run; one without words has the fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or b"").translate(_FOLD).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    length = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - length + 1], ends[length - 1 :]
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), _RUNS):
        spans = zip(starts[at : at + _RUNS].tolist(), ends[at : at + _RUNS].tolist(), strict=True)
        hashes = np.array([xxh64_intdigest(joined[start:end], SEED) for start, end in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<i8")[0])


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """The place of each 64-bit value in the order of the reflected Gray code."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _levels(groups: np.ndarray, bits: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The nodes of each level, entries first: where its children start, the bits they share, and their values.

    ``groups`` are sorted; nodes never reach across a group. The last level has one node for each group.
    """
    children, shared, pattern = np.arange(len(bits) + 1), np.full(len(bits), ~np.uint64(0)), bits
    levels = [(children, shared, pattern)]
    while len(np.unique(groups)) < len(groups):
        place = np.arange(len(groups)) - np.searchsorted(groups, groups)
        starts = np.flatnonzero(place % FAN == 0)
        every = np.bitwise_and.reduceat(pattern & shared, starts)
        some = np.bitwise_or.reduceat(pattern | ~shared, starts)
        groups, shared = groups[starts], every | ~some
        pattern = every & shared
        levels.append((np.append(starts, len(place)), shared, pattern))
    return levels


def _merge(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of the entries ``a`` and ``b``; ``roots`` names the first entry of each entry's set."""
    while True:
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        if (low == high).all():
            return roots
        np.minimum.at(roots, high, low)
        while (roots[roots] != roots).any():
            roots = roots[roots]


def _together(levels: list, roots: np.ndarray) -> list[np.ndarray]:
    """For each node the set that all its entries are in, or -1 if they are in several."""
    found = [roots]
    for starts, _, _ in levels[1:]:
        low, high = (pick.reduceat(found[-1], starts[:-1]) for pick in (np.minimum, np.maximum))
        found.append(np.where(low == high, low, -1))
    return found


def linked_entries(groups: np.ndarray, bits: np.ndarray, most: int) -> np.ndarray:
    """For each entry the first one of its group that it reaches over links of at most ``most`` different bits.

    Entries come sorted by group, and by Gray rank within it.
    """
    levels = _levels(groups, bits)
    near = np.flatnonzero((groups[1:] == groups[:-1]) & (np.bitwise_count(bits[1:] ^ bits[:-1]) <= most))
    roots = _merge(np.arange(len(bits)), near, near + 1)
    sets = _together(levels, roots)
    top = len(levels) - 1
    every = np.arange(len(levels[top][1]))
    left = [(top, every[at : at + PAIRS], every[at : at + PAIRS]) for at in range(0, len(every), PAIRS)]
    while left:
        level, a, b = left.pop()
        open_ = (sets[level][a] != sets[level][b]) | (sets[level][a] < 0)
        a, b = a[open_], b[open_]
        if level == 0:
            if len(a):
                roots = _merge(roots, a, b)
                sets = _together(levels, roots)
            continue
        starts, (_, shared, pattern) = levels[level][0], levels[level - 1]
        steps = np.arange(FAN)
        a, b = (starts[x, None] + steps for x in (a, b)), (starts[x + 1] for x in (a, b))
        (a, b), (end_a, end_b) = a, b
        fits = (a[:, :, None] < end_a[:, None, None]) & (b[:, None, :] < end_b[:, None, None])
        # A node paired with itself gives each pair of its children once, and no entry paired with itself.
        fits &= (a[:, :, None] < b[:, None, :]) | ((a[:, :, None] == b[:, None, :]) & (level > 1))
        row, of_a, of_b = np.nonzero(fits)
        a, b = a[row, of_a], b[row, of_b]
        different = np.bitwise_count((pattern[a] ^ pattern[b]) & shared[a] & shared[b])
        a, b = a[different <= most], b[different <= most]
        left += [(level - 1, a[at : at + PAIRS], b[at : at + PAIRS]) for at in range(0, len(a), PAIRS)]
    return roots


def _blocks(mask: int, most: int) -> list[int]:
    """``mask`` with one of ``most + 1`` blocks of the bits it doesn't hold yet; none is left out."""
    free = [bit for bit in range(BITS) if not mask >> bit & 1]
    edges = [len(free) * n // (most + 1) for n in range(most + 2)]
    return [mask | sum(1 << bit for bit in free[low:high]) for low, high in zip(edges, edges[1:], strict=False)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _links_below_nodes(most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def links(rows: np.ndarray) -> pa.RecordBatch:
            mask, pattern, bits, node = rows
            change = np.concatenate(([True], (mask[1:] != mask[:-1]) | (pattern[1:] != pattern[:-1])))
            groups = np.cumsum(change)
            order = np.lexsort((gray_rank(bits.view(np.uint64)), groups))
            roots = linked_entries(groups[order], bits[order].view(np.uint64), most)
            node = node[order]
            linked = np.flatnonzero(roots != np.arange(len(roots)))
            return pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[roots[linked]])], ["a", "b"])

        for batch in batches:
            held.append(np.stack([column.to_numpy() for column in batch.columns]))
            if sum(rows.shape[1] for rows in held) < CROWDED // 8:
                continue
            rows = np.concatenate(held, axis=1)
            # The last node may go on in the next batch.
            last = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0))
            if len(last):
                yield links(rows[:, : last[-1] + 1])
                held = [rows[:, last[-1] + 1 :]]
            else:
                held = [rows]
        if held and sum(rows.shape[1] for rows in held):
            yield links(np.concatenate(held, axis=1))

    return run


def _links(entries: DataFrame, most: int, crowded: int) -> DataFrame:
    """Enough links between the nodes of ``entries`` (``node``, ``bits``) to connect all that reach each other.

    Each round splits crowded top nodes by one more block of bits, in every way that keeps a link together. A node
    that leaves few bits open has few entries, so a handful of rounds is enough whatever the table.
    """
    found, masks, rows = [], [0], entries.withColumn("mask", F.lit(0).cast("long"))
    while True:
        blocks = {_signed(mask): [F.lit(_signed(block)) for block in _blocks(mask, most)] for mask in masks}
        finer = F.coalesce(*(F.when(F.col("mask") == mask, F.array(*own)) for mask, own in blocks.items()))
        rows = rows.select(F.explode(finer).alias("mask"), "bits", "node")
        rows = rows.select("mask", F.col("bits").bitwiseAND(F.col("mask")).alias("pattern"), "bits", "node")
        node = ["mask", "pattern"]
        full = saved(rows.groupBy(*node).agg(F.count("*").alias("n")).where(F.col("n") > crowded).select(*node))
        masks = [mask % (1 << BITS) for (mask,) in full.select("mask").distinct().collect()]
        open_bits = BITS - min((mask.bit_count() for mask in masks), default=BITS)
        split = bool(masks) and 1 << open_bits > crowded
        ready = rows.join(full, node, "left_anti") if split else rows
        found.append(ready.repartition(*node).sortWithinPartitions(*node).mapInArrow(_links_below_nodes(most), "a long, b long"))
        if not split:
            break
        rows = saved(rows.join(full, node, "left_semi").select("mask", "bits", "node"))
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links


def similar_fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, most_different: int = 3, crowded: int = CROWDED
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``most_different`` bits are linked; ``component_id`` is the
    smallest id reachable, the document itself included. Null, empty and blank texts have the fingerprint 0 and are
    linked like any other, with each other at least. A document without an id links nothing; it gets the component
    that other documents give its fingerprint, or null. Ids are integers; other columns are ignored.
    """

    def chunk(rows: dict[str, list]) -> dict[str, object]:
        return {"doc_id": rows["doc_id"], "bits": [fingerprint(text, shingle_words) for text in rows["text"]]}

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    signed = saved(map_chunks(rows, chunk, "doc_id long, bits long"))
    entries = saved(signed.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("node")))
    groups = connected_components(_links(entries, most_different, crowded))
    # Kept apart from the join below, so that Spark can split a fingerprint that very many documents have.
    named = saved(entries.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id")))
    return signed.join(named, "bits", "left").select("doc_id", _hexadecimal("bits").alias("fingerprint"), "component_id")


def _hexadecimal(bits: str) -> Column:
    return F.lpad(F.lower(F.hex(bits)), BITS // 4, "0")
