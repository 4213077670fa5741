"""Stretches of a text that repeat a few words over and over, found with an enhanced suffix array.

A run of period q is a stretch of consecutive words in which words q apart are equal, as long as it gets. Its last
square (two equal halves of q words) is followed by another word than its first half, so the two halves start
suffixes that share exactly q words. Such a pair meets at one boundary of the suffix array: the longest common
prefix (LCP) there is q, and the pair lies on either side of it within the LCP interval.

1. Doubling gives the suffix array, its inverse (ISA) and, for every power of two, ranks of the stretches of that
   many words, which tell at once whether two stretches are equal.
2. For each boundary, the suffixes on the smaller side are tested: is ``ISA[i + q]`` or ``ISA[i - q]`` on the other
   side? This finds all last squares in O(n log n) tests, from arrays alone; no tree is built.
3. Each square is rotated to the left as long as it stays one. Squares that end up as the same stretch are one run,
   with the smallest period among them.

The texts of a chunk share one suffix array, in which words of different texts always differ.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import map_chunks

# Words that share a suffix array, unless a single text has more, and suffixes tested at a time.
WORDS = 1 << 18
TESTS = 1 << 20


def _ranks(words: np.ndarray) -> list[np.ndarray]:
    """For 1, 2, 4, ... words from each position: the place of their stretch in sorted order, equal ones sharing it.

    Ends with the ranks of whole suffixes, the inverse suffix array. The last word must occur once.
    """
    order = np.argsort(words, kind="stable")
    fresh = np.concatenate(([True], words[order][1:] != words[order][:-1]))
    rank = np.empty(len(words), np.int32)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(len(words)), 0))
    levels, width = [rank], 1
    # Only stretches that occur several times need a further word; two of them never reach past the end.
    open_ = np.flatnonzero(np.bincount(rank, minlength=len(words))[rank] > 1)
    while len(open_):
        key = rank[open_].astype(np.int64) * len(words) + rank[open_ + width]
        open_, key = (x[np.argsort(key, kind="stable")] for x in (open_, key))
        old, place = rank[open_], np.arange(len(open_))
        group = np.maximum.accumulate(np.where(np.concatenate(([True], old[1:] != old[:-1])), place, 0))
        same = np.maximum.accumulate(np.where(np.concatenate(([True], key[1:] != key[:-1])), place, 0))
        rank = rank.copy()
        rank[open_] = old + (same - group)
        levels.append(rank)
        width *= 2
        open_ = open_[np.bincount(same, minlength=len(open_))[same] > 1]
    return levels


def _shared(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words in a row are equal from ``a`` and from ``b`` on, or going back from before them."""
    total = np.zeros(len(a), np.int64)
    for power in range(len(levels) - 1, -1, -1):
        step, rank = 1 << power, levels[power]
        x, y = (a - total - step, b - total - step) if back else (a + total, b + total)
        fits = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < len(rank))
        total += step * (fits & (rank[np.where(fits, x, 0)] == rank[np.where(fits, y, 0)]))
    return total


def _smaller_before(values: np.ndarray, or_equal: bool) -> np.ndarray:
    """For each value above 0 the nearest earlier position with a smaller (``or_equal``: or equal) one, or -1."""
    zeros = np.concatenate(([-1], np.flatnonzero(values == 0), [len(values)]))
    longest = int(np.diff(zeros).max())
    tables, width = [values], 1
    while width < longest:
        last = tables[-1]
        tables.append(np.concatenate((last[:width], np.minimum(last[width:], last[:-width]))))
        width *= 2
    at = np.arange(len(values)) - 1
    # tables[k][i] is the lowest of the 2^k values up to i: skip stretches without a smaller value, the longest first.
    for power in range(len(tables) - 1, -1, -1):
        low = tables[power][np.maximum(at, 0)]
        skip = (at >= 0) & ((low > values) if or_equal else (low >= values))
        at = np.where(skip, np.maximum(at - (1 << power), -1), at)
    return at


def word_runs(words: np.ndarray, least_words: int = 6, least_repeats: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run of at least ``least_repeats`` periods and ``least_words`` words.

    ``words`` are numbers; the last one must occur once. Runs come sorted by start, then period.
    """
    levels = _ranks(words)
    isa = levels[-1]
    suffixes = np.empty(len(isa), np.int64)
    suffixes[isa] = np.arange(len(isa))
    lcp = np.zeros(len(isa), np.int32)
    # Suffixes next to each other share words only if their first ones are equal.
    near = np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]]) + 1
    lcp[near] = _shared(levels, suffixes[near - 1], suffixes[near])
    low = _smaller_before(lcp, or_equal=True)
    high = len(lcp) - 1 - _smaller_before(lcp[::-1], or_equal=False)[::-1]
    # Boundary k parts the suffixes at low[k] .. k - 1 from those at k .. high[k] - 1.
    left, right = near - low[near], high[near] - near
    sizes = np.minimum(left, right)
    first = np.where(left <= right, low[near], near)
    squares: list[tuple[np.ndarray, np.ndarray]] = []
    cuts = np.searchsorted(np.cumsum(sizes), np.arange(TESTS, sizes.sum() + TESTS, TESTS), side="right")
    at = 0
    for cut in [*cuts.tolist(), len(near)]:
        part = slice(at, max(at, cut))
        at = max(at, cut)
        n = sizes[part]
        boundary = np.repeat(np.arange(len(near))[part], n)
        offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        here = suffixes[first[boundary] + offset]
        depth = lcp[near[boundary]]
        is_left = left[boundary] <= right[boundary]
        other = np.where(is_left, near[boundary], low[near[boundary]]), np.where(is_left, high[near[boundary]], near[boundary])
        for there in (here + depth, here - depth):
            inside = (there >= 0) & (there < len(isa))
            rank = isa[np.where(inside, there, 0)]
            found = inside & (rank >= other[0]) & (rank < other[1])
            squares.append((np.minimum(here, there)[found], depth[found]))
    start, period = (np.concatenate(x) for x in zip(*squares, strict=True))
    end = start + 2 * period
    start = start - _shared(levels, start, start + period, back=True)
    long = end - start >= np.maximum(least_words, least_repeats * period)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, length, period = start[new], (end - start)[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _chunk(least_words: int, least_repeats: int):
    def search(texts: list[list[bytes]]) -> list[tuple[list[dict], str, int]]:
        """Runs and remaining text of each text, given as words."""
        sizes = np.array([len(words) for words in texts], np.int64)
        starts = np.concatenate(([0], np.cumsum(sizes + 1)))
        numbers = np.empty(starts[-1], np.int64)
        fresh = count()
        for at, words in zip(starts, texts, strict=False):
            # Numbers start anew with each text, and so does the one that ends it.
            known = defaultdict(fresh.__next__)
            numbers[at : at + len(words)] = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
            numbers[at + len(words)] = next(fresh)
        start, length, period = word_runs(numbers, least_words, least_repeats)
        marks = np.zeros(len(numbers) + 1, np.int64)
        np.add.at(marks, start + period, 1)
        np.add.at(marks, start + length, -1)
        kept = np.cumsum(marks)[:-1] == 0
        bounds, out = np.searchsorted(start, starts), []
        for i, words in enumerate(texts):
            own = slice(bounds[i], bounds[i + 1])
            if own.start < own.stop:
                words = [word for word, keep in zip(words, kept[starts[i] :].tolist(), strict=False) if keep]
            runs = zip((start[own] - starts[i]).tolist(), length[own].tolist(), period[own].tolist(), strict=True)
            runs = [{"start": s, "length": n, "period": p} for s, n, p in runs]
            out.append((runs, b" ".join(words).decode("utf-8", "replace"), int(sizes[i])))
        return out

    def chunk(rows: dict[str, list]) -> dict[str, object]:
        found, held, size = [], [], 0
        for text in rows["text"]:
            held.append((text or b"").split())
            size += len(held[-1])
            if size >= WORDS:
                found += search(held)
                held, size = [], 0
        if held:
            found += search(held)
        runs, left, sizes = zip(*found, strict=True)
        return {"doc_id": rows["doc_id"], "n_words": sizes, "runs": runs, "text": left}

    return chunk


def collapse_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 6, least_repeats: int = 4
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``runs`` and ``text`` with each run cut to one period.

    ``runs`` has ``start`` (word number from 0), ``length`` and ``period`` of every run of at least
    ``least_repeats`` periods and ``least_words`` words, by start and then period. A word goes if it lies behind the
    first period of any run; those left are joined by one space. Words lie between ASCII white space and are compared
    exactly. Null, empty and blank texts have no run and an empty text. Ids may be null or repeat; other columns are
    ignored. Memory in a task follows its longest text.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    runs = "array<struct<start: long, length: long, period: long>>"
    return map_chunks(rows, _chunk(least_words, least_repeats), f"doc_id long, n_words long, runs {runs}, text string")


def run_digests(found: DataFrame) -> DataFrame:
    """What :func:`collapse_runs` found, in few columns that tell whether anything changed between two versions.

    ``doc_id``, ``n_runs``; ``start``, ``length``, ``period`` and ``exponent_milli`` (a thousand times the number of
    periods, rounded down) of the longest run, the first and then the one of smallest period if several are as long,
    null without a run; the SHA-256 of all runs as lines ``start,length,period``, and that of the remaining text.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    start, length, period = -F.col("longest.start"), F.col("longest.length"), -F.col("longest.period")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
