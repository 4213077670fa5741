"""Vectorised hashes of words and of runs of words, for use inside tasks.

A word is a run of characters outside space and ``\\t\\n\\v\\f\\r``; letters A-Z count as a-z.
Hashes depend on the text alone, so every task and every run agrees on them.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np

# Bytes hashed at a time: bounds the memory of a task whatever the length of a text.
BLOCK = 1 << 17
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_FOLD = bytes.maketrans(
    string.ascii_uppercase.encode() + b"\t\n\v\f\r", string.ascii_lowercase.encode() + b" " * 5
)
_powers = {"step": np.ones(1, np.uint64), "back": np.ones(1, np.uint64)}


def _power(kind: str, base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        factors = np.full(max(n, BLOCK + 1), base, np.uint64)
        factors[0] = 1
        _powers[kind] = np.multiply.accumulate(factors)
    return _powers[kind][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that similar values get unrelated hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _blocks(data: bytes) -> Iterator[bytes]:
    """Pieces of about :data:`BLOCK` bytes that end where a word ends."""
    at = 0
    while at < len(data):
        end = at + BLOCK
        if end < len(data):
            cut = data.rfind(b" ", at, end)
            end = cut if cut > at else data.find(b" ", end)
            end = len(data) if end < 0 else end
        yield data[at:end]
        at = end


def _hash_block(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, and where it starts."""
    values = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], values == 32, [True]))))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values + np.uint64(1)) * _power("step", _STEP, len(values)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _power("back", _BACK, len(values))[starts]
    return mix(hashes ^ (ends - starts).astype(np.uint64)), starts


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of all texts in order, and each text's number of words."""
    folded = [(t or "").encode("utf-8", "surrogatepass").translate(_FOLD) for t in texts]
    hashes, counts, at = [np.empty(0, np.uint64)], np.zeros(len(texts), np.int64), 0
    while at < len(folded):
        if len(folded[at]) > BLOCK:
            parts = [_hash_block(block)[0] for block in _blocks(folded[at])]
            hashes += parts
            counts[at] = sum(map(len, parts))
            at += 1
            continue
        stop, size = at, 0
        while stop < len(folded) and size + len(folded[stop]) < BLOCK:
            size += len(folded[stop]) + 1
            stop += 1
        stop = max(stop, at + 1)
        found, starts = _hash_block(b" ".join(folded[at:stop]))
        hashes.append(found)
        ends = np.cumsum([len(t) + 1 for t in folded[at:stop]])
        counts[at:stop] = np.diff(np.searchsorted(starts, ends), prepend=0)
        at = stop
    return np.concatenate(hashes), counts


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words."""
    n = max(0, len(words) - length + 1)
    total = np.full(n, np.uint64(length))
    for k in range(length):
        total = mix(total + words[k : k + n])
    return total


def shingle_sets(texts: list[str | None], length: int) -> list[np.ndarray]:
    """Each text's sorted distinct runs of ``length`` words; a shorter text is one run, an empty one none."""
    words, counts = word_hashes(texts)
    runs = run_hashes(words, length)
    sets, at = [], 0
    for n in counts:
        own = runs[at : at + n - length + 1] if n >= length else run_hashes(words[at : at + n], int(n)) if n else runs[:0]
        sets.append(np.unique(own))
        at += n
    return sets


def prefix_hashes(words: np.ndarray) -> np.ndarray:
    """Sums over the first 0, 1, 2, ... word hashes, from which :func:`span_hashes` gets that of any run."""
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _power("step", _STEP, len(words)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each run of words from ``starts`` up to ``ends``, wherever it lies in the text."""
    back = _power("back", _BACK, len(sums))[starts]
    return mix((sums[ends] - sums[starts]) * back ^ (ends - starts).astype(np.uint64))


def landmarks(hashes: np.ndarray, reach: int) -> np.ndarray:
    """Positions of the smallest hash in every stretch of ``reach``: equal stretches have them at equal places."""
    if len(hashes) < reach:
        return np.empty(0, np.int64)
    edge = np.zeros(reach - 1, np.uint64)
    lowest = np.concatenate((edge, _sliding(np.minimum, hashes, reach), edge))
    return np.flatnonzero(_sliding(np.maximum, lowest, reach) == hashes)


def _sliding(pick: np.ufunc, values: np.ndarray, reach: int) -> np.ndarray:
    """``pick`` over every stretch of ``reach`` values, by doubling."""
    width = 1
    while 2 * width <= reach:
        values, width = pick(values[:-width], values[width:]), 2 * width
    return pick(values[: len(values) - (reach - width)], values[reach - width :])
