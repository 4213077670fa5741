"""Remove passages that occur elsewhere: runs of words, hashed and matched across all documents.

A run starts at every sentence and reaches as far as it takes to hold a given number of words, and another
ends at every sentence, so each repeated passage of at least that length is covered by repeated runs up to
its last sentence. Passages that start or end inside a sentence are found by further runs, which start where
the words themselves say (winnowing), so that equal stretches have them at equal places. The first document
that holds a run, by id, keeps it, once; all other words that lie in a repeated run go.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import map_chunks, saved, texts
from tidemark.llm.hashing import landmarks, prefix_hashes, span_hashes, word_hashes

_SPACE = " \t\n\v\f\r"
_END = re.compile(rf"[.!?]+\s+|\n[{_SPACE}]*")
_WORD = re.compile(rf"[{_SPACE}]*[^{_SPACE}]+[{_SPACE}]*")


def sentences(text: str) -> list[str]:
    """The sentences of a text with the space that follows them; joined, they are the text.

    Space at the start belongs to the first sentence, so each has a word unless the text has none.
    """
    found, at = [], 0
    for match in _END.finditer(text, len(text) - len(text.lstrip(_SPACE))):
        found.append(text[at : match.end()])
        at = match.end()
    return [*found, text[at:]] if at < len(text) else found


class _Runs(NamedTuple):
    """A text's sentences, the word at which each starts (and the last ends), and its runs by word.

    A run counts as repeated within its text if it starts at least ``apart`` words after an equal one.
    """

    sentences: list[str]
    ends: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    apart: np.ndarray
    hashes: np.ndarray


def _runs(texts_: list[str | None], words: int, stretch: int) -> list[_Runs]:
    """The runs of each text: those that start or end with a sentence, and one or more in any ``stretch`` words."""
    split = [sentences(text or "") for text in texts_]
    hashes, counts = word_hashes([sentence for own in split for sentence in own])
    found, sentence_at, word_at = [], 0, 0
    for own in split:
        ends = np.concatenate(([0], np.cumsum(counts[sentence_at : sentence_at + len(own)])))
        forward = np.searchsorted(ends, ends[:-1] + words)
        backward = np.searchsorted(ends, ends[1:] - words, side="right") - 1
        sums = prefix_hashes(hashes[word_at : word_at + ends[-1]])
        each = np.arange(max(0, ends[-1] - words + 1))
        inside = landmarks(span_hashes(sums, each, each + words), stretch - words + 1)
        starts = np.concatenate((ends[:-1][forward <= len(own)], ends[backward[backward >= 0]], inside))
        stops = np.concatenate((ends[forward[forward <= len(own)]], ends[1:][backward >= 0], inside + words))
        apart = np.repeat([1, words], [len(starts) - len(inside), len(inside)])
        found.append(_Runs(own, ends, starts, stops, apart, span_hashes(sums, starts, stops)))
        sentence_at, word_at = sentence_at + len(own), word_at + int(ends[-1])
    return found


def _without(runs: _Runs, elsewhere: list[int]) -> tuple[str, int]:
    """The text without the words of repeated runs, and how many sentences are gone altogether.

    A run is repeated if an earlier document holds it, or this one does further up.
    """
    gone = np.isin(runs.hashes, np.array(elsewhere, np.int64).view(np.uint64))
    _, first, group = np.unique(runs.hashes[(order := np.argsort(runs.starts, kind="stable"))], return_index=True, return_inverse=True)
    gone[order] |= runs.starts[order] - runs.starts[order][first][group] >= runs.apart[order]
    cover = np.zeros(runs.ends[-1] + 1, np.int64)
    np.add.at(cover, runs.starts[gone], 1)
    np.add.at(cover, runs.stops[gone], -1)
    cover = np.cumsum(cover) > 0
    kept, removed = [], 0
    for sentence, start, end in zip(runs.sentences, runs.ends[:-1], runs.ends[1:], strict=True):
        lost = int(cover[start:end].sum())
        if not lost:
            kept.append(sentence)
        elif lost < end - start:
            kept += [word for word, out in zip(_WORD.findall(sentence), cover[start:end], strict=True) if not out]
        else:
            removed += 1
    return "".join(kept), removed


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 30, keep: Sequence[str] = (), stretch: int = 50
) -> DataFrame:
    """Every document without its repeated passages: ``doc_id``, ``text``, ``n_sentences``, ``n_removed``.

    ``keep`` names further columns of text or numbers to return as they are; other columns are ignored.

    Passages of at least ``words`` words in whole sentences count, compared word by word without regard to
    the case of A-Z, and so does any ``stretch`` of words, wherever it starts. Of a passage that starts or
    ends inside a sentence, up to ``stretch - words`` words can stay at that end. ``n_removed`` counts the
    sentences of which nothing is left.
    Texts stay as they are otherwise, null and empty ones included; a text that holds nothing else becomes
    empty. Ids are integers; rows without one stay as they are and count for no other. Rows that repeat an id and its text each lose the same words.
    """
    whole = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"), *keep)
    docs = texts(docs, id_col, text_col)

    def hashed(rows: dict[str, list]) -> dict[str, object]:
        own = [np.unique(run.hashes).view(np.int64) for run in _runs(rows["text"], words, stretch)]
        return {"doc_id": np.repeat(np.array(rows["doc_id"], np.int64), list(map(len, own))), "run": np.concatenate(own)}

    runs = map_chunks(docs.where("doc_id is not null"), hashed, "doc_id long, run long")
    first = runs.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first != last")
    later = runs.join(first.drop("last"), "run").where("doc_id != first")
    later = saved(later.groupBy("doc_id").agg(F.collect_set("run").alias("elsewhere")))

    def cleaned(rows: dict[str, list]) -> dict[str, object]:
        found = _runs(rows["text"], words, stretch)
        kept = [
            (text, 0) if doc_id is None else _without(own, elsewhere or [])
            for doc_id, text, own, elsewhere in zip(rows["doc_id"], rows["text"], found, rows["elsewhere"], strict=True)
        ]
        return {
            **rows,
            "text": [None if text is None else left for text, (left, _) in zip(rows["text"], kept, strict=True)],
            "n_sentences": [len(own.sentences) for own in found],
            "n_removed": [removed for _, removed in kept],
        }

    kept = "".join(f", `{name}` {whole.schema[name].dataType.simpleString()}" for name in keep)
    schema = f"doc_id long, text string{kept}, n_sentences int, n_removed int"
    return map_chunks(whole.join(later, "doc_id", "left"), cleaned, schema)
