"""Format conversations as token sequences with a loss mask.

Each part of a turn is encoded by itself and joined by reserved ids, which no text can produce. Control
strings that occur in a text are escaped as well, so that the format also survives as plain text.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import map_chunks

# The usual split of byte-level BPE: contractions, letters, numbers, other characters, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The tokenizer fails on much longer runs of white space, so they are encoded in parts of this length.
SPACES = re.compile(r"(\s{100000})")
START, BODY, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escape(text: str) -> str:
    """Break up whatever could be read as the start of a control string; :func:`unescape` restores it."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class Template:
    """The encoding with its reserved ids, which follow those of the vocabulary."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.start, self.body, self.end = (max(table.values()) + n for n in (1, 2, 3))
        self.names = {self.start: START, self.body: BODY, self.end: END}

    def encode(self, text: str) -> list[int]:
        return [i for part in SPACES.split(text) if part for i in self.encoding.encode_ordinary(part)]

    def turn(self, role: str, text: str, learn: bool) -> tuple[np.ndarray, np.ndarray]:
        """A turn's ids, and for each whether it counts towards the loss: the text's do if ``learn``."""
        head, content = self.encode(escape(role)), self.encode(escape(text))
        ids = np.array([self.start, *head, self.body, *content, self.end], np.int32)
        steps = np.zeros(len(ids) + 1, np.int8)
        if learn:
            steps[len(head) + 2] += 1
            steps[len(head) + 2 + len(content)] -= 1
        return ids, np.cumsum(steps[:-1]).astype(bool)

    def text(self, ids: np.ndarray) -> str:
        """What ids without reserved ones stand for."""
        return self.encoding.decode_bytes(ids.tolist()).decode("utf-8", "surrogatepass")


@lru_cache(maxsize=2)
def template(ranks: bytes) -> Template:
    """The template of a vocabulary, made once per Python process."""
    return Template(ranks)


def format_turns(conversations: DataFrame, ranks: bytes, learn_from: str = "assistant") -> DataFrame:
    """Every turn as tokens: ``conv_id``, ``turn``, ``ids`` and ``mask``.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``ranks`` is the content of a byte-level
    BPE rank file. A conversation is its turns' ids one after the other, in the order of ``turn`` and, where
    that is equal or null (first), of the ids. Null roles and texts are empty; repeated rows stay.
    """

    def chunk(rows: dict[str, list]) -> dict[str, object]:
        own = template(ranks)
        turns = [own.turn(role or "", text or "", role == learn_from) for role, text in zip(rows["role"], rows["text"], strict=True)]
        return {"conv_id": rows["conv_id"], "turn": rows["turn"], "ids": [t[0] for t in turns], "mask": [t[1] for t in turns]}

    columns = conversations.select("conv_id", "turn", F.col("role").cast("string"), F.col("text").cast("string"))
    return map_chunks(columns, chunk, "conv_id long, turn long, ids array<int>, mask array<boolean>")


class _Reader:
    """Reads one conversation back, turn by turn, keeping only running digests."""

    def __init__(self, conv_id: int):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, own: Template, ids: np.ndarray, mask: np.ndarray) -> None:
        body = int(np.flatnonzero(ids == own.body)[0])
        role, text, learned = own.text(ids[1:body]), own.text(ids[body + 1 : -1]), unescape(own.text(ids[mask]))
        self.turns += 1
        self.chars += len(START) + len(role) + len(BODY) + len(text) + len(END)
        self.loss_chars += len(learned)
        self.all.update(f"{unescape(role)}\n{unescape(text)}\n".encode("utf-8", "surrogatepass"))
        self.loss.update(learned.encode("utf-8", "surrogatepass"))

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def read_back(turns: DataFrame, ranks: bytes) -> DataFrame:
    """Read formatted conversations back from their tokens and sum each one up.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role and text, a line feed after each), ``loss_chars``
    and ``loss_sha256`` (of the text under the mask) and ``formatted_chars``. A conversation streams through
    one task turn by turn, so its length takes time but no memory.
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, now = template(ranks), None
        give = lambda rows: pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=[part.split()[0] for part in schema.split(", ")])
        for batch in batches:
            done = []
            for conv_id, ids, mask in zip(*(batch.column(name) for name in ("conv_id", "ids", "mask")), strict=True):
                if now is None or now.conv_id != conv_id.as_py():
                    done += [now.row()] if now else []
                    now = _Reader(conv_id.as_py())
                now.add(own, ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False))
            if done:
                yield give(done)
        if now:
            yield give([now.row()])

    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "ids").mapInArrow(run, schema)
