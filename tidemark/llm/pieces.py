"""SentencePiece encoding that keeps track of where in the text each piece comes from.

The model's compiled character map is applied here, longest match first, and each normalised byte remembers
its source. The library cuts that normalised text into pieces, without normalising it again; the pieces'
lengths then lead back to spans of the original bytes.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from tidemark.llm.common import map_chunks, texts

_SPACE = "▁".encode()


class Normaliser:
    """A model's text normalisation, with the source of every byte."""

    def __init__(self, spec):
        self.spec, blob = spec, spec.precompiled_charsmap
        size = int.from_bytes(blob[:4], "little")
        # The map is a double-array trie, then the replacements, each ended by a zero byte.
        self.units, self.replacements = np.frombuffer(blob[4 : 4 + size], "<u4").tolist(), blob[4 + size :]

    @staticmethod
    def _offset(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)

    def longest(self, data: bytes, at: int) -> tuple[int, bytes]:
        """The longest mapped prefix at a position, or else the next character: its length and replacement."""
        place, found = self._offset(self.units[0]) if self.units else 0, None
        for end in range(at, len(data) if self.units else at):
            place ^= data[end]
            unit = self.units[place]
            if unit & 0x800000FF != data[end]:
                break
            place ^= self._offset(unit)
            if unit >> 8 & 1:
                found = end + 1 - at, self.units[place] & 0x7FFFFFFF
        if found:
            length, start = found
            return length, self.replacements[start : self.replacements.index(b"\0", start)]
        length = 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
        return length, data[at : at + length]

    def __call__(self, data: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised bytes, and for each of them and the end the position it comes from."""
        spec = self.spec
        if not data:
            return b"", np.zeros(1, np.int64)
        if not self.units and not spec.remove_extra_whitespaces and spec.escape_whitespaces:
            widths = np.where(np.frombuffer(data, np.uint8) == 32, len(_SPACE), 1)
            source = np.repeat(np.arange(len(data)), widths)
            head = _SPACE if spec.add_dummy_prefix else b""
            return head + data.replace(b" ", _SPACE), np.concatenate((np.zeros(len(head), np.int64), source, [len(data)]))
        space = _SPACE if spec.escape_whitespaces else b" "
        parts, sources, at, after_space = [], [], 0, spec.remove_extra_whitespaces
        while at < len(data):
            length, new = self.longest(data, at)
            new = new.lstrip(b" ") if after_space else new
            if new:
                if not parts and spec.add_dummy_prefix:
                    new = b" " + new
                for byte in new:
                    parts.append(space if byte == 32 else bytes([byte]))
                    sources.append(at)
                after_space = spec.remove_extra_whitespaces and new.endswith(b" ")
            at += length
        while spec.remove_extra_whitespaces and parts and parts[-1] == space:
            parts.pop()
            at = sources.pop()
        if not parts:
            return b"", np.zeros(1, np.int64)
        return b"".join(parts), np.append(np.repeat(np.array(sources, np.int64), list(map(len, parts))), at)


class Encoder:
    """Texts to ids and source offsets, and back."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.normalise = Normaliser(proto.normalizer_spec)
        plain = sentencepiece_model_pb2.ModelProto.FromString(model)
        plain.normalizer_spec.precompiled_charsmap = b""
        for step in ("add_dummy_prefix", "remove_extra_whitespaces", "escape_whitespaces"):
            setattr(plain.normalizer_spec, step, False)
        self.cutter = sentencepiece.SentencePieceProcessor(model_proto=plain.SerializeToString())
        byte = sentencepiece_model_pb2.ModelProto.SentencePiece.BYTE
        self.widths = np.array([1 if p.type == byte else len(p.piece.encode()) for p in proto.pieces])

    def encode(self, texts_: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Each text's ids, and one offset more: piece i covers the bytes from offset i up to offset i + 1."""
        results = []
        normal = [self.normalise(text.encode("utf-8", "replace")) for text in texts_]
        for (data, sources), found in zip(normal, self.cutter.encode([data for data, _ in normal], num_threads=1), strict=True):
            ids = np.array(found, np.int64)
            widths = self.widths[ids]
            if self.cutter.unk_id() in found:
                # Unknown characters are as long as they are in the text.
                pieces = self.cutter.encode(data, return_type="proto").pieces
                widths = np.where(ids == self.cutter.unk_id(), [len(piece.piece.encode()) for piece in pieces], widths)
            results.append((ids, sources[np.concatenate(([0], np.cumsum(widths)))]))
        return results


@lru_cache(maxsize=2)
def encoder(model: bytes) -> Encoder:
    """The encoder of a model, made once per Python process."""
    return Encoder(model)


def encode_documents(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", decode: bool = False) -> DataFrame:
    """Every document as pieces: ``doc_id``, ``ids`` (with the end id last) and ``offsets``.

    ``model`` is the content of a SentencePiece model file. Piece i covers the text's UTF-8 bytes from
    ``offsets[i]`` up to ``offsets[i + 1]``; the end id covers none. A null text is an empty one.
    With ``decode``, the text that the ids stand for follows as ``decoded``, to check that nothing is lost.
    """

    def chunk(rows: dict[str, list]) -> dict[str, object]:
        own = encoder(model)
        found = own.encode([text or "" for text in rows["text"]])
        end = own.library.eos_id()
        return {
            "doc_id": rows["doc_id"],
            "ids": [np.append(ids, end).astype(np.int32) for ids, _ in found],
            "offsets": [np.append(at, at[-1]) for _, at in found],
            "decoded": [own.library.decode([*ids.tolist(), end]) for ids, _ in found] if decode else None,
        }

    schema = "doc_id long, ids array<int>, offsets array<long>" + ", decoded string" * decode
    return map_chunks(texts(docs, id_col, text_col), chunk, schema)


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """The texts that the ids stand for: ``doc_id``, ``ids`` and ``text``."""

    def chunk(rows: dict[str, list]) -> dict[str, object]:
        return {**rows, "text": [encoder(model).library.decode(ids) for ids in rows["ids"]]}

    return map_chunks(encoded.select("doc_id", "ids"), chunk, "doc_id long, ids array<int>, text string")
