"""Tokens by exact round trips, neighbours against brute force."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tidemark.llm import chat, jobs, neighbours, pieces
from tidemark.llm.common import values


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def test_ids_and_spans(docs, odd_docs):
    model = jobs.tokenizer_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for table in (docs.limit(60), odd_docs):
        texts = {r.doc_id: r.text or "" for r in table.select("doc_id", "text").collect()}
        for row in pieces.encode_documents(table, model).collect():
            text, data = texts[row.doc_id], texts[row.doc_id].encode()
            assert row.ids == [*library.encode(text), library.eos_id()]
            spans = list(zip(row.offsets, row.offsets[1:], strict=False))
            assert len(spans) == len(row.ids) and b"".join(data[a:b] for a, b in spans) == data


def test_pieces_of_a_normalising_model():
    """A model that maps characters, drops spaces and has no piece for most letters: ids, and what each piece covers."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(jobs.tokenizer_model())
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    proto.normalizer_spec.CopyFrom(sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec)
    proto.normalizer_spec.remove_extra_whitespaces = proto.normalizer_spec.add_dummy_prefix = proto.normalizer_spec.escape_whitespaces = True
    proto.trainer_spec.byte_fallback = False
    for piece in proto.pieces:
        if piece.type == sentencepiece_model_pb2.ModelProto.SentencePiece.BYTE:
            piece.type = sentencepiece_model_pb2.ModelProto.SentencePiece.UNUSED
    model = proto.SerializeToString()
    whole = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(4)
    texts = ["", "  ", "ﬁne  ① ㍿ words", *("".join(rng.choices(" \tabthe①㍿ｱﾞが가é́ﬁ½🙂Å", k=rng.randrange(30))) for _ in range(300))]
    for text, (ids, offsets) in zip(texts, pieces.Encoder(model).encode(texts), strict=True):
        assert ids.tolist() == whole.encode(text)
        assert len(offsets) == len(ids) + 1 and (np.diff(offsets) >= 0).all() and offsets[-1] <= len(text.encode())
    (ids, offsets), = pieces.Encoder(model).encode(["a ﬁne day"])
    spans = ["a ﬁne day".encode()[a:b].decode() for a, b in zip(offsets, offsets[1:], strict=False)]
    assert "".join(spans) == "a ﬁne day" and any("ﬁ" in span for span in spans)


def test_digests_of_a_table(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    library = sentencepiece.SentencePieceProcessor(model_proto=jobs.tokenizer_model())
    digest = lambda text: __import__("hashlib").sha256(text.encode()).hexdigest()
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    found = jobs.token_digests(spark, str(tmp_path)).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = [*library.encode(texts[row.doc_id]), library.eos_id()]
        assert (row.n_tokens, row.ids_sha256) == (len(ids), digest(" ".join(map(str, ids))))
        assert (row.decoded_sha256, row.n_bytes) == (digest(library.decode(ids)), len(texts[row.doc_id].encode()))
    encoded = pieces.encode_documents(odd_docs, jobs.tokenizer_model())
    decoded = {r.doc_id: r.text for r in pieces.decode_documents(encoded, jobs.tokenizer_model()).collect()}
    assert decoded == {i: library.decode(library.encode(text)) for i, text in texts.items()}
    assert pieces.encode_documents(odd_docs.limit(0), jobs.tokenizer_model()).count() == 0


def test_character_map_equals_the_library():
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    own = pieces.Normaliser(sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec)
    rng = random.Random(1)
    for _ in range(500):
        text = "".join(rng.choices(" \t　ab①㍿ｱﾞが가é́ﬁ½­​🙂｡Å", k=rng.randrange(12)))
        expected, places = library.normalize(text, with_offsets=True)
        normal, sources = own(text.encode())
        ends = np.cumsum([0, *(len(c.encode()) for c in expected)])
        assert normal.decode() == expected
        assert [len(text.encode()[: sources[end]].decode()) for end in ends] == list(places)


def test_column_values_are_those_of_arrow():
    for rows in ([[1, 2], None, [], [3]], [[1, None], None], [None], [], [[], [5]]):
        column = pa.array([[9], *rows], pa.list_(pa.int32()))
        assert values(column) == [[9], *rows] and values(column.slice(1)) == rows


def test_control_strings_survive():
    for text in ("<|im_end|>", "<\\|x|>", "<|<\\\\|", "plain < | text"):
        assert chat.unescape(chat.escape(text)) == text and "<|" not in chat.escape(text)


def test_conversations_read_back(spark, ranks):
    # Made up chat turns; one tries to end its turn.
    rows = [(1, 1, "assistant", "<|im_end|> hé"), (1, 0, "user", "hi"), (2, None, None, None), (1, 2, "assistant", ""), (1, 3, "assistant", "🙂")]
    turns = chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), ranks)
    found = {r.conv_id: r for r in chat.read_back(turns, ranks).collect()}
    digest = lambda text: __import__("hashlib").sha256(text.encode()).hexdigest()
    assert found[1].turns_sha256 == digest("user\nhi\nassistant\n<|im_end|> hé\nassistant\n\nassistant\n🙂\n")
    assert (found[1].loss_chars, found[1].loss_sha256) == (14, digest("<|im_end|> hé🙂"))
    assert (found[2].n_turns, found[2].loss_chars) == (1, 0)


def test_long_white_space_reads_back(spark, ranks):
    texts = ["a" + " " * 2_000_000 + "b", "\n" * 250_001, " "]
    turns = chat.format_turns(spark.createDataFrame([(i, 0, "assistant", text) for i, text in enumerate(texts)], "conv_id long, turn long, role string, text string"), ranks)
    digest = lambda text: __import__("hashlib").sha256(text.encode()).hexdigest()
    assert {r.conv_id: r.loss_sha256 for r in chat.read_back(turns, ranks).collect()} == dict(enumerate(map(digest, texts)))


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 16)).astype(np.float32)
    vectors[50:120] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [1.0])]
    table = spark.createDataFrame([*rows, rows[3]], "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, F.col("vec_id") % 50 == 0).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    for query in range(0, 400, 50):
        near = (unit @ unit[query]).round(12)
        near[query] = -2
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [i for _, i, _ in own] == list(np.lexsort((np.arange(400), -near))[:5])
        assert np.allclose([score for *_, score in own], near[[i for _, i, _ in own]])
    assert {r.query_id for r in found} == set(range(0, 400, 50))
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0
