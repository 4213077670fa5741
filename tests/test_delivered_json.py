"""Payloads as delivered, against Python's json module, on texts made up here."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tidemark.plans import ingest
from tidemark.sources import api
from tidemark.sources.json_text import element_texts, leaves

# Made up: payloads that look like arrays, and whether they are one JSON array and nothing else.
PAYLOADS = [
    "[]", " [ ] \n", "[1]", '[{"a": 1.50}]', "[1] x", "['x']", '[1],"b":[2]', "[1]] [2", "[1]}] ,[{", "[1][2]", "[1,]", "[,1]", '["a]"]', '["\\u0041", null]',
    "[01]", "[1, 2", "", "x", "null", '{"a": []}', '["a" "b"]', "[[1], [2, []]]", '[{"a": 1, "a": 2}]', "[1e5, -0, 1.0e-3]", "[1] // no", '[{a: 1}]',
]


def _is_array(text):
    try:
        return isinstance(json.loads(text), list)
    except ValueError:
        return False


def test_arrays_are_told_from_other_payloads(spark):
    table = spark.createDataFrame([(i, text) for i, text in enumerate(PAYLOADS)], "i long, payload string")
    found = table.select("i", api.is_json_array(F.col("payload"))).collect()
    assert {PAYLOADS[i]: ok for i, ok in found} == {text: _is_array(text) for text in PAYLOADS}
    assert {text: element_texts(text) is not None for text in PAYLOADS} == {text: _is_array(text) for text in PAYLOADS}
    assert element_texts(None) is None


def test_elements_keep_their_text():
    for text in filter(_is_array, PAYLOADS):
        assert [json.loads(part) for part in element_texts(text)] == json.loads(text)
    assert element_texts(f'[ {{"a": 1.50 }} ,{" " * 500}-0.0\t]') == ['{"a": 1.50 }', "-0.0"]


def test_leaves():
    record = '{"id": 7, "a/b~": [1.50, true, {}, []], "ingested_at": {"x": 1}, "c": {"d": null, "d": "\\u00e9\\n"}, "": -1E5}'
    assert leaves(record, without="ingested_at") == [
        ("/id", "number", "7"), ("/a~1b~0/0", "number", "1.50"), ("/a~1b~0/1", "boolean", "true"), ("/a~1b~0/2", "object", None),
        ("/a~1b~0/3", "array", None), ("/c/d", "string", "é\n"), ("/", "number", "-1E5"),
    ]
    assert leaves('"text"', "ingested_at") == [("", "string", "text")] and leaves("{}", "ingested_at") == [("", "object", None)]


def test_bronze_gives_back_every_value(spark, sf001):
    found = ingest.bronze_as_delivered(spark, sf001).collect()
    log = spark.read.parquet(os.path.join(sf001, "api_responses.parquet"))
    payloads = {(r.batch_id, r.entity): r.payload for r in ingest.complete_round_payloads(log).collect()}
    expected = {
        (*key, position, *leaf)
        for key, payload in payloads.items()
        for position, text in enumerate(element_texts(payload), 1)
        for leaf in leaves(text, "ingested_at")
    }
    assert len(found) == len(expected) > 1000 and {tuple(row) for row in found} == expected


@pytest.mark.parametrize("record", ['{"ingested_at": 1}', '{"ingested_at": null}'])
def test_record_with_a_stamp_only(record):
    assert leaves(record, "ingested_at") == []
