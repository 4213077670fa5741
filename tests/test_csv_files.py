"""CSV files in storage, cut anywhere, against Python's csv module."""

import csv
import io
import random

import pytest

from tidemark.sources.csv_files import RECORD, list_files, read_records, record_ranges, scan_chunk, write_files

# Made up: quotes and line breaks in every place, so that chunks end inside each of them.
TRICKY = (
    '﻿order_id,"customer_name",amount,extra\r\n'
    '1,"Doe, ""Jo""\r\nand Co",5.00,x\n\n'
    '2,5" pipe,"a"b"c,\n'
    '"3","",,\r\n'
    '4,"é\n\n""",7\r\r5\n'
    '6,"open, to\nthe end'
)


def _plain(text):
    rows = [row for row in csv.reader(io.StringIO(text.removeprefix("﻿"), newline="")) if row]
    header = rows[0] if rows else []
    value = lambda row, name: "" if name not in header or header.index(name) >= len(row) else row[header.index(name)]
    return [(n, *(value(row, name) for name in ("order_id", "customer_name", "amount"))) for n, row in enumerate(rows[1:], 1)]


def _random_text(rng):
    return "".join(rng.choice(['"', '"', ",", "\n", "\r\n", "\r", "a", "bc", "é"]) for _ in range(rng.randrange(60)))


def test_every_cut_gives_the_same_records():
    """Chunks scanned one by one, in whatever situation they start, count the records of the whole."""
    rng = random.Random(1)
    for text in [TRICKY.removeprefix("﻿"), *(_random_text(rng) for _ in range(300))]:
        data = text.encode()
        expected = [row for row in csv.reader(io.StringIO(text, newline="")) if row]
        for size in (1, 2, 3, 7, 1000):
            state, n, starts = RECORD, 0, []
            for at in range(0, len(data), size):
                end, first, count = scan_chunk(data[at : at + size])[state]
                starts += [at + first] if first >= 0 else []
                state, n = end, n + count
            parts = [data[a:b].decode() for a, b in zip(starts, [*starts[1:], len(data)], strict=False)]
            assert [row for part in parts for row in csv.reader(io.StringIO(part, newline="")) if row] == expected
            assert n == len(expected)


@pytest.mark.parametrize("chunk", [1, 5, 64, 1 << 20])
def test_files_equal_csv_module(spark, scratch, chunk):
    texts = {"in/a.csv": TRICKY, "in/_b.csv": TRICKY.replace("\r\n", "\n"), "in/deep/c d+%.csv": "amount,order_id\n3,9\n", "in/e.csv": "", "in/f.csv": "order_id", "g.txt": "x"}
    assert write_files(spark.createDataFrame(list(texts.items()), "file_path string, content string"), scratch) == len(texts)
    found = read_records(spark, scratch, "in/**/*.csv", columns=["order_id", "customer_name", "amount"], chunk_bytes=chunk).collect()
    expected = {(path, *row) for path, text in texts.items() if path.endswith(".csv") for row in _plain(text)}
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected


def test_patterns(spark, scratch):
    text = "order_id\n1\n"
    write_files(spark.createDataFrame([(path, text) for path in ("in/a.csv", "in/b.csv", "in/deep/c.csv")], "file_path string, content string"), scratch)
    paths = lambda pattern: sorted(row.file_path for row in read_records(spark, scratch, pattern).collect())
    assert paths("in") == ["in/a.csv", "in/b.csv"] and paths("in/a.csv") == ["in/a.csv"]
    assert paths("in/**/*.csv") == ["in/a.csv", "in/b.csv", "in/deep/c.csv"]
    with pytest.raises(FileNotFoundError, match="in/none"):
        read_records(spark, scratch, "in/none/*.csv")


def test_ranges_of_a_large_file_are_shared(spark, scratch):
    text = "order_id,amount\n" + "".join(f'{n},"{n}\n"\n' for n in range(20_000))
    write_files(spark.createDataFrame([("big.csv", text)], "file_path string, content string"), scratch)
    ranges = record_ranges(list_files(spark, scratch), scratch, chunk_bytes=10_000).orderBy("start").collect()
    assert len(ranges) == -(-len(text) // 10_000) and max(row.end - row.start for row in ranges) < 10_100
    assert [row.end for row in ranges[:-1]] == [row.start for row in ranges[1:]] and ranges[-1].end == len(text)
