"""CSV files held as text: dialect, header alignment, path patterns and positions."""

import csv
import io
from collections import Counter

import pytest

from tidemark.plans import csv_orders
from tidemark.sources import csv_text
from tidemark.sources.csv_files import write_files

FILES_SCHEMA = "file_path string, content string"


def _files(spark, items):
    return spark.createDataFrame(items, FILES_SCHEMA)


def _records(spark, items, **kw):
    rows = csv_text.parse_records(_files(spark, items), **kw).orderBy("file_path", "record_no").collect()
    return [r.asDict() for r in rows]


def test_dialect(spark):
    content = (
        "﻿order_id,customer_name,amount,order_date,status\r\n"
        '1,"Doe, ""Jane""",5.00,2026-01-01,ok\r\n'
        "\r\n"
        '2,"multi\nline",6,2026-01-02\r\n'
        "3,Extra,7,2026-01-03,ok,surplus\n"
        ",,,,"
    )
    rows = _records(spark, [("a.csv", content)])
    assert [r["record_no"] for r in rows] == [1, 2, 3, 4]
    assert rows[0]["customer_name"] == 'Doe, "Jane"' and rows[0]["order_id"] == "1"
    assert rows[1]["customer_name"] == "multi\nline" and rows[1]["status"] == ""
    assert rows[2]["status"] == "ok" and rows[2]["note"] == ""
    assert rows[3] == {"file_path": "a.csv", "record_no": 4, "order_id": "", "customer_name": "", "amount": "",
                       "order_date": "", "status": "", "note": ""}


def test_matches_python_csv_on_quoting_cases(spark):
    lines = ['a,b,c', '"x""y",,"z,1"', '"",  spaced ,"q\r\nr"', 'plain"quote,"",end']
    content = "\n".join(lines) + "\n"
    header, *data = list(csv.reader(io.StringIO(content, newline="")))
    rows = _records(spark, [("f.csv", content)], columns=header)
    got = [[r[c] for c in header] for r in rows]
    assert got == [d + [""] * (len(header) - len(d)) for d in data]


def test_reordered_headers_align_by_name(spark):
    a = "order_id,customer_name,amount,order_date,status\n1,Ann,5,2026-01-01,ok\n"
    b = "amount,order_date,customer_name,order_id\n9,2026-02-02,Bob,1\n"
    rows = _records(spark, [("a.csv", a), ("b.csv", b)], absent_as_null=True)
    assert [(r["order_id"], r["customer_name"], r["amount"], r["status"]) for r in rows] == [
        ("1", "Ann", "5", "ok"), ("1", "Bob", "9", None)
    ]


def test_header_only_and_empty_files_give_no_rows(spark):
    assert _records(spark, [("h.csv", "order_id,amount\n"), ("e.csv", "")]) == []


@pytest.mark.parametrize(
    "pattern,expected",
    [
        ("inbox/orders/**/*.csv", ["inbox/orders/2024-01-01/a.csv", "inbox/orders/_b.csv",
                                   "inbox/orders/archive/2024/01/c.csv", "inbox/orders/top.csv"]),
        ("inbox/orders", ["inbox/orders/_b.csv", "inbox/orders/top.csv"]),
        ("inbox/orders/*.csv", ["inbox/orders/_b.csv", "inbox/orders/top.csv"]),
        ("inbox/orders/2024-01-01/a.csv", ["inbox/orders/2024-01-01/a.csv"]),
    ],
)
def test_patterns(spark, pattern, expected):
    paths = ["inbox/orders/2024-01-01/a.csv", "inbox/orders/archive/2024/01/c.csv", "inbox/orders/top.csv",
             "inbox/orders/_b.csv", "inbox/orders/.hidden.csv", "inbox/orders/x.CSV", "inbox/orders/y.csv.bak",
             "inbox/orders/z.txt", "inbox/orders/.cache/d.csv", "other/orders/e.csv"]
    files = _files(spark, [(p, "h\n") for p in paths])
    got = csv_text.resolve_files(files, pattern).orderBy("position").collect()
    assert [r.file_path for r in got] == expected
    assert [r.position for r in got] == list(range(1, len(expected) + 1))


def test_no_match_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        csv_text.resolve_files(_files(spark, [("a/b.txt", "x")]), "inbox/**/*.csv")


def test_positions_follow_path_then_record(spark, monkeypatch):
    items = [(f"inbox/orders/f{i:02d}.csv", "order_id\n" + "\n".join(str(j) for j in range(i % 4 + 1)) + "\n")
             for i in range(12)]
    files = _files(spark, items)
    records = csv_text.parse_records(files, columns=[]).select("file_path", "record_no")
    from tidemark.operators.positions import with_positions
    got = [(r.position, r.file_path, r.record_no) for r in with_positions(records, ["file_path", "record_no"], num_partitions=5).orderBy("position").collect()]
    expected = sorted((p, j + 1) for p, c in items for j in range(c.count("\n") - 1))
    assert got == [(i + 1, p, n) for i, (p, n) in enumerate(expected)]


def test_orders_job_writes_three_outputs(spark, sf001, scratch):
    files = csv_orders.landed_files(spark, sf001)
    written = csv_orders.run_orders_job(files, csv_orders.ORDERS_PATTERN, scratch)
    assert written["quality_report"] == 1
    again = csv_orders.run_orders_job(files, csv_orders.ORDERS_PATTERN, scratch)
    assert again == written
    clean = spark.read.schema(csv_orders.CLEAN_SCHEMA).json(f"{scratch}/order_clean")
    assert clean.count() == written["order_clean"]
    report = spark.read.json(f"{scratch}/quality_report").first()
    assert report.total_records == written["order_clean"] + written["order_errors"]


def test_file_structure_reports_what_parsing_hides(spark):
    items = [
        ("a.csv", "order_id,amount,Status,note\n1,2\n\n1,2,3,4\n1,2,3,4,5\n1,2,3,4,\n"),
        ("b.csv", "﻿order_id,customer_name,amount,order_date,status\r\n"),
        ("c.csv", ""),
    ]
    a, b, c = csv_text.file_structure(_files(spark, items), csv_orders.validation.ORDER_FIELDS).orderBy("file_path").collect()
    assert a.header == ["order_id", "amount", "Status", "note"]
    assert (a.missing_columns, a.extra_columns) == (["customer_name", "order_date", "status"], ["Status", "note"])
    assert (a.records, a.short_records, a.surplus_records) == (4, 1, 2)
    assert (b.header[0], b.missing_columns, b.extra_columns, b.records) == ("order_id", [], [], 0)
    assert (c.header, len(c.missing_columns), c.extra_columns, c.records) == ([], 5, [], 0)


def test_orders_job_on_files_in_a_folder(spark, tmp_path):
    inbox = tmp_path / "in box+1" / "2026"
    inbox.mkdir(parents=True)
    (inbox / "a b.csv").write_text("order_id,customer_name,amount,order_date\n1,Ann,5,2026-01-01\n2,,5,2026-01-01\n")
    (inbox.parent / "top.csv").write_text("amount,order_id,order_date,customer_name\n7,3,2026-01-02,Bo\n")
    (inbox / "other.txt").write_text("order_id\n4\n")
    clean = csv_orders.run_stored_orders_job(spark, f"file://{tmp_path}", "in box+1/**/*.csv", str(tmp_path / "out"))
    assert clean.count() == 2 and spark.read.json(str(tmp_path / "out" / "order_errors")).count() == 1
    with pytest.raises(FileNotFoundError):
        csv_orders.run_stored_orders_job(spark, str(tmp_path), "elsewhere/*.csv", str(tmp_path / "out"))


def test_stored_files_give_the_orders_of_the_landed_ones(spark, sf001, tmp_path):
    write_files(csv_orders.landed_files(spark, sf001), str(tmp_path / "in"))
    stored = csv_orders.run_stored_orders_job(spark, str(tmp_path / "in"), csv_orders.ORDERS_PATTERN, str(tmp_path / "out"))
    landed = csv_orders.orders_job(spark, sf001)
    assert stored.select("file_path", "record_no").distinct().count() == stored.count() > 0
    count = lambda rows: Counter(map(str, rows.collect()))
    assert count(stored.drop("file_path", "record_no")) == count(landed)
