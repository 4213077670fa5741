"""Queries without reference SQL, checked against plain-Python versions over the sf0.01 tables."""

import collections
import csv
import io
import json
import os
import re
import unicodedata

import pyarrow.parquet as pq

from tidemark.plans import csv_orders, ingest, medallion, orders


def _rows(folder, table):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def _clean_rows(spark, folder):
    return orders.order_clean(spark, folder).collect()


def test_approx_distinct_customers_within_five_percent(spark, sf001):
    clean = _clean_rows(spark, sf001)
    exact = collections.defaultdict(set)
    for r in clean:
        exact[r.amount_category].add(r.customer_name)
        exact["all"].add(r.customer_name)
    got = {r.amount_category: r.distinct_customers for r in orders.approx_distinct_customers(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, names in exact.items():
        assert abs(got[k] - len(names)) <= 0.05 * len(names)


def test_issue_message_cardinality(spark, sf001):
    messages = [m for r in orders.order_issues(spark, sf001).collect() for m in r.issues]
    per_kind = collections.defaultdict(list)
    for m in messages:
        per_kind[m.split(": ", 1)[0]].append(m)
    got = {r.issue_kind: r for r in orders.approx_issue_message_cardinality(spark, sf001).collect()}
    assert got.keys() == per_kind.keys()
    for kind, ms in per_kind.items():
        assert got[kind].messages == len(ms)
        assert abs(got[kind].distinct_messages - len(set(ms))) <= 0.05 * len(set(ms))


def test_customer_name_variants(spark, sf001):
    clean = _clean_rows(spark, sf001)
    per_name = collections.Counter(r.customer_name for r in clean)
    groups = collections.defaultdict(list)
    for name in per_name:
        groups[unicodedata.normalize("NFC", name).casefold()].append(name)
    expected = {f: (len(ns), sorted(ns), sum(per_name[n] for n in ns)) for f, ns in groups.items() if len(ns) > 1}
    got = {r.folded_name: (r.variants, list(r.names), r.orders) for r in orders.customer_name_variants(spark, sf001).collect()}
    assert got == expected


def test_shared_user_names(spark, sf001):
    ids = collections.defaultdict(set)
    for u in _rows(sf001, "api_users"):
        if u["name"] is not None:
            ids[u["name"]].add(u["id"])
    expected = {n: (len(s), sorted(s)) for n, s in ids.items() if len(s) > 1}
    got = {r.name: (r.user_ids, list(r.ids)) for r in medallion.shared_user_names(spark, sf001).collect()}
    assert got == expected


def _succeeded(folder):
    requests = collections.defaultdict(list)
    for r in _rows(folder, "api_responses"):
        requests[(r["batch_id"], r["entity"])].append(r)
    out = {}
    for key, attempts in requests.items():
        for r in sorted(attempts, key=lambda a: a["attempt"]):
            if r["http_status"] is not None and 200 <= r["http_status"] <= 299:
                try:
                    value = json.loads(r["payload"])
                except (TypeError, ValueError):
                    continue
                if isinstance(value, list):
                    out[key] = (r, value)
                    break
    return out


def test_json_users_match_python_json(spark, sf001):
    expected = {}
    for (batch, entity), (_, records) in _succeeded(sf001).items():
        if entity != "users":
            continue
        for pos, rec in enumerate(records, 1):
            company = rec.get("company") if isinstance(rec.get("company"), dict) else None
            expected[(batch, pos)] = (rec.get("id"), rec.get("name"), rec.get("email"),
                                      company.get("name") if company else None)
    got = {(r.batch_id, r.position): (r.id, r.name, r.email, r.company.name if r.company else None)
           for r in ingest.json_users(spark, sf001).collect()}
    assert got == expected


def test_payload_field_audit_matches_python(spark, sf001):
    from tidemark.sources.api import EXPECTED_FIELDS

    stats = collections.defaultdict(lambda: [0, 0, 0])
    records = collections.Counter()
    for (_, entity), (_, recs) in _succeeded(sf001).items():
        records[entity] += len(recs)
        for rec in recs:
            for field, value in rec.items():
                s = stats[(entity, field)]
                s[0] += 1
                s[1] += value is None
                s[2] += field in ("company", "address") and value is not None and not isinstance(value, dict)
    for entity, fields in EXPECTED_FIELDS.items():
        for field in fields:
            stats.setdefault((entity, field), [0, 0, 0])
    expected = {k: (records[k[0]], *v, k[1] in EXPECTED_FIELDS[k[0]]) for k, v in stats.items()}
    got = {(r.entity, r.field): (r.records, r.present, r.null_values, r.wrong_kind, r.expected)
           for r in ingest.payload_field_audit(spark, sf001).collect()}
    assert got == expected


def _glob_match(path, pattern):
    rx = "^" + re.escape(pattern).replace(r"\*\*/", "(?:[^/.][^/]*/)*").replace(r"\*", "[^/]*") + "$"
    return re.match(rx, path) is not None and not any(part.startswith(".") for part in path.split("/"))


def test_source_order_and_union_match_python(spark, sf001):
    files = sorted(
        (r for r in _rows(sf001, "order_csv_files") if _glob_match(r["file_path"], csv_orders.ORDERS_PATTERN)),
        key=lambda r: r["file_path"],
    )
    order, union = [], {}
    for f in files:
        text = f["content"][1:] if f["content"].startswith("﻿") else f["content"]
        rows = [row for row in csv.reader(io.StringIO(text, newline="")) if row != []]
        if not rows:
            continue
        header = rows[0]
        for no, row in enumerate(rows[1:], 1):
            order.append((f["file_path"], no))
            union[(f["file_path"], no)] = {
                c: (row[header.index(c)] if header.index(c) < len(row) else "") if c in header else None
                for c in ("order_id", "customer_name", "amount", "order_date", "status", "note")
            }
    got_order = [(r.file_path, r.record_no) for r in csv_orders.source_order(spark, sf001).orderBy("position").collect()]
    assert got_order == order
    files_got = [r.file_path for r in csv_orders.csv_multi_file_scan(spark, sf001).orderBy("position").collect()]
    assert files_got == [f["file_path"] for f in files]
    got_union = {(r.file_path, r.record_no): {c: r[c] for c in ("order_id", "customer_name", "amount", "order_date",
                                                                 "status", "note")}
                 for r in csv_orders.union_by_name(spark, sf001).collect()}
    assert got_union == union


def test_quality_report_map_matches_histogram(spark, sf001):
    counts = collections.Counter(m for r in orders.order_issues(spark, sf001).collect() for m in r.issues)
    report = orders.quality_report(spark, sf001).first()
    assert report.error_counts == dict(counts)


def test_csv_scan_matches_python_csv_on_every_file(spark, sf001):
    columns = ("order_id", "customer_name", "amount", "order_date", "status", "note")
    expected = {}
    for f in _rows(sf001, "order_csv_files"):
        text = f["content"][1:] if f["content"].startswith("﻿") else f["content"]
        rows = [row for row in csv.reader(io.StringIO(text, newline="")) if row != []]
        if not rows:
            continue
        header = rows[0]
        for no, row in enumerate(rows[1:], 1):
            expected[(f["file_path"], no)] = {
                c: (row[header.index(c)] if header.index(c) < len(row) else "") if c in header else "" for c in columns
            }
    got = {(r.file_path, r.record_no): {c: r[c] for c in columns} for r in csv_orders.csv_scan(spark, sf001).collect()}
    assert got == expected


def test_hourly_quality_windows_match_python(spark, sf001):
    from datetime import timezone

    from tidemark.streaming import jobs as streams

    issues = {(r.source_file, r.line_no): len(r.issues) > 0 for r in orders.order_issues(spark, sf001).collect()}
    per_hour = collections.defaultdict(lambda: [0, 0])
    for r in _rows(sf001, "order_records"):
        hour = r["landed_at"].astimezone(timezone.utc).replace(minute=0, second=0, microsecond=0, tzinfo=None)
        per_hour[hour][0] += 1
        per_hour[hour][1] += issues[(r["source_file"], r["line_no"])]
    expected = {h: (t, t - e, e, float(f"{e / t * 100:.1f}")) for h, (t, e) in per_hour.items()}
    got = {r.window_start: (r.total_records, r.valid_records, r.error_records, r.error_rate)
           for r in streams.orders_stream_quality_windows(spark, sf001).collect()}
    assert got == expected
