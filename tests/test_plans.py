"""Physical plan checks: work stays in the JVM, scans read only what they need."""

import contextlib
import io
import re

import pytest

from tidemark.plans import csv_orders, ingest, medallion, orders

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

# Queries whose plans may run Python: Unicode folding of distinct names.
PYTHON_QUERIES = {"customer_name_variants"}

LAZY_QUERIES = [
    (mod, name)
    for mod, names in [
        (orders, ["strip_fields", "parse_amount", "parse_order_date", "order_issues", "order_clean", "order_errors",
                  "quality_totals", "issue_counts", "quality_by_file", "customer_order_summary",
                  "top_customers_by_amount", "repeated_order_ids", "approx_distinct_customers",
                  "customer_name_variants"]),
        (medallion, ["silver_projection", "user_post_rank", "top_posts_per_user", "duplicate_user_ids",
                     "orphan_posts", "ingest_volume_by_day", "approx_body_word_quantiles"]),
        (ingest, ["json_users", "fetch_retry_outcome", "payload_field_audit"]),
        (csv_orders, ["csv_scan", "union_by_name"]),
    ]
    for name in names
]


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("mod,name", LAZY_QUERIES, ids=[n for _, n in LAZY_QUERIES])
def test_python_only_where_needed(spark, sf001, mod, name):
    text = plan_text(getattr(mod, name)(spark, sf001))
    uses_python = any(node in text for node in PYTHON_NODES)
    assert uses_python == (name in PYTHON_QUERIES)


def _read_schemas(text):
    return re.findall(r"ReadSchema: struct<([^>]*(?:<[^>]*>[^>]*)*)>", text)


def test_scans_prune_columns(spark, sf001):
    text = plan_text(orders.check_order_id(spark, sf001))
    assert _read_schemas(text) == ["source_file:string,line_no:bigint,order_id:string"]
    text = plan_text(medallion.comments_per_post(spark, sf001))
    assert _read_schemas(text) == ["postId:bigint"]
    assert "PushedFilters: [IsNotNull(postId)]" in text


def _exchanges(text):
    """(input columns, partitioning) of every Exchange node in a formatted plan."""
    blocks = re.split(r"\n\(\d+\) ", text)
    out = []
    for block in blocks:
        if block.startswith("Exchange"):
            inputs = re.search(r"Input \[\d+\]: \[([^\]]*)\]", block)
            args = re.search(r"Arguments: (\w+)", block)
            out.append((inputs.group(1) if inputs else "", args.group(1) if args else ""))
    return out


def test_silver_join_and_rank_shuffles_carry_no_body_text(spark, sf001):
    exchanges = _exchanges(plan_text(medallion.silver_projection(spark, sf001)))
    keyed = [cols for cols, how in exchanges if how == "hashpartitioning"]
    assert keyed
    assert all(not re.search(r"\bbody#", cols) for cols in keyed)


def test_top_k_per_author_limits_before_shuffle(spark, sf001):
    text = plan_text(medallion.top_posts_per_user(spark, sf001))
    assert "WindowGroupLimit" in text


def test_silver_scans_posts_once_and_broadcasts_nothing_large(spark, sf001):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(medallion.silver_projection(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    # The one scan of the texts has run already: its slim result is checkpointed.
    assert not any("body:" in schema for schema in _read_schemas(text))
    assert "Broadcast" not in text


@pytest.mark.parametrize("query", [orders.issue_counts, orders.order_clean, orders.order_errors, csv_orders.csv_scan,
                                   ingest.json_posts], ids=lambda q: q.__name__)
def test_no_inferred_size_filter_reaches_the_scan(spark, sf001, query):
    # A pushed-down size(...) filter would run the whole per-row parse a second time at the scan.
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        query(spark, sf001).explain()
    scans = [line for line in buffer.getvalue().splitlines() if "FileScan" in line]
    assert scans and all("DataFilters: [" in line and "size(" not in line for line in scans)


def test_complete_rounds_parse_each_payload_once(spark, sf001):
    text = plan_text(ingest.complete_round_payloads(ingest.responses(spark, sf001)))
    assert len(_read_schemas(text)) == 1
