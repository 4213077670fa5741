"""Each query against its DuckDB reference SQL over the same sf0.01 tables."""

import math
import os

import duckdb
import pytest

from tidemark.plans import bronze_history, csv_orders, history, ingest, medallion, order_versions, orders, orders_jobs
from tidemark.streaming import jobs as streams

PAIRS = [
    (orders.strip_fields, orders.STRIP_FIELDS_SQL),
    (orders.parse_amount, orders.PARSE_AMOUNT_SQL),
    (orders.parse_order_date, orders.PARSE_ORDER_DATE_SQL),
    (orders.status_default, orders.STATUS_DEFAULT_SQL),
    (orders.amount_category, orders.AMOUNT_CATEGORY_SQL),
    (orders.check_order_id, orders.CHECK_ORDER_ID_SQL),
    (orders.check_amount, orders.CHECK_AMOUNT_SQL),
    (orders.check_order_date, orders.CHECK_ORDER_DATE_SQL),
    (orders.check_customer_name, orders.CHECK_CUSTOMER_NAME_SQL),
    (orders.order_clean, orders.ORDER_CLEAN_SQL),
    (orders.quality_totals, orders.QUALITY_TOTALS_SQL),
    (orders.error_rate, orders.ERROR_RATE_SQL),
    (orders.issue_counts, orders.ISSUE_COUNTS_SQL),
    (orders.issue_kind_counts, orders.ISSUE_KIND_COUNTS_SQL),
    (orders.quality_by_file, orders.QUALITY_BY_FILE_SQL),
    (orders.quality_by_landing_day, orders.QUALITY_BY_LANDING_DAY_SQL),
    (orders.customer_order_summary, orders.CUSTOMER_ORDER_SUMMARY_SQL),
    (orders.top_customers_by_amount, orders.TOP_CUSTOMERS_BY_AMOUNT_SQL),
    (orders.monthly_category_counts, orders.MONTHLY_CATEGORY_COUNTS_SQL),
    (orders.status_counts, orders.STATUS_COUNTS_SQL),
    (orders.repeated_order_ids, orders.REPEATED_ORDER_IDS_SQL),
    (orders.orders_quality_drift, orders.ORDERS_QUALITY_DRIFT_SQL),
    (orders.late_file_report, orders.LATE_FILE_REPORT_SQL),
    (orders_jobs.orders_incremental_job, orders.ORDER_CLEAN_SQL),
    (streams.orders_stream_validation, orders.ORDER_CLEAN_SQL),
    (order_versions.current_orders, order_versions.CURRENT_ORDERS_SQL),
    (order_versions.rejected_order_followup, order_versions.REJECTED_ORDER_FOLLOWUP_SQL),
    (bronze_history.author_activity_by_month, bronze_history.AUTHOR_ACTIVITY_BY_MONTH_SQL),
    (bronze_history.bronze_compaction, bronze_history.BRONZE_COMPACTION_SQL),
    (history.posts_with_author_as_of, history.POSTS_WITH_AUTHOR_AS_OF_SQL),
    (history.ingestion_gap_outages, history.INGESTION_GAP_OUTAGES_SQL),
    (medallion.flatten_company, medallion.FLATTEN_COMPANY_SQL),
    (medallion.join_posts_users, medallion.JOIN_POSTS_USERS_SQL),
    (medallion.comments_per_post, medallion.COMMENTS_PER_POST_SQL),
    (streams.comment_counts_stream, medallion.COMMENTS_PER_POST_SQL),
    (medallion.join_comment_counts, medallion.JOIN_COMMENT_COUNTS_SQL),
    (medallion.parquet_scan, medallion.PARQUET_SCAN_SQL),
    (medallion.word_counts, medallion.WORD_COUNTS_SQL),
    (medallion.user_post_rank, medallion.USER_POST_RANK_SQL),
    (medallion.non_empty_posts, medallion.NON_EMPTY_POSTS_SQL),
    (medallion.silver_projection, medallion.SILVER_ENRICHED_POSTS_SQL),
    (medallion.silver_enriched_posts, medallion.SILVER_ENRICHED_POSTS_SQL),
    (medallion.gold_user_summary, medallion.GOLD_USER_SUMMARY_SQL),
    (medallion.medallion_rebuild, medallion.GOLD_USER_SUMMARY_SQL),
    (streams.gold_incremental_refresh, medallion.GOLD_USER_SUMMARY_SQL),
    (medallion.gate_not_null, medallion.GATE_NOT_NULL_SQL),
    (medallion.gate_non_negative, medallion.GATE_NON_NEGATIVE_SQL),
    (medallion.parquet_sink, medallion.PARQUET_SINK_SQL),
    (medallion.duplicate_user_ids, medallion.DUPLICATE_USER_IDS_SQL),
    (medallion.orphan_posts, medallion.ORPHAN_POSTS_SQL),
    (medallion.orphan_comments, medallion.ORPHAN_COMMENTS_SQL),
    (medallion.ingest_volume_by_day, medallion.INGEST_VOLUME_BY_DAY_SQL),
    (medallion.comment_count_distribution, medallion.COMMENT_COUNT_DISTRIBUTION_SQL),
    (medallion.posts_without_comments, medallion.POSTS_WITHOUT_COMMENTS_SQL),
    (medallion.company_summary, medallion.COMPANY_SUMMARY_SQL),
    (medallion.top_posts_per_user, medallion.TOP_POSTS_PER_USER_SQL),
    (medallion.silver_gold_reconcile, medallion.SILVER_GOLD_RECONCILE_SQL),
    (ingest.fetch_retry_outcome, ingest.FETCH_RETRY_OUTCOME_SQL),
    (ingest.fetch_retry_rounds, ingest.FETCH_RETRY_ROUNDS_SQL),
    (ingest.response_status_counts, ingest.RESPONSE_STATUS_COUNTS_SQL),
    (ingest.ingestion_stamp, ingest.INGESTION_STAMP_SQL),
    (ingest.json_posts, ingest.JSON_POSTS_SQL),
    (ingest.json_comments, ingest.JSON_COMMENTS_SQL),
    (ingest.bronze_ingest, ingest.BRONZE_INGEST_SQL),
    (streams.bronze_stream_ingest, ingest.BRONZE_INGEST_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    return v


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in os.listdir(sf001):
        if name.endswith(".parquet"):
            con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(sf001, name)}')")
    return con


@pytest.mark.parametrize("query,sql", PAIRS, ids=[f"{q.__module__.split('.')[-1]}.{q.__name__}" for q, _ in PAIRS])
def test_query_matches_reference_sql(spark, duck, sf001, query, sql):
    df = query(spark, sf001)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)
    result = duck.sql(sql)
    expected = sorted((tuple(_norm(x) for x in r) for r in result.fetchall()), key=repr)
    assert df.columns == result.columns
    assert got == expected


def test_csv_queries_cover_every_record(spark, sf001):
    scanned = csv_orders.csv_scan(spark, sf001).count()
    matched = csv_orders.union_by_name(spark, sf001).count()
    ordered = csv_orders.source_order(spark, sf001)
    assert 0 < matched <= scanned
    assert sorted(r.position for r in ordered.collect()) == list(range(1, matched + 1))
