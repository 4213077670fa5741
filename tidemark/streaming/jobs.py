"""Streaming jobs run over the tables of a data folder, each to completion (``availableNow``).

Each function starts its stream with a fresh checkpoint under the session's
work folder, processes everything present, and returns the sink's final state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import work_dir
from tidemark.sources.sinks import read_written
from tidemark.sources.tables import API_COMMENTS, API_POSTS, API_RESPONSES, API_USERS, ORDER_RECORDS
from tidemark.streaming import bronze, comments, gold, orders
from tidemark.streaming.common import EPOCH, stream_table

CLEAN_SCHEMA = (
    "source_file string, line_no bigint, order_id string, customer_name string, amount double, order_date string, "
    "status string, amount_category string"
)
WINDOWS_SCHEMA = f"window_start timestamp, total_records bigint, valid_records bigint, error_records bigint, {EPOCH} bigint"
FILES_SCHEMA = "source_file string, landed_at timestamp, records bigint, error_records bigint"
COUNTS_SCHEMA = f"postId bigint, comment_count bigint, {EPOCH} bigint"


def orders_stream_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order records through validation; return the clean rows delivered."""
    out = work_dir(spark, "orders_stream_validation")
    q = orders.start_validation(stream_table(spark, data_dir, ORDER_RECORDS), out, os.path.join(out, "_checkpoint"))
    q.awaitTermination()
    return read_written(spark, os.path.join(out, "clean"), CLEAN_SCHEMA)


def orders_stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order records into hourly quality windows; return the final counts."""
    out = work_dir(spark, "orders_stream_quality_windows")
    q = orders.start_quality_windows(stream_table(spark, data_dir, ORDER_RECORDS), out, os.path.join(out, "_checkpoint"))
    q.awaitTermination()
    return orders.current_windows(read_written(spark, os.path.join(out, "windows"), WINDOWS_SCHEMA))


def order_deliveries_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order records; return the deliveries that their files form, with sizes and rejected records."""
    out = work_dir(spark, "order_deliveries_stream")
    q = orders.start_file_counts(stream_table(spark, data_dir, ORDER_RECORDS), out, os.path.join(out, "_checkpoint"))
    q.awaitTermination()
    return orders.deliveries(read_written(spark, os.path.join(out, "files"), FILES_SCHEMA))


def comment_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Bronze comments into running counts per post; return the final counts."""
    out = work_dir(spark, "comment_counts_stream")
    q = comments.start_comment_counts(stream_table(spark, data_dir, API_COMMENTS), out, os.path.join(out, "_checkpoint"))
    q.awaitTermination()
    return comments.current_counts(read_written(spark, os.path.join(out, "counts"), COUNTS_SCHEMA))


def bronze_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the attempt log, landing each round once complete; return rows landed."""
    out = work_dir(spark, "bronze_stream_ingest")
    bronze_dir = os.path.join(out, "bronze")
    q = bronze.start_bronze_landing(stream_table(spark, data_dir, API_RESPONSES), bronze_dir,
                                    os.path.join(out, "_checkpoint"))
    q.awaitTermination()
    return bronze.landed_rounds(spark, bronze_dir)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the three Bronze tables, refreshing Silver and Gold per micro-batch; return Gold."""
    out = work_dir(spark, "gold_incremental_refresh")
    state, q = gold.start_refresh(
        stream_table(spark, data_dir, API_USERS),
        stream_table(spark, data_dir, API_POSTS),
        stream_table(spark, data_dir, API_COMMENTS),
        os.path.join(out, "tables"),
        os.path.join(out, "_checkpoint"),
    )
    q.awaitTermination()
    return state.gold()
