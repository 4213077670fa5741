"""Reading the input tables of a data folder (one Parquet table per name)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

ORDER_RECORDS = "order_records"
ORDER_CSV_FILES = "order_csv_files"
API_USERS = "api_users"
API_POSTS = "api_posts"
API_COMMENTS = "api_comments"
API_RESPONSES = "api_responses"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir``, in the splits that its files and Spark's settings give."""
    return spark.read.parquet(table_path(data_dir, name))
