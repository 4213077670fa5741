"""Queries and the orders job over landed CSV files (``order_csv_files``: path, landing time, text).

The orders job resolves the input pattern, parses each matched file by its own
header, validates every record and writes three JSON outputs: clean orders,
rejected rows (untouched fields and reasons) and the quality report.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import quality, validation
from tidemark.operators.positions import with_positions
from tidemark.session import work_dir
from tidemark.sources import csv_files, csv_text
from tidemark.sources.sinks import write_json
from tidemark.sources.tables import ORDER_CSV_FILES, read_table

# Input pattern of the orders job: every .csv file below the orders inbox.
ORDERS_PATTERN = "inbox/orders/**/*.csv"

CLEAN_SCHEMA = (
    "order_id string, customer_name string, amount double, order_date string, status string, amount_category string"
)


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed CSV files table: one row per file with its path, landing time and text."""
    return read_table(spark, data_dir, ORDER_CSV_FILES)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed file parsed by its own header; absent columns and short fields are ''."""
    return csv_text.parse_records(landed_files(spark, data_dir))


def csv_multi_file_scan(spark: SparkSession, data_dir: str, pattern: str = ORDERS_PATTERN) -> DataFrame:
    """The files a run reads, with their 1-based rank in code-point order of the path."""
    return csv_text.resolve_files(landed_files(spark, data_dir), pattern).select("position", "file_path")


def union_by_name(spark: SparkSession, data_dir: str, pattern: str = ORDERS_PATTERN) -> DataFrame:
    """Records of all matched files aligned by header name; a column a file lacks is null."""
    matched = csv_text.matched_files(landed_files(spark, data_dir), pattern)
    return csv_text.parse_records(matched, absent_as_null=True)


def source_order(spark: SparkSession, data_dir: str, pattern: str = ORDERS_PATTERN) -> DataFrame:
    """Records numbered in the order a sequential run meets them: by sorted path, then in file."""
    matched = csv_text.matched_files(landed_files(spark, data_dir), pattern)
    records = csv_text.parse_records(matched, columns=[]).select("file_path", "record_no")
    return with_positions(records, ["file_path", "record_no"]).select("position", "file_path", "record_no")


def order_file_audit(spark: SparkSession, data_dir: str, pattern: str = ORDERS_PATTERN) -> DataFrame:
    """Matched files with missing or unexpected columns and records that don't fit the header, which parsing hides."""
    matched = csv_text.matched_files(landed_files(spark, data_dir), pattern)
    return csv_text.file_structure(matched, validation.ORDER_FIELDS)


def write_order_outputs(records: DataFrame, output_dir: str, keys=(), with_map: bool = True) -> dict[str, int]:
    """Validate ``records`` and replace the JSON outputs under ``output_dir``.

    The annotated frame is persisted so that validation runs once for all outputs:
    clean orders, rejected rows, the quality report, and ``issue_counts``, which has
    one row per distinct message. ``with_map`` repeats these counts in the report's
    single row, for readers that expect them there; messages hold the bad values, so
    on large inputs that row is large and better left out.
    """
    annotated = validation.annotate(records).persist()
    counts = quality.issue_counts(annotated).persist()
    totals = quality.with_rate(quality.quality_totals(annotated))
    outputs = {
        "order_clean": validation.clean(annotated, keys=keys),
        "order_errors": validation.rejected(annotated, keys=keys),
        "issue_counts": counts,
        "quality_report": quality.quality_report(annotated, counts) if with_map else totals,
    }
    try:
        return {name: write_json(rows, os.path.join(output_dir, name)) for name, rows in outputs.items()}
    finally:
        counts.unpersist()
        annotated.unpersist()


def run_orders_job(files: DataFrame, pattern: str, output_dir: str) -> dict[str, int]:
    """Resolve ``pattern`` over ``files``, parse, validate and write; no match is an error."""
    return write_order_outputs(csv_text.parse_records(csv_text.matched_files(files, pattern)), output_dir, with_map=False)


def run_stored_orders_job(spark: SparkSession, folder: str, pattern: str, output_dir: str) -> DataFrame:
    """Run the orders job on CSV files below a storage folder; return the clean orders it wrote, with file and record.

    ``pattern`` is relative to ``folder``: a file, a folder, or a path with wildcards. No match is an error. Large
    files are shared by many tasks.
    """
    write_order_outputs(csv_files.read_records(spark, folder, pattern), output_dir, keys=("file_path", "record_no"), with_map=False)
    return spark.read.schema(f"file_path string, record_no bigint, {CLEAN_SCHEMA}").json(os.path.join(output_dir, "order_clean"))


def orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the orders job on the landed files; return the clean orders it wrote."""
    out = work_dir(spark, "orders_job")
    run_orders_job(landed_files(spark, data_dir), ORDERS_PATTERN, out)
    return spark.read.schema(CLEAN_SCHEMA).json(os.path.join(out, "order_clean"))
