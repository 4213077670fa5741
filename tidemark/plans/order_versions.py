"""Jobs over orders that were sent more than once: the current version of each, and what became of rejected records."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import strip_ws
from tidemark.operators import validation
from tidemark.plans.orders import ANNOTATED_ORDERS_SQL, KEYS, annotated_records
from tidemark.session import work_dir
from tidemark.sources.sinks import read_written, write_parquet

VALUES = ["customer_name", "amount", "order_date", "status", "amount_category"]
VERSION = ["landed_at", *KEYS]


def latest_versions(clean: DataFrame) -> DataFrame:
    """One row per order id: the clean row that landed last, then that of the greatest file name and line.

    Each task first reduces its own rows to one per id, so an id that is sent over and over is no hot key.
    """
    latest = clean.groupBy("order_id").agg(F.max(F.struct(*VERSION, *VALUES)).alias("row"))
    return latest.select("order_id", *(f"row.{name}" for name in (*VALUES, *KEYS, "landed_at")))


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table of current orders, the latest clean version of each id, and return it."""
    path = os.path.join(work_dir(spark, "current_orders"), "current_orders")
    current = latest_versions(validation.clean(annotated_records(spark, data_dir), keys=(*KEYS, "landed_at")))
    write_parquet(current, path)
    return read_written(spark, path, current.schema)


def followed_up(annotated: DataFrame) -> DataFrame:
    """Every rejected record with the time at which the next clean record of its order id landed.

    ``corrected_at`` is null while none has, and always for a blank id. The search runs over the distinct
    landing times of each id, of which there are no more than landed files.
    """
    order_id = strip_ws("order_id").alias("order_id")
    is_clean = (F.size(validation.ISSUES) == 0).alias("is_clean")
    landings = annotated.select(order_id, "landed_at", is_clean).groupBy("order_id", "landed_at").agg(F.max("is_clean").alias("is_clean"))
    later = Window.partitionBy("order_id").orderBy("landed_at").rowsBetween(1, Window.unboundedFollowing)
    corrected = F.min(F.when(F.col("is_clean"), F.col("landed_at"))).over(later).alias("corrected_at")
    corrections = landings.where("order_id != ''").select("order_id", "landed_at", corrected).where("corrected_at is not null")
    rejected = validation.select_where(
        annotated, F.size(validation.ISSUES) > 0, (*KEYS, "landed_at"), [order_id, F.col(validation.ISSUES).alias("issues")]
    )
    return rejected.join(corrections, ["order_id", "landed_at"], "left").select(
        *KEYS, "order_id", "issues", "landed_at", "corrected_at"
    )


def rejected_order_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which rejected records were corrected by a clean one that landed later, and which are still open."""
    return followed_up(annotated_records(spark, data_dir))


CURRENT_ORDERS_SQL = ANNOTATED_ORDERS_SQL + """
SELECT order_id, customer_name, amount, order_date, status, amount_category, source_file, line_no,
       landed_at AT TIME ZONE 'UTC' AS landed_at
FROM clean JOIN (SELECT DISTINCT source_file, line_no, landed_at FROM order_records) USING (source_file, line_no)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1"""

REJECTED_ORDER_FOLLOWUP_SQL = ANNOTATED_ORDERS_SQL + """
SELECT r.source_file, r.line_no, r.oid AS order_id, r.issues, r.landed_at AT TIME ZONE 'UTC' AS landed_at,
       (SELECT min(c.landed_at) FROM a c WHERE len(c.issues) = 0 AND c.oid = r.oid AND c.landed_at > r.landed_at)
         AT TIME ZONE 'UTC' AS corrected_at
FROM a r WHERE len(r.issues) > 0"""
