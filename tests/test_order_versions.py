"""Current versions and corrections of orders, by hand-worked rows."""

from datetime import datetime

from tidemark.operators import validation
from tidemark.plans import order_versions

DAY = [None, *(datetime(2026, 1, day) for day in range(1, 6))]


def _annotated(spark, rows):
    full = [(file, line, DAY[day], order_id, name, "5", "2026-01-01", "ok", None) for file, line, day, order_id, name in rows]
    schema = (
        "source_file string, line_no bigint, landed_at timestamp, order_id string, customer_name string, "
        "amount string, order_date string, status string, note string"
    )
    return validation.annotate(spark.createDataFrame(full, schema))


ROWS = [
    ("a", 1, 1, " 7 ", "first"),
    ("b", 1, 3, "7", "latest, lower line"),
    ("b", 2, 3, "7", "latest"),
    ("a0", 9, 3, "7", "lower file"),
    ("c", 1, 4, "7", ""),
    ("a", 2, 1, "07", ""),
    ("a", 3, 2, "8", ""),
    ("a", 3, 2, "8", ""),
    ("d", 1, 2, "8", "same time"),
    ("e", 1, 5, "8", "later"),
    ("f", 1, 1, "", "no id"),
]


def test_latest_clean_version_wins(spark):
    clean = validation.clean(_annotated(spark, ROWS), keys=("source_file", "line_no", "landed_at"))
    current = {row.order_id: (row.customer_name, row.landed_at) for row in order_versions.latest_versions(clean).collect()}
    assert current == {"7": ("latest", DAY[3]), "8": ("later", DAY[5])}


def test_only_later_clean_records_correct(spark):
    found = order_versions.followed_up(_annotated(spark, ROWS)).collect()
    assert sorted((row.source_file, row.line_no, row.order_id, row.corrected_at) for row in found if row.order_id != "8") == [
        ("a", 2, "07", None), ("c", 1, "7", None), ("f", 1, "", None)
    ]
    assert [row.corrected_at for row in found if row.order_id == "8"] == [DAY[5], DAY[5]]
