"""Validation of order records: per-rule checks, the issue list, and the clean/reject split.

Every rule runs on every row and the messages are kept in rule order:
order id, amount, date, customer name. A row with no issue is clean; any other
row is rejected with its untouched fields. All of it is one narrow stage: no
shuffle is needed to validate, so it scales with the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import orders as rules
from tidemark.functions.text import strip_ws

ORDER_FIELDS = ["order_id", "customer_name", "amount", "order_date", "status"]
RAW_FIELDS = ORDER_FIELDS + ["note"]

ISSUES = "issues"
AMOUNT_VALUE = "amount_value"


def with_missing_fields(df: DataFrame, fields=RAW_FIELDS) -> DataFrame:
    """Add absent order fields as null text, so files without e.g. ``status`` validate."""
    for name in fields:
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast("string"))
    return df


# Helper columns of an annotated frame: stripped texts and parsed values.
_TEXT = {f: f"_{f}_text" for f in ORDER_FIELDS}
_DAY = "_order_day"


def _staged(df: DataFrame) -> DataFrame:
    """Strip once, parse once: each later expression reads these columns by name.

    Keeping the stages as separate projections stops the optimizer from
    inlining (and so re-running) a parse in every expression that uses it.
    """
    df = with_missing_fields(df)
    df = df.select("*", *[strip_ws(f).alias(t) for f, t in _TEXT.items()])
    return df.select(
        "*",
        rules.amount_value(F.col(_TEXT["amount"])).alias(AMOUNT_VALUE),
        rules.order_day(F.col(_TEXT["order_date"])).alias(_DAY),
    )


def _issue_columns() -> dict[str, Column]:
    return {
        "order_id": rules.required_issue(F.col(_TEXT["order_id"]), rules.MISSING_ORDER_ID),
        "amount": rules.amount_issue(F.col(_TEXT["amount"]), F.col(AMOUNT_VALUE)),
        "order_date": rules.date_issue(F.col(_TEXT["order_date"]), F.col(_DAY)),
        "customer_name": rules.required_issue(F.col(_TEXT["customer_name"]), rules.MISSING_CUSTOMER),
    }


def annotate(df: DataFrame) -> DataFrame:
    """Add ``amount_value`` (parsed amount) and ``issues`` (all messages, rule order).

    The frame also carries helper columns (stripped texts, parsed date) that
    :func:`clean` reuses instead of stripping again.
    """
    checks = _issue_columns()
    issues = F.array_compact(F.array(checks["order_id"], checks["amount"], checks["order_date"], checks["customer_name"]))
    return _staged(df).withColumn(ISSUES, issues)


def rule_issue(df: DataFrame, rule: str) -> DataFrame:
    """Rows failing one rule (``order_id``, ``amount``, ``order_date``, ``customer_name``)."""
    return _staged(df).withColumn("issue", _issue_columns()[rule]).where(F.col("issue").isNotNull())


def select_where(df: DataFrame, keep: Column, keys, columns: list[Column]) -> DataFrame:
    """``keys`` and ``columns`` of the rows where ``keep`` holds, each computed once.

    A ``where`` on a computed column is pushed below the projection with the
    whole computation inlined, so every parse would run twice. Each row's
    output goes through ``inline_outer`` of a zero-or-one element array instead;
    the filter on its output cannot move below the generator (and the outer
    form, unlike ``inline``, makes the optimizer infer no filter of its own).
    """
    row = F.struct(*columns, keep.alias("_keep"))
    emitted = df.select(*keys, F.inline_outer(F.filter(F.array(row), lambda r: r["_keep"])))
    return emitted.where(F.col("_keep").isNotNull()).drop("_keep")


def clean(annotated: DataFrame, keys=()) -> DataFrame:
    """Clean rows of an annotated frame: stripped text, parsed amount, status default, category."""
    status = F.col(_TEXT["status"])
    return select_where(annotated, F.size(ISSUES) == 0, keys, [
        F.col(_TEXT["order_id"]).alias("order_id"),
        F.col(_TEXT["customer_name"]).alias("customer_name"),
        F.col(AMOUNT_VALUE).alias("amount"),
        F.col(_TEXT["order_date"]).alias("order_date"),
        F.when(status == "", F.lit(rules.UNKNOWN_STATUS)).otherwise(status).alias("status"),
        rules.amount_category(F.col(AMOUNT_VALUE)).alias("amount_category"),
    ])


def rejected(annotated: DataFrame, keys=()) -> DataFrame:
    """Rejected rows: the untouched fields as ``raw`` plus the ``issues`` list."""
    return select_where(annotated, F.size(ISSUES) > 0, keys, [
        F.struct(*[F.col(c) for c in RAW_FIELDS]).alias("raw"),
        F.col(ISSUES).alias(ISSUES),
    ])
