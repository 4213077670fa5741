"""Queries over the landed order-records table (``order_records``).

Each record is identified by ``(source_file, line_no)``. Validation is one
narrow stage over the scan; the reports below add one map-side combined
aggregate each.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import orders as rules
from tidemark.functions.text import strip_ws
from tidemark.operators import quality, validation
from tidemark.sources.tables import ORDER_RECORDS, read_table

KEYS = ["source_file", "line_no"]


def order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed order-records table."""
    return read_table(spark, data_dir, ORDER_RECORDS)


def annotated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order records with their parsed amount and the list of validation issues."""
    return validation.annotate(order_records(spark, data_dir))


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders with their record keys."""
    return validation.clean(annotated_records(spark, data_dir), keys=KEYS)


def strip_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five order fields stripped of leading/trailing Unicode whitespace."""
    rows = order_records(spark, data_dir)
    return rows.select(*KEYS, *[strip_ws(c).alias(c) for c in validation.ORDER_FIELDS])


def parse_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed amount and its issue, if any."""
    text = strip_ws("amount")
    value = rules.amount_value(text)
    return order_records(spark, data_dir).select(
        *KEYS, value.alias("amount_value"), rules.amount_issue(text, value).alias("amount_issue")
    )


def parse_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stripped date text, the calendar date it names, and its issue, if any."""
    text = strip_ws("order_date")
    day = rules.order_day(text)
    return order_records(spark, data_dir).select(
        *KEYS, text.alias("order_date_text"), day.alias("order_day"), rules.date_issue(text, day).alias("date_issue")
    )


def status_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's stripped status, 'unknown' when blank or absent."""
    return order_records(spark, data_dir).select(*KEYS, rules.status_default("status").alias("status"))


def amount_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category of every record whose amount itself is valid (other fields ignored)."""
    text = strip_ws("amount")
    value = rules.amount_value(text)
    return (
        order_records(spark, data_dir)
        .select(*KEYS, value.alias("amount"), rules.amount_issue(text, value).alias("_issue"))
        .where(F.col("_issue").isNull())
        .select(*KEYS, "amount", rules.amount_category(F.col("amount")).alias("amount_category"))
    )


def _rule(spark: SparkSession, data_dir: str, rule: str) -> DataFrame:
    return validation.rule_issue(order_records(spark, data_dir), rule).select(*KEYS, "issue")


def check_order_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose stripped order id is blank."""
    return _rule(spark, data_dir, "order_id")


def check_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose amount is missing, not a number, or negative, with the message."""
    return _rule(spark, data_dir, "amount")


def check_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose date is not a real yyyy-m-d calendar date, with the message."""
    return _rule(spark, data_dir, "order_date")


def check_customer_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose stripped customer name is blank."""
    return _rule(spark, data_dir, "customer_name")


def order_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's issues in rule order (empty for a valid record)."""
    return annotated_records(spark, data_dir).select(*KEYS, validation.ISSUES)


def order_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records: untouched fields and the reasons."""
    return validation.rejected(annotated_records(spark, data_dir), keys=KEYS)


def order_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean records: stripped text, parsed amount, defaulted status, amount category."""
    return clean_orders(spark, data_dir)


def quality_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All, valid and rejected record counts."""
    return quality.quality_totals(annotated_records(spark, data_dir))


def issue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records per full issue message, bad value included."""
    return quality.issue_counts(annotated_records(spark, data_dir))


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rejected records in percent, one decimal, 0.0 for no records."""
    return quality.error_rate(annotated_records(spark, data_dir))


def issue_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records per kind of issue (message text before ': ')."""
    return quality.issue_kind_counts(annotated_records(spark, data_dir))


def quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and error rate per landed file."""
    return quality.quality_by(annotated_records(spark, data_dir), "source_file")


def quality_by_landing_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and error rate per UTC day the files landed."""
    from tidemark.functions.time import utc_date

    annotated = annotated_records(spark, data_dir).withColumn("landing_day", utc_date(F.col("landed_at")))
    return quality.quality_by(annotated, "landing_day")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: totals, error rate and the message -> rejected-records map (nothing written)."""
    return quality.quality_report(annotated_records(spark, data_dir))


def orders_quality_drift(spark: SparkSession, data_dir: str, trailing_days: int = 7) -> DataFrame:
    """Per UTC landing day: error rate against the rate of the preceding ``trailing_days`` days.

    ``trailing_rate`` pools the records of the previous days (null when none
    landed); ``drift`` is the day's rate minus it, in percentage points. The
    window runs over one aggregated row per day, so its single partition holds
    as many rows as there are landing days.
    """
    from tidemark.functions.numbers import percentage, round_one_decimal
    from tidemark.functions.time import utc_date

    daily = quality.quality_by(
        annotated_records(spark, data_dir).withColumn("landing_day", utc_date(F.col("landed_at"))), "landing_day"
    ).withColumn("_day", F.unix_date("landing_day"))
    trailing = Window.orderBy("_day").rangeBetween(-trailing_days, -1)
    prior_total = F.sum("total_records").over(trailing)
    prior_errors = F.sum("error_records").over(trailing)
    return daily.select(
        "landing_day", "total_records", "error_records", "error_rate",
        F.when(prior_total > 0, percentage(prior_errors, prior_total)).alias("trailing_rate"),
    ).withColumn("drift", round_one_decimal(F.col("error_rate") - F.col("trailing_rate")))


def late_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files that arrived after a file that follows them in sequence, with their quality.

    Files are ordered by file name (which carries the landing sequence). A file
    is late when it landed after the earliest landing among all later files;
    ``late_by_hours`` says by how much. Jobs that take files by landing time
    would skip such files, which is why incremental runs take files by set
    difference. The window runs over one aggregated row per file.
    """
    per_file = quality.quality_by(annotated_records(spark, data_dir), "source_file").join(
        order_records(spark, data_dir).groupBy("source_file").agg(F.min("landed_at").alias("landed_at")),
        "source_file",
    )
    file_name = F.regexp_extract("source_file", r"[^/]+$", 0)
    later = Window.orderBy(file_name, F.col("source_file")).rowsBetween(1, Window.unboundedFollowing)
    with_next = per_file.withColumn("next_landed_at", F.min("landed_at").over(later))
    late_by = (F.unix_micros("landed_at") - F.unix_micros("next_landed_at")) / F.lit(3_600_000_000.0)
    return with_next.where(F.col("landed_at") > F.col("next_landed_at")).select(
        "source_file", "landed_at", "next_landed_at", late_by.alias("late_by_hours"),
        "total_records", "error_records", "error_rate",
    )


def approx_issue_message_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per issue kind: estimated distinct messages and exact occurrences."""
    return quality.issue_cardinality(annotated_records(spark, data_dir))


def _is_finite(c):
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def customer_totals(clean: DataFrame) -> DataFrame:
    """Per cleaned customer name: orders, total of finite amounts, and orders per category."""
    cat = F.col("amount_category")
    return clean.groupBy("customer_name").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(F.when(_is_finite(F.col("amount")), F.col("amount"))), F.lit(0.0)).alias("total_amount"),
        F.count_if(~_is_finite(F.col("amount"))).alias("nonfinite_orders"),
        *[F.count_if(cat == c).alias(f"{c}_orders") for c in ("zero", "small", "medium", "large")],
    )


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned customer name: orders, finite total amount, orders per category."""
    return customer_totals(clean_orders(spark, data_dir))


def top_customers_by_amount(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest finite totals; ties by name in code-point order.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps ``k`` rows).
    """
    top = (
        customer_totals(clean_orders(spark, data_dir))
        .orderBy(F.col("total_amount").desc(), F.col("customer_name").asc())
        .limit(k)
    )
    order = Window.orderBy(F.col("total_amount").desc(), F.col("customer_name").asc())
    return top.select(
        F.row_number().over(order).cast("bigint").alias("rank"), "customer_name", "total_amount", "orders"
    )


def monthly_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders per yyyy-MM of the order date and amount category."""
    day = rules.order_day(F.col("order_date"))
    month = F.concat(F.lpad(F.year(day).cast("string"), 4, "0"), F.lit("-"), F.lpad(F.month(day).cast("string"), 2, "0"))
    return (
        clean_orders(spark, data_dir)
        .select(month.alias("month"), "amount_category")
        .groupBy("month", "amount_category")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders per delivered status."""
    return clean_orders(spark, data_dir).groupBy("status").agg(F.count(F.lit(1)).alias("orders"))


def repeated_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids on two or more clean rows: occurrences, distinct versions, distinct files."""
    version = F.struct("customer_name", "amount", "order_date", "status")
    return (
        clean_orders(spark, data_dir)
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct(version).alias("versions"),
            F.count_distinct("source_file").alias("files"),
        )
        .where(F.col("occurrences") >= 2)
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct customer names per amount category and overall ('all').

    One HyperLogLog sketch per category (one pass over the clean orders);
    'all' is the union of those few sketches, a global aggregate that also
    yields a row (0) when there are no clean orders. ``lg_config_k`` 16 keeps
    the relative standard error near 0.4 %.
    """
    per_category = clean_orders(spark, data_dir).groupBy("amount_category").agg(
        F.hll_sketch_agg("customer_name", lg_config_k).alias("sketch")
    )
    categories = per_category.select(
        "amount_category", F.hll_sketch_estimate("sketch").cast("double").alias("distinct_customers")
    )
    overall = per_category.agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0)).cast("double").alias("distinct_customers")
    ).select(F.lit("all").alias("amount_category"), "distinct_customers")
    return categories.unionByName(overall)


@F.pandas_udf(T.StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """NFC normal form with full case folding (vectorized over an Arrow batch)."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).casefold())


def customer_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folded names carried by two or more distinct cleaned names.

    Names are first reduced to distinct values with their order counts, so the
    Python folding runs once per distinct name, not once per order.
    """
    names = clean_orders(spark, data_dir).groupBy("customer_name").agg(F.count(F.lit(1)).alias("orders"))
    return (
        names.withColumn("folded_name", fold_name(F.col("customer_name")))
        .groupBy("folded_name")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sort_array(F.collect_list("customer_name")).alias("names"),
            F.sum("orders").cast("bigint").alias("orders"),
        )
        .where(F.col("variants") >= 2)
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, input tables registered as views under their names).
# The tests run each statement next to the Spark query of the same name.
# ---------------------------------------------------------------------------

_WS = (
    r"\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)


def _strip_sql(col: str) -> str:
    return f"regexp_replace(coalesce({col}, ''), '^[{_WS}]+|[{_WS}]+\\z', '', 'g')"


_DATE_PATTERN_SQL = r"^[0-9]{4}-(1[0-2]|0?[1-9])-(3[01]|[12][0-9]|[0 ]?[1-9])$"

ANNOTATED_ORDERS_SQL = f"""
WITH t AS (
  SELECT source_file, line_no, landed_at,
         {_strip_sql('order_id')} AS oid, {_strip_sql('customer_name')} AS cname,
         {_strip_sql('amount')} AS amt, {_strip_sql('order_date')} AS dt, {_strip_sql('status')} AS st
  FROM order_records),
v AS (
  SELECT *,
    CASE WHEN regexp_matches(amt, '{rules.NUMBER_PATTERN}') THEN try_cast(regexp_replace(amt, '_', '', 'g') AS DOUBLE) END AS value,
    CASE WHEN regexp_matches(dt, '{_DATE_PATTERN_SQL}') AND dt NOT LIKE '0000%'
         THEN try(make_date(CAST(split_part(dt, '-', 1) AS INT), CAST(split_part(dt, '-', 2) AS INT),
                            CAST(trim(split_part(dt, '-', 3)) AS INT))) END AS day
  FROM t),
i AS (
  SELECT *,
    CASE WHEN oid = '' THEN 'Missing order_id' END AS i1,
    CASE WHEN amt = '' THEN 'Missing amount' WHEN value IS NULL THEN 'Invalid amount: ' || amt
         WHEN value < 0 THEN 'Negative amount: ' || CAST(value AS VARCHAR) END AS i2,
    CASE WHEN day IS NULL THEN 'Invalid date: ' || dt END AS i3,
    CASE WHEN cname = '' THEN 'Missing customer_name' END AS i4
  FROM v),
a AS (SELECT *, list_filter([i1, i2, i3, i4], lambda x: x IS NOT NULL) AS issues FROM i),
clean AS (
  SELECT source_file, line_no, oid AS order_id, cname AS customer_name, value AS amount, dt AS order_date,
         CASE WHEN st = '' THEN 'unknown' ELSE st END AS status,
         CASE WHEN value <= 0 THEN 'zero' WHEN value < 100 THEN 'small' WHEN value < 500 THEN 'medium'
              ELSE 'large' END AS amount_category,
         day
  FROM a WHERE len(issues) = 0)
"""

STRIP_FIELDS_SQL = ANNOTATED_ORDERS_SQL + """
SELECT source_file, line_no, oid AS order_id, cname AS customer_name, amt AS amount, dt AS order_date, st AS status
FROM t"""

PARSE_AMOUNT_SQL = ANNOTATED_ORDERS_SQL + "SELECT source_file, line_no, value AS amount_value, i2 AS amount_issue FROM i"

PARSE_ORDER_DATE_SQL = ANNOTATED_ORDERS_SQL + """
SELECT source_file, line_no, dt AS order_date_text, day AS order_day, i3 AS date_issue FROM i"""

STATUS_DEFAULT_SQL = ANNOTATED_ORDERS_SQL + """
SELECT source_file, line_no, CASE WHEN st = '' THEN 'unknown' ELSE st END AS status FROM t"""

AMOUNT_CATEGORY_SQL = ANNOTATED_ORDERS_SQL + """
SELECT source_file, line_no, value AS amount,
       CASE WHEN value <= 0 THEN 'zero' WHEN value < 100 THEN 'small' WHEN value < 500 THEN 'medium'
            ELSE 'large' END AS amount_category
FROM i WHERE i2 IS NULL"""

CHECK_ORDER_ID_SQL = ANNOTATED_ORDERS_SQL + "SELECT source_file, line_no, i1 AS issue FROM i WHERE i1 IS NOT NULL"
CHECK_AMOUNT_SQL = ANNOTATED_ORDERS_SQL + "SELECT source_file, line_no, i2 AS issue FROM i WHERE i2 IS NOT NULL"
CHECK_ORDER_DATE_SQL = ANNOTATED_ORDERS_SQL + "SELECT source_file, line_no, i3 AS issue FROM i WHERE i3 IS NOT NULL"
CHECK_CUSTOMER_NAME_SQL = ANNOTATED_ORDERS_SQL + "SELECT source_file, line_no, i4 AS issue FROM i WHERE i4 IS NOT NULL"

ORDER_CLEAN_SQL = ANNOTATED_ORDERS_SQL + """
SELECT source_file, line_no, order_id, customer_name, amount, order_date, status, amount_category FROM clean"""

QUALITY_TOTALS_SQL = ANNOTATED_ORDERS_SQL + """
SELECT count(*)::BIGINT AS total_records, count_if(len(issues) = 0)::BIGINT AS valid_records,
       count_if(len(issues) > 0)::BIGINT AS error_records
FROM a"""

ERROR_RATE_SQL = ANNOTATED_ORDERS_SQL + """
SELECT printf('%.1f', coalesce(count_if(len(issues) > 0)::DOUBLE / nullif(count(*), 0) * 100, 0.0))::DOUBLE AS error_rate
FROM a"""

ISSUE_COUNTS_SQL = ANNOTATED_ORDERS_SQL + """
SELECT issue, count(*)::BIGINT AS count FROM (SELECT unnest(issues) AS issue FROM a) GROUP BY issue"""

ISSUE_KIND_COUNTS_SQL = ANNOTATED_ORDERS_SQL + """
SELECT split_part(issue, ': ', 1) AS issue_kind, count(*)::BIGINT AS count
FROM (SELECT unnest(issues) AS issue FROM a) GROUP BY 1"""

QUALITY_BY_FILE_SQL = ANNOTATED_ORDERS_SQL + """
SELECT source_file, count(*)::BIGINT AS total_records, count_if(len(issues) = 0)::BIGINT AS valid_records,
       count_if(len(issues) > 0)::BIGINT AS error_records,
       printf('%.1f', count_if(len(issues) > 0)::DOUBLE / count(*) * 100)::DOUBLE AS error_rate
FROM a GROUP BY source_file"""

QUALITY_BY_LANDING_DAY_SQL = ANNOTATED_ORDERS_SQL + """
SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landing_day, count(*)::BIGINT AS total_records,
       count_if(len(issues) = 0)::BIGINT AS valid_records, count_if(len(issues) > 0)::BIGINT AS error_records,
       printf('%.1f', count_if(len(issues) > 0)::DOUBLE / count(*) * 100)::DOUBLE AS error_rate
FROM a GROUP BY 1"""

CUSTOMER_ORDER_SUMMARY_SQL = ANNOTATED_ORDERS_SQL + """
SELECT customer_name, count(*)::BIGINT AS orders,
       coalesce(sum(amount) FILTER (WHERE isfinite(amount)), 0.0) AS total_amount,
       count_if(NOT isfinite(amount))::BIGINT AS nonfinite_orders,
       count_if(amount_category = 'zero')::BIGINT AS zero_orders,
       count_if(amount_category = 'small')::BIGINT AS small_orders,
       count_if(amount_category = 'medium')::BIGINT AS medium_orders,
       count_if(amount_category = 'large')::BIGINT AS large_orders
FROM clean GROUP BY customer_name"""

TOP_CUSTOMERS_BY_AMOUNT_SQL = ANNOTATED_ORDERS_SQL + """,
s AS (SELECT customer_name, count(*)::BIGINT AS orders,
             coalesce(sum(amount) FILTER (WHERE isfinite(amount)), 0.0) AS total_amount
      FROM clean GROUP BY customer_name)
SELECT row_number() OVER (ORDER BY total_amount DESC, customer_name ASC)::BIGINT AS rank,
       customer_name, total_amount, orders
FROM s ORDER BY total_amount DESC, customer_name ASC LIMIT 10"""

MONTHLY_CATEGORY_COUNTS_SQL = ANNOTATED_ORDERS_SQL + """
SELECT strftime(day, '%Y-%m') AS month, amount_category, count(*)::BIGINT AS orders FROM clean GROUP BY 1, 2"""

STATUS_COUNTS_SQL = ANNOTATED_ORDERS_SQL + "SELECT status, count(*)::BIGINT AS orders FROM clean GROUP BY status"

REPEATED_ORDER_IDS_SQL = ANNOTATED_ORDERS_SQL + """
SELECT order_id, count(*)::BIGINT AS occurrences,
       count(DISTINCT {'c': customer_name, 'a': amount, 'd': order_date, 's': status})::BIGINT AS versions,
       count(DISTINCT source_file)::BIGINT AS files
FROM clean GROUP BY order_id HAVING count(*) >= 2"""

ORDERS_QUALITY_DRIFT_SQL = ANNOTATED_ORDERS_SQL + """,
daily AS (
  SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landing_day, count(*)::BIGINT AS total_records,
         count_if(len(issues) > 0)::BIGINT AS error_records,
         printf('%.1f', count_if(len(issues) > 0)::DOUBLE / count(*) * 100)::DOUBLE AS error_rate
  FROM a GROUP BY 1),
prior AS (
  SELECT *, sum(total_records) OVER w AS prior_total, sum(error_records) OVER w AS prior_errors
  FROM daily
  WINDOW w AS (ORDER BY landing_day RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT landing_day, total_records, error_records, error_rate,
       CASE WHEN prior_total > 0 THEN printf('%.1f', prior_errors::DOUBLE / prior_total * 100)::DOUBLE END
         AS trailing_rate,
       CASE WHEN prior_total > 0 THEN printf('%.1f', error_rate -
         printf('%.1f', prior_errors::DOUBLE / prior_total * 100)::DOUBLE)::DOUBLE END AS drift
FROM prior"""

LATE_FILE_REPORT_SQL = ANNOTATED_ORDERS_SQL + """,
per_file AS (
  SELECT source_file, min(landed_at) AS landed_at, count(*)::BIGINT AS total_records,
         count_if(len(issues) > 0)::BIGINT AS error_records,
         printf('%.1f', count_if(len(issues) > 0)::DOUBLE / count(*) * 100)::DOUBLE AS error_rate
  FROM a GROUP BY source_file),
ordered AS (
  SELECT *, min(landed_at) OVER (ORDER BY regexp_extract(source_file, '[^/]+$', 0), source_file
                                 ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_landed_at
  FROM per_file)
SELECT source_file, landed_at AT TIME ZONE 'UTC' AS landed_at, next_landed_at AT TIME ZONE 'UTC' AS next_landed_at,
       (epoch_us(landed_at) - epoch_us(next_landed_at)) / 3600000000.0 AS late_by_hours,
       total_records, error_records, error_rate
FROM ordered WHERE landed_at > next_landed_at"""
