"""Column functions against Python's own string, float and date behaviour."""

import math
import random
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions import orders as rules
from tidemark.functions.numbers import percentage, shortest_decimal_text
from tidemark.functions.text import strip_ws, word_count

WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0        　"
TEXT = st.text(alphabet=st.sampled_from(list(WHITESPACE) + list("ab,é😀​-.")), max_size=12)


def _one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=50, max_size=50))
def test_strip_and_words_match_python(spark, values):
    rows = _one_column(spark, values).select("v", strip_ws("v").alias("s"), word_count("v").alias("w")).collect()
    for r in rows:
        assert r.s == r.v.strip()
        assert r.w == len(r.v.split())


def test_word_count_examples(spark):
    rows = _one_column(spark, ["", " a  b\nc ", None, "zero​width", "　x y"]).select(
        word_count("v").alias("w")).collect()
    assert [r.w for r in rows] == [0, 3, None, 1, 2]


AMOUNTS = ["250.00", "-50.00", "", "0.00", "-0.0", "1e3", "1_000", "nan", "inf", "-inf", "+5", ".5", "5.",
           "1,000", "1d", "0x1p3", "1__0", "€12", "n/a", "-1e7", "12.5.1", "NaN", "Infinity", "-nan", "+nan",
           "1e", "e3", "-", "_1", "1_", "99.99", "100", "499.99", "500", "-0.00001", "1e-3", "-1.5e300"]


def _python_amount(text):
    try:
        value = float(text)
    except ValueError:
        return None, f"Invalid amount: {text}" if text else "Missing amount"
    return value, (f"Negative amount: {value}" if value < 0 else None)


def test_amount_rules_match_python(spark):
    t = F.col("v")
    value = rules.amount_value(t)
    rows = _one_column(spark, AMOUNTS).select("v", value.alias("x"), rules.amount_issue(t, value).alias("i")).collect()
    for r in rows:
        exp_value, exp_issue = _python_amount(r.v)
        assert r.i == exp_issue, r.v
        if exp_issue is None or exp_issue.startswith("Negative"):
            assert (math.isnan(r.x) and math.isnan(exp_value)) or r.x == exp_value, r.v


def test_negative_amount_text_matches_python_repr(spark):
    rng = random.Random(7)
    values = [-(10 ** rng.uniform(-300, 16)) for _ in range(5000)]
    values += [-1e-4, -9.999999999999999e-05, -0.1, -0.3, -1e15 - 0.5]
    values = [v for v in values if abs(v) < 1e16]
    rows = _one_column(spark, values, "v double").select("v", shortest_decimal_text(F.col("v")).alias("s")).collect()
    for r in rows:
        assert r.s == repr(r.v)


DATES = ["2026-01-15", "2026-1-5", "2024-02-29", "2025-02-29", "2026-02-30", "0000-01-01", "0001-01-01", "2026",
         "2026-01-15T00:00", "15/01/2026", "invalid_date", "", "2026-13-01", "2026-00-10", "2026-01- 5",
         "2026-01-05 ", "2026-001-01", "9999-12-31", "2026-12-00"]


def _python_date_ok(text):
    try:
        datetime.strptime(text, "%Y-%m-%d")
        return True
    except ValueError:
        return False


def test_date_rules_match_python(spark):
    t = F.col("v")
    rows = _one_column(spark, DATES).select("v", rules.order_day(t).alias("d")).collect()
    for r in rows:
        assert (r.d is not None) == _python_date_ok(r.v), r.v


def test_status_default_and_categories(spark):
    rows = _one_column(spark, ["", " \t", None, "Completed", " shipped "]).select(
        rules.status_default("v").alias("s")).collect()
    assert [r.s for r in rows] == ["unknown", "unknown", "unknown", "Completed", "shipped"]
    amounts = [0.0, -0.0, 99.99, 100.0, 499.99, 500.0, float("nan"), float("inf"), 50.0, 200.0, 600.0]
    cats = _one_column(spark, amounts, "v double").select(rules.amount_category(F.col("v")).alias("c")).collect()
    assert [r.c for r in cats] == ["zero", "zero", "small", "medium", "medium", "large", "large", "large",
                                   "small", "medium", "large"]


def test_percentage_rounds_like_python(spark):
    pairs = [(e, n) for n in range(1, 120) for e in range(0, n + 1)] + [(0, 0)]
    df = spark.createDataFrame(pairs, "e long, n long").select("e", "n", percentage(F.col("e"), F.col("n")).alias("r"))
    for r in df.collect():
        expected = float(f"{r.e / r.n * 100:.1f}") if r.n else 0.0
        assert r.r == expected, (r.e, r.n)


def test_issue_kinds(spark):
    msgs = ["Missing order_id", "Invalid date: ", "Negative amount: -5.0", "Invalid amount: a: b"]
    rows = _one_column(spark, msgs).select(rules.issue_kind(F.col("v")).alias("k")).collect()
    assert [r.k for r in rows] == ["Missing order_id", "Invalid date", "Negative amount", "Invalid amount"]
