"""Order-field rules as column expressions: amount, date, status and category.

Each rule mirrors how a plain Python validator reads the text (``float()``,
``strptime('%Y-%m-%d')``, ``str.strip()``), expressed without UDFs:
a regex guard decides what is a valid literal and a ``try_*`` function parses it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.numbers import shortest_decimal_text
from tidemark.functions.text import strip_ws

# Digit group: ASCII digits, single underscores allowed between two digits.
_DIGITS = r"[0-9]+(?:_[0-9]+)*"
# A number literal: optional sign, then digits[.digits] or .digits, optional
# exponent; or inf / infinity / nan in any case.
NUMBER_PATTERN = (
    rf"(?i)^[+-]?(?:(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:e[+-]?{_DIGITS})?"
    r"|inf|infinity|nan)\z"
)
# yyyy-m-d with a year 0001-9999, month 1-12 (one or two digits), and a day of
# one digit, two digits, or a space and one digit.
DATE_PATTERN = r"^(?!0000)[0-9]{4}-(?:1[0-2]|0?[1-9])-(?:3[01]|[12][0-9]|[0 ]?[1-9])\z"

MISSING_ORDER_ID = "Missing order_id"
MISSING_AMOUNT = "Missing amount"
INVALID_AMOUNT = "Invalid amount: "
NEGATIVE_AMOUNT = "Negative amount: "
INVALID_DATE = "Invalid date: "
MISSING_CUSTOMER = "Missing customer_name"
UNKNOWN_STATUS = "unknown"

# The six kinds of issue message, in rule order.
ISSUE_KINDS = [
    "Missing order_id",
    "Missing amount",
    "Invalid amount",
    "Negative amount",
    "Invalid date",
    "Missing customer_name",
]


# Characters of a plain number literal. Over this alphabet Java's double parser
# and Python's float() accept exactly the same strings.
_PLAIN_NUMBER_CHARS = "0123456789.+-eE"


def amount_value(text: Column) -> Column:
    """Parse stripped amount text into a double, null when it is not a number.

    Text made only of digits, sign, point and exponent letters goes straight
    to the parser; only text with underscores or letters (``inf``, ``nan``,
    ``1d``, ``0x1p3``...) is checked against the full literal pattern.
    """
    plain = F.translate(text, _PLAIN_NUMBER_CHARS, "") == ""
    no_underscores = F.replace(text, F.lit("_"), F.lit(""))
    # Java's parser rejects a signed NaN; Python accepts it, so drop that sign.
    unsigned_nan = F.when(F.lower(text).isin("+nan", "-nan"), F.lit("nan")).otherwise(no_underscores)
    return (
        F.when(text == "", F.lit(None).cast("double"))
        .when(plain, text.try_cast("double"))
        .when(text.rlike(NUMBER_PATTERN), unsigned_nan.try_cast("double"))
    )


def amount_issue(text: Column, value: Column) -> Column:
    """The amount message for stripped text and its parsed value, or null."""
    return (
        F.when(text == "", F.lit(MISSING_AMOUNT))
        .when(value.isNull(), F.concat(F.lit(INVALID_AMOUNT), text))
        .when(value < 0, F.concat(F.lit(NEGATIVE_AMOUNT), shortest_decimal_text(value)))
    )


def order_day(text: Column) -> Column:
    """Calendar date of stripped ``yyyy-m-d`` text, null when it is not a real date.

    The pattern fixes the shape (year 0001-9999, month 1-12, day 1-31); the day
    is then checked against the month's last day, so ``make_date`` only sees
    real dates.
    """
    parts = F.split(text, "-")
    year = parts[0].try_cast("int")
    month = F.try_element_at(parts, F.lit(2)).try_cast("int")
    day = F.trim(F.try_element_at(parts, F.lit(3))).try_cast("int")
    last_day = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(text.rlike(DATE_PATTERN), F.when(day <= last_day, F.make_date(year, month, day)))


def date_issue(text: Column, day: Column) -> Column:
    """'Invalid date: ' plus the text when the date did not parse, else null."""
    return F.when(day.isNull(), F.concat(F.lit(INVALID_DATE), text))


def required_issue(text: Column, message: str) -> Column:
    """``message`` when the stripped text is empty, else null."""
    return F.when(text == "", F.lit(message))


def status_default(status) -> Column:
    """Stripped status, or 'unknown' when blank or absent; case is kept."""
    s = strip_ws(status)
    return F.when(s == "", F.lit(UNKNOWN_STATUS)).otherwise(s)


def amount_category(amount: Column) -> Column:
    """zero (<= 0), small (< 100), medium (< 500), else large; NaN is large."""
    return (
        F.when(amount <= 0, F.lit("zero"))
        .when(amount < 100, F.lit("small"))
        .when(amount < 500, F.lit("medium"))
        .otherwise(F.lit("large"))
    )


def issue_kind(message: Column) -> Column:
    """Text before the first ': ', or the whole message when it has none."""
    return F.substring_index(message, ": ", 1)
