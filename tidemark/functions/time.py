"""Time-zone independent date and timestamp rendering.

Results must not depend on the session time zone, so UTC calendar dates and
ISO-8601 text are computed from epoch microseconds rather than with
``to_date``/``date_format`` (which use the session zone).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def iso_utc_text(ts: Column) -> Column:
    """``2025-03-04T02:15:09.123456+00:00``: UTC, microseconds always written."""
    micros = F.unix_micros(ts)
    day = F.floor(micros / F.lit(_MICROS_PER_DAY))
    rest = micros - day * F.lit(_MICROS_PER_DAY)

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_from_unix_date(day.cast("int")).cast("string"),
        F.lit("T"),
        two(F.floor(rest / F.lit(3_600_000_000))),
        F.lit(":"),
        two(F.floor(rest / F.lit(60_000_000)) % 60),
        F.lit(":"),
        two(F.floor(rest / F.lit(1_000_000)) % 60),
        F.lit("."),
        F.lpad((rest % F.lit(1_000_000)).cast("string"), 6, "0"),
        F.lit("+00:00"),
    )


def parse_iso_instant(text: Column) -> Column:
    """ISO-8601 text with an offset as an instant; null when unparsable."""
    return F.try_to_timestamp(text)
