"""Numeric helpers: rounding and rendering that match correctly rounded output."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_one_decimal(x: Column) -> Column:
    """Round a double to one decimal place on its exact binary value, ties to even.

    ``format_number`` renders with ``HALF_EVEN`` on the exact value, which is what
    a correctly rounded ``'%.1f'`` rendering does; ``round``/``bround`` go through
    a decimal conversion first and disagree on some inputs.
    """
    return F.regexp_replace(F.format_number(x, 1), ",", "").cast("double")


def percentage(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` (divide first), 0.0 when ``whole`` is 0, one decimal."""
    raw = F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0), F.lit(0.0))
    return round_one_decimal(raw)


def shortest_decimal_text(v: Column) -> Column:
    """Render a double as the shortest round-trip decimal, as Python's ``repr`` does.

    ``-50.0`` gives ``-50.0`` and ``-1e7`` gives ``-10000000.0`` (plain digits,
    not Java's ``-1.0E7``); magnitudes below 1e-4 or from 1e16 use exponent
    form, ``-1e-05`` and ``-1.5e+16``. Infinities render as ``inf``/``-inf``
    and NaN as ``nan``.
    """
    plain = F.regexp_replace(v.cast("decimal(38,20)").cast("string"), "0+$", "")
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    java = v.cast("string")
    mantissa = F.regexp_replace(F.regexp_extract(java, r"^(-?[0-9.]+)E", 1), r"\.0$", "")
    exponent = F.regexp_extract(java, r"E(-?[0-9]+)$", 1).cast("int")
    scientific = F.concat(
        mantissa, F.lit("e"), F.when(exponent < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(exponent) < 10, F.concat(F.lit("0"), F.abs(exponent).cast("string")))
        .otherwise(F.abs(exponent).cast("string")),
    )
    mag = F.abs(v)
    return (
        F.when(F.isnan(v), F.lit("nan"))
        .when(v == F.lit(float("inf")), F.lit("inf"))
        .when(v == F.lit(float("-inf")), F.lit("-inf"))
        .when(v == 0, java)
        .when((mag >= F.lit(1e-4)) & (mag < F.lit(1e16)), plain)
        .otherwise(scientific)
    )
