"""Unicode-aware whitespace handling as native column expressions.

Spark's one-argument ``trim`` only removes ASCII spaces and ``split(c, "\\s+")``
counts an empty string as one word. The jobs need the whitespace set that
Python's ``str.strip()`` and ``str.split()`` use, so stripping trims exactly that
character set and word counting splits on runs of it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace characters (Python's str.isspace set), as a Java regex class body:
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028,
# U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CLASS = (
    r"\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)

# The same characters as a plain string, for character-set trimming.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

SEPARATOR_PATTERN = rf"[{WHITESPACE_CLASS}]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing whitespace; a null value becomes ''.

    ``trim`` with a character set walks in from both ends without a regex.
    """
    return F.trim(F.coalesce(_col(c), F.lit("")), F.lit(WHITESPACE_CHARS))


def word_count(c) -> Column:
    """Number of maximal runs of non-whitespace characters; null stays null.

    Trim, then split on whitespace runs and take the size: no word strings are
    materialised as match results (``regexp_count`` collects every match).
    """
    text = _col(c)
    trimmed = F.trim(text, F.lit(WHITESPACE_CHARS))
    return (
        F.when(text.isNull(), F.lit(None))
        .when(trimmed == "", F.lit(0))
        .otherwise(F.size(F.split(trimmed, SEPARATOR_PATTERN)))
        .cast("bigint")
    )
