"""CSV files held as text (one row per landed file): matching, parsing, aligning.

Parsing runs inside the JVM with regular expressions over each file's text:
comma separator, double-quote quoting (a doubled quote is one quote, quoted
commas and line breaks stay in the field), LF, CRLF or CR record ends, one
leading byte-order mark dropped, blank lines skipped, first record = header.
Fields are matched by each file's own header *names*, never by position.
Possessive quantifiers keep the regex engine from backtracking (or recursing)
on long quoted fields.

One file is one row, so a file is parsed by one task; the table of files is
spread across the cluster like any other table. Files in storage, which may be
larger, are read by :mod:`tidemark.sources.csv_files`.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.positions import with_positions

ORDER_COLUMNS = ["order_id", "customer_name", "amount", "order_date", "status", "note"]

# A field is quoted only when it starts with '"': then '""' is a literal quote,
# line breaks and commas are data, and text after the closing quote is kept
# literally; an unterminated quote runs to the end of the text. Otherwise the
# field runs to the next comma or line break and quotes in it are literal.
_QUOTED = r'"(?:[^"]++|"")*+"[^,\r\n]*+'
_OPEN = r'"(?:[^"]++|"")*+\z'
_PLAIN = r'[^,\r\n]*+'
_FIELD_BODY = f"(?:{_QUOTED}|{_OPEN}|{_PLAIN})"
# One record: fields separated by commas, ended by CRLF, LF, CR or the end of the text.
_RECORD = rf"\G({_FIELD_BODY}(?:,{_FIELD_BODY})*+)(?:\r\n|\n|\r|\z)"
# One field of a record prefixed with ',': every match consumes its separator,
# so empty fields never make an empty match (after which \G could not continue).
_FIELD = rf"\G,({_FIELD_BODY})"


def _unquote(field: Column) -> Column:
    """Value of a raw field: a quoted field loses its quotes, ``""`` becomes ``"``, tail kept."""
    inner = F.regexp_replace(F.regexp_extract(field, r'(?s)^"((?:[^"]++|"")*+)', 1), '""', '"')
    tail = F.regexp_extract(field, r'(?s)^"(?:[^"]++|"")*+"(.*)$', 1)
    return F.when(field.startswith('"'), F.concat(inner, tail)).otherwise(field)


def _fields(record: Column) -> Column:
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1), _unquote)


def _records(content: str) -> Column:
    """The text of each record of a file, header first, without blank lines and byte-order mark."""
    text = F.regexp_replace(F.col(content), "^\ufeff", "")
    return F.filter(F.regexp_extract_all(text, F.lit(_RECORD), 1), lambda r: r != "")


def parse_records(files: DataFrame, content: str = "content", keep=("file_path",),
                  columns=ORDER_COLUMNS, absent_as_null: bool = False) -> DataFrame:
    """One row per data record: ``keep`` columns, ``record_no`` (1-based) and ``columns``.

    A column the header lacks is '' (or null with ``absent_as_null``); a field
    missing from a short record is ''; surplus fields are ignored.
    """
    lines = _records(content)
    parsed = files.select(
        *keep,
        _fields(F.try_element_at(lines, F.lit(1))).alias("_header"),
        F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))).alias("_records"),
    )
    # posexplode_outer plus a filter on its output: a plain posexplode would make
    # the optimizer push size(_records) > 0 into the scan and split each file twice.
    exploded = parsed.select(*keep, "_header", F.posexplode_outer("_records").alias("_pos", "_record"))
    exploded = exploded.where(F.col("_pos").isNotNull())
    exploded = exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("bigint").alias("record_no"),
        "_header",
        _fields(F.col("_record")).alias("_values"),
    )
    absent = F.lit(None).cast("string") if absent_as_null else F.lit("")
    out = []
    for name in columns:
        idx = F.array_position(F.col("_header"), name).cast("int")
        value = F.when(idx > 0, F.coalesce(F.try_element_at(F.col("_values"), idx), F.lit(""))).otherwise(absent)
        out.append(value.alias(name))
    return exploded.select(*keep, "record_no", *out)


def file_structure(files: DataFrame, expected: list[str], content: str = "content", keep=("file_path",)) -> DataFrame:
    """Per file: its header, how that differs from the ``expected`` columns, and how its records fit the header.

    ``short_records`` have fewer fields than the header and ``surplus_records`` more. A file without a
    header has empty lists. Names match exactly.
    """
    lines = files.select(*keep, _records(content).alias("_lines"))
    sized = lines.select(
        *keep,
        F.coalesce(_fields(F.try_element_at("_lines", F.lit(1))), F.array().cast("array<string>")).alias("header"),
        F.transform(F.slice("_lines", 2, F.greatest(F.size("_lines") - 1, F.lit(0))), lambda r: F.size(_fields(r))).alias("_sizes"),
    )
    names = F.array(*map(F.lit, expected))
    width = F.size("header")
    return sized.select(
        *keep,
        "header",
        F.filter(names, lambda name: ~F.array_contains("header", name)).alias("missing_columns"),
        F.filter("header", lambda name: ~name.isin(expected)).alias("extra_columns"),
        F.size("_sizes").cast("bigint").alias("records"),
        F.size(F.filter("_sizes", lambda n: n < width)).cast("bigint").alias("short_records"),
        F.size(F.filter("_sizes", lambda n: n > width)).cast("bigint").alias("surplus_records"),
    )


def glob_regex(pattern: str) -> str:
    """Java regex for a path pattern over relative paths.

    ``*`` matches within one path segment, ``**`` as a whole segment matches zero
    or more directories, names starting with '.' never match a wildcard, and a
    pattern without wildcards also matches the ``.csv`` files directly inside it
    when it names a directory.
    """
    segments = pattern.strip("/").split("/")
    parts = []
    for i, seg in enumerate(segments):
        last = i == len(segments) - 1
        if seg == "**":
            parts.append(r"(?:(?!\.)[^/]+/)*" if not last else r"(?:(?!\.)[^/]+/)*(?!\.)[^/]+")
            continue
        rx = r"(?!\.)" if seg.startswith("*") else ""
        for piece in re.split(r"(\*)", seg):
            if piece == "*":
                rx += "[^/]*"
            elif piece:
                rx += r"\Q" + piece + r"\E"
        parts.append(rx if last else rx + "/")
    body = "".join(parts)
    if "*" not in pattern:
        return rf"^{body}(?:/(?!\.)[^/]*\.csv)?\z"
    return rf"^{body}\z"


def match_files(files: DataFrame, pattern: str, path: str = "file_path") -> DataFrame:
    """Rows of ``files`` whose path matches ``pattern`` (see :func:`glob_regex`)."""
    return files.where(F.col(path).rlike(glob_regex(pattern)))


def matched_files(files: DataFrame, pattern: str, path: str = "file_path") -> DataFrame:
    """Like :func:`match_files`, but raises ``FileNotFoundError`` when nothing matches: a run needs input."""
    matched = match_files(files, pattern, path)
    if matched.select(path).isEmpty():
        raise FileNotFoundError(f"No input files match {pattern!r}")
    return matched


def resolve_files(files: DataFrame, pattern: str, path: str = "file_path") -> DataFrame:
    """Matched file paths with ``position``: 1-based rank in code-point order of the path.

    Raises ``FileNotFoundError`` when nothing matches.
    """
    return with_positions(matched_files(files, pattern, path), [path])
