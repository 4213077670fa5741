"""API records exactly as delivered: each element's own text, and every value in it.

Spark's JSON functions rewrite numbers (1.50 becomes 1.5) and need a schema. Here a payload is cut into the texts of
its elements, and a record's text into its leaves, with numbers as they were written.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

LEAVES_SCHEMA = "array<struct<path: string, kind: string, value: string>>"


class _Number(str):
    """A number as written."""


_BLANK = " \t\r\n"


def _decoder() -> json.JSONDecoder:
    return json.JSONDecoder(parse_float=_Number, parse_int=_Number, parse_constant=_Number)


def element_texts(payload: str | None) -> list[str] | None:
    """The text of each element of a JSON array; null if the payload isn't one array and nothing else."""
    text = (payload or "").strip(_BLANK)
    if not text.startswith("["):
        return None
    decoder, found, at = _decoder(), [], 1
    skip = lambda at: at + len(text[at : at + 64]) - len(text[at : at + 64].lstrip(_BLANK))
    while True:
        while skip(at) != at:
            at = skip(at)
        if text[at : at + 1] == "]" and not found:
            break
        try:
            _, end = decoder.raw_decode(text, at)
        except (ValueError, RecursionError):
            return None
        found.append(text[at:end])
        while skip(end) != end:
            end = skip(end)
        at = end + 1
        if text[end : end + 1] != ",":
            at = end
            break
    return found if text[at:] == "]" else None


def leaves(record: str, without: str | None = None) -> list[tuple[str, str, str | None]]:
    """Path (JSON Pointer), kind and value of each leaf; a field ``without`` of the record is left out.

    A leaf is a string, a number, a boolean, a null, or an empty object or array. Numbers and booleans keep their
    text. If an object repeats a name, its last value counts.
    """
    value = _decoder().decode(record)
    if isinstance(value, dict) and without in value:
        del value[without]
        if not value:
            return []
    found, left = [], [("", value)]
    while left:
        path, value = left.pop()
        if isinstance(value, dict) and value:
            left += [(f"{path}/{name.replace('~', '~0').replace('/', '~1')}", own) for name, own in reversed(value.items())]
        elif isinstance(value, list) and value:
            left += [(f"{path}/{n}", own) for n, own in reversed(list(enumerate(value)))]
        elif isinstance(value, _Number):
            found.append((path, "number", str(value)))
        elif isinstance(value, str):
            # Half of a surrogate pair can be escaped in JSON but not stored as UTF-8.
            found.append((path, "string", value.encode("utf-8", "replace").decode()))
        elif isinstance(value, bool):
            found.append((path, "boolean", "true" if value else "false"))
        else:
            found.append((path, "null" if value is None else "object" if isinstance(value, dict) else "array", None))
    return found


@F.pandas_udf(ArrayType(StringType()))
def split_elements(payloads: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """:func:`element_texts` of a column."""
    for batch in payloads:
        yield batch.map(element_texts)


def record_leaves(records: DataFrame, keys: list[str], record: str = "record", without: str | None = None) -> DataFrame:
    """One row per leaf of each record: ``keys``, ``path``, ``kind`` and ``value`` (see :func:`leaves`)."""

    @F.pandas_udf(LEAVES_SCHEMA)
    def found(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(lambda text: [dict(zip(("path", "kind", "value"), leaf, strict=True)) for leaf in leaves(text, without)])

    return records.select(*keys, F.explode(found(F.col(record))).alias("leaf")).select(*keys, "leaf.*")
