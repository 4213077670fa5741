"""Small helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.session import checkpointed as saved

__all__ = ["CHUNK", "in_share", "map_chunks", "saved", "texts", "values"]

# Rows, and bytes of several rows, handled at a time inside a task, so that its working memory follows a few texts,
# not an Arrow batch.
CHUNK = 512
CHUNK_BYTES = 1 << 24


def texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text, under fixed names, so that no other column of ``docs`` can clash."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def values(column: pa.Array) -> list:
    """The Python values of a column. Lists of integers go through numpy, which is many times faster."""
    if not pa.types.is_list(column.type) or not pa.types.is_integer(column.type.value_type):
        return column.to_pylist()
    flat, lengths = column.flatten(), column.value_lengths()
    if flat.null_count:
        return column.to_pylist()
    items, ends = flat.to_numpy().tolist(), np.cumsum(lengths.fill_null(0).to_numpy()).tolist()
    return [None if n is None else items[end - n : end] for n, end in zip(lengths.to_pylist(), ends, strict=True)]


def map_chunks(df: DataFrame, chunk: Callable[[dict[str, list]], dict[str, object]], schema: str) -> DataFrame:
    """Apply ``chunk`` to column lists of at most :data:`CHUNK` rows; it returns the columns of ``schema``.

    Rows of over :data:`CHUNK_BYTES` together are handled in smaller groups, down to a single row.
    """
    target = StructType.fromDDL(schema)
    names = target.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(target)
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                part = batch.slice(at, CHUNK)
                while part.num_rows > 1 and part.nbytes > CHUNK_BYTES:
                    part = part.slice(0, part.num_rows // 2)
                at += part.num_rows
                out = chunk({name: values(part.column(i)) for i, name in enumerate(part.schema.names)})
                yield pa.RecordBatch.from_arrays([pa.array(out[n], arrow.field(n).type) for n in names], schema=arrow)

    return df.mapInArrow(run, schema)


def in_share(key: Column, parts: int, part: int) -> Column:
    """Whether the CRC-32 of ``key`` as text leaves remainder ``part``: a split that every run repeats."""
    return F.crc32(key.cast("string").cast("binary")) % parts == part
