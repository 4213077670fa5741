"""CSV files in a storage folder, read by byte ranges, so that many tasks share a large file.

Where a record starts in the middle of a file depends on everything before it: a line break inside quotes is data.
So a file is read twice, in parallel both times:

1. Each chunk is scanned once for every situation that its first byte can be in (inside quotes, inside a plain field,
   ...). The result says in which situation the next chunk starts, where the chunk's first record starts, and how
   many records do.
2. A pass over these few numbers, chunk after chunk, tells which situation really holds, and so each range's exact
   start, end and first record number.
3. The ranges, which now begin and end between records, are parsed independently.

The dialect is that of :mod:`tidemark.sources.csv_text`. Files are opened inside tasks with ``pyarrow.fs``, which knows
local folders, HDFS and the usual object stores; unlike Spark's readers it also sees names that start with ``_``.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.csv_text import ORDER_COLUMNS, matched_files

CHUNK_BYTES = 32 << 20
BATCH_ROWS = 4096

# What the next byte is: the start of a record or of a field, part of a plain or of a quoted field, or what follows a
# quote inside a quoted field, which either closed the field or is half of a doubled quote.
RECORD, FIELD, PLAIN, QUOTED, QUOTE = range(5)

_VALUE = rb'(?:"(?:[^"]++|"")*+"[^,\r\n]*+|[^",\r\n][^,\r\n]*+)?+'
_FIELDS = re.compile(rb"(?:" + _VALUE + rb"[,\r\n])*+")
_TO_RECORD_END = re.compile(rb"(?:" + _VALUE + rb",)*+" + _VALUE + rb"[\r\n]")
_RECORDS = re.compile(rb"[\r\n]++|((?:" + _VALUE + rb",)*+" + _VALUE + rb"[\r\n])")
_INSIDE_QUOTES = re.compile(rb'(?:[^"]++|"")*+')
_REST = re.compile(rb"[^,\r\n]*+")
_MARK = b"\xef\xbb\xbf"


def _leave_field(data: bytes, state: int) -> tuple[int, int]:
    """Where the field ends that the data starts in, and the situation there; the end of the data if it goes on."""
    at = 0
    if state == QUOTE:
        state, at = (QUOTED, 1) if data[:1] == b'"' else (PLAIN, 0)
    if state == QUOTED:
        at = _INSIDE_QUOTES.match(data, at).end()
        if at >= len(data) - 1:
            return len(data), QUOTE if at < len(data) else QUOTED
        state, at = PLAIN, at + 1
    if state == PLAIN:
        at = _REST.match(data, at).end()
        if at == len(data):
            return at, PLAIN
        state, at = FIELD if data[at : at + 1] == b"," else RECORD, at + 1
    return at, state


def _end_state(data: bytes, at: int, state: int) -> int:
    """The situation behind the last byte, from a place where a field starts."""
    end = _FIELDS.match(data, at).end()
    if end > at:
        state = FIELD if data[end - 1 : end] == b"," else RECORD
    tail = data[end:]
    if not tail:
        return state
    return _leave_field(tail[1:], QUOTED)[1] if tail[:1] == b'"' else PLAIN


def scan_chunk(data: bytes) -> list[tuple[int, int, int]]:
    """For each situation at the first byte: the one behind the last, the first record's offset or -1, and how many start.

    Blank lines are no records, but can be where the first one seems to start.
    """
    found, counted = [], {}
    for state in range(5):
        if not data:
            found.append((state, -1, 0))
            continue
        at, inside = _leave_field(data, state)
        if inside not in (RECORD, FIELD):
            found.append((inside, -1, 0))
            continue
        end = _end_state(data, at, inside)
        first = at
        if inside == FIELD:
            rest = _TO_RECORD_END.match(data, at)
            first = rest.end() if rest else -1
        if first == len(data):
            first = -1
        if first >= 0 and first not in counted:
            last, n = first, 0
            for match in _RECORDS.finditer(data, first):
                if match.start() != last:
                    break
                last, n = match.end(), n + (match.lastindex is not None)
            counted[first] = n + (last < len(data))
        found.append((end, first, counted.get(first, 0)))
    return found


def _open(folder: str, path: str):
    store, root = fs.FileSystem.from_uri(folder)
    return store.open_input_file(f"{root.rstrip('/')}/{path}")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file_path``, relative to ``folder``, and ``size`` in bytes of every file below it."""
    store, root = fs.FileSystem.from_uri(folder)
    root = root.rstrip("/")
    files = [(info.path[len(root) + 1 :], info.size) for info in store.get_file_info(fs.FileSelector(root, recursive=True)) if info.is_file]
    return spark.createDataFrame(files, "file_path string, size long")


def write_files(files: DataFrame, folder: str) -> int:
    """Write each row's ``content`` as the file ``file_path`` below ``folder``, from inside tasks; return their number."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                target = f"{root.rstrip('/')}/{path}"
                store.create_dir(target.rpartition("/")[0], recursive=True)
                with store.open_output_stream(target) as file:
                    file.write(content)
            yield pa.RecordBatch.from_pydict({"n": pa.array([batch.num_rows], pa.int64())})

    written = files.select("file_path", F.col("content").cast("binary")).mapInArrow(write, "n long")
    return written.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def record_ranges(files: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Byte ranges of ``files`` that hold whole records: ``file_path``, ``start``, ``end`` and ``first``.

    ``first`` is the number of the range's first record, the header being number 0. A range starts in each chunk in
    which a record starts. Empty files have none.
    """
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)).cast("long"), F.lit(chunk_bytes).cast("long"))
    chunks = files.where("size > 0").select("file_path", "size", F.explode(starts).alias("start"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size, start in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                with _open(folder, path) as file:
                    file.seek(start)
                    data = file.read(min(chunk_bytes, size - start))
                    if start < len(_MARK):
                        # A chunk may hold only part of the byte-order mark.
                        file.seek(0)
                        if file.read(len(_MARK)) == _MARK:
                            data = data[len(_MARK) - start :]
                skipped = min(chunk_bytes, size - start) - len(data)
                ends, firsts, counts = zip(*scan_chunk(data), strict=True)
                firsts = [first + skipped if first >= 0 else -1 for first in firsts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([size]), pa.array([start]), *(pa.array([list(x)], pa.list_(pa.int64())) for x in (ends, firsts, counts))],
                    ["file_path", "size", "start", "ends", "firsts", "counts"],
                )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, n, held = None, RECORD, 0, None
        for batch in batches:
            out = []
            for path, size, start, ends, firsts, counts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if path != current:
                    if held:
                        out.append((current, held[0], held[2], held[1]))
                    current, state, n, held = path, RECORD, 0, None
                if firsts[state] >= 0:
                    if held:
                        out.append((path, held[0], start + firsts[state], held[1]))
                    held = start + firsts[state], n, size
                    n += counts[state]
                state = ends[state]
            yield _ranges(out)
        yield _ranges([(current, held[0], held[2], held[1])] if held else [])

    summary = "file_path string, size long, start long, ends array<long>, firsts array<long>, counts array<long>"
    scanned = chunks.repartition("file_path", "start").mapInArrow(scan, summary)
    in_order = scanned.repartition("file_path").sortWithinPartitions("file_path", "start")
    return in_order.mapInArrow(join, "file_path string, start long, end long, first long")


def _ranges(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else ((),) * 4
    kinds = pa.string(), pa.int64(), pa.int64(), pa.int64()
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["file_path", "start", "end", "first"])


def _rows(data: bytes) -> Iterator[list[str]]:
    csv.field_size_limit(sys.maxsize)
    return filter(None, csv.reader(io.StringIO(data.decode("utf-8", "replace"), newline="")))


def _header(folder: str, path: str) -> list[str]:
    size = 1 << 16
    with _open(folder, path) as file:
        while True:
            file.seek(0)
            data = file.read(size).removeprefix(_MARK)
            start = len(data) - len(data.lstrip(b"\r\n"))
            if _TO_RECORD_END.match(data, start) or size >= file.size():
                return next(_rows(data), [])
            size *= 4


def read_records(
    spark: SparkSession, folder: str, pattern: str, columns=ORDER_COLUMNS, absent_as_null: bool = False, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """One row per data record of the matching files: ``file_path``, ``record_no`` (from 1) and ``columns``.

    ``pattern`` is relative to ``folder`` and names a file, a folder or files with wildcards; no match is a
    ``FileNotFoundError``. A column that the header lacks is '' (null with ``absent_as_null``), and so is a field
    that a short record lacks; surplus fields are ignored.
    """
    found = record_ranges(matched_files(list_files(spark, folder), pattern), folder, chunk_bytes)
    names = ["file_path", "record_no", *columns]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        headers: dict[str, list[str]] = {}

        def give(rows: list[list]) -> pa.RecordBatch:
            kinds = [pa.string(), pa.int64(), *[pa.string()] * len(columns)]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        for batch in batches:
            for path, start, end, first in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if path not in headers:
                    headers = {path: _header(folder, path)}
                header = headers[path]
                places = [header.index(name) if name in header else None for name in columns]
                with _open(folder, path) as file:
                    file.seek(start)
                    data = file.read(end - start)
                held = []
                for number, row in enumerate(_rows(data), first):
                    if number:
                        values = [(None if absent_as_null else "") if at is None else row[at] if at < len(row) else "" for at in places]
                        held.append([path, number, *values])
                    if len(held) == BATCH_ROWS:
                        yield give(held)
                        held = []
                if held:
                    yield give(held)

    schema = ", ".join(["file_path string", "record_no long", *(f"`{name}` string" for name in columns)])
    return found.repartition("file_path", "start").mapInArrow(parse, schema)
