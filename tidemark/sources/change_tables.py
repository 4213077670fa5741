"""Tables that grow by small changes and are read by key.

Each epoch (a micro-batch or a run) adds its rows in a folder of its own; an epoch that is repeated after a stop
replaces exactly that folder. So that small files don't pile up, all earlier epochs are merged from time to time into
a new version of all tables, spread over folders by the hash of each table's key. Readers follow the newest complete
version and add the epochs after it. For a few keys they read only the folders that can hold them.

Folders of merged epochs and of earlier versions are no longer read; remove them when no reader needs them any more.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.published import current_version, new_version, switch_to
from tidemark.sources.sinks import read_written, write_parquet

EPOCH = "epoch"
BUCKET = "key_bucket"


def newest(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows that the latest epoch to mention their key holds; ``keys`` are not null."""
    last = rows.groupBy(*keys).agg(F.max(EPOCH).alias(EPOCH))
    return rows.join(last, [*keys, EPOCH], "left_semi")


@dataclass(frozen=True)
class ChangeTable:
    """``schema`` names the columns, ``key`` the one that rows are looked up by.

    ``merge`` reduces the rows, their epoch included, when epochs are merged; by default all stay.
    ``source`` names another table whose epochs this one shares, for a second way to look up its rows.
    """

    name: str
    schema: str
    key: str
    merge: Callable[[DataFrame], DataFrame] = lambda rows: rows
    source: str | None = None


class ChangeTables:
    """Several change tables under ``root``, merged together once ``merge_every`` epochs have come in."""

    def __init__(self, spark: SparkSession, root: str, tables: list[ChangeTable], merge_every: int = 20, buckets: int = 64):
        self.spark, self.root, self.merge_every, self.buckets = spark, root, merge_every, buckets
        self.tables = {table.name: table for table in tables}

    def _bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def _merged(self) -> tuple[str | None, int]:
        """The newest version's folder, and the last epoch in it: its name ends with that."""
        version = current_version(self.root)
        return version, int(version.rsplit("-", 1)[1]) if version else -1

    def append(self, name: str, rows: DataFrame, epoch: int) -> int:
        """Add the rows of ``epoch`` to a table, replacing those of an earlier attempt; return their number."""
        columns = [column.split()[0] for column in self.tables[name].schema.split(", ")]
        rows = rows.select(*columns, F.lit(epoch).cast("bigint").alias(EPOCH))
        return write_parquet(rows, os.path.join(self.root, "changes", name), partition_by=(EPOCH,))

    def rows(self, name: str, keys: DataFrame | None = None) -> DataFrame:
        """All rows of a table with their epoch, or those whose key is among ``keys``, a column of the key's name."""
        table, (version, until) = self.tables[name], self._merged()
        schema = f"{table.schema}, {EPOCH} bigint"
        found = read_written(self.spark, os.path.join(self.root, "changes", table.source or name), schema)
        found = found.where(F.col(EPOCH) > until)
        if version:
            merged = read_written(self.spark, os.path.join(version, name), f"{schema}, {BUCKET} int")
            if keys is not None:
                # At most as many numbers as there are buckets.
                wanted = [row[0] for row in keys.select(self._bucket(table.key)).distinct().collect()]
                merged = merged.where(F.col(BUCKET).isin(wanted))
            found = found.unionByName(merged.drop(BUCKET))
        return found if keys is None else found.join(keys, table.key, "left_semi")

    def merge_before(self, epoch: int) -> bool:
        """Merge all epochs before ``epoch``, which must be complete, if enough of them have come in since last time."""
        if epoch - 1 - self._merged()[1] < self.merge_every:
            return False
        version = f"{new_version(self.root)}-{epoch - 1}"
        for name, table in self.tables.items():
            rows = table.merge(self.rows(name).where(F.col(EPOCH) < epoch)).withColumn(BUCKET, self._bucket(table.key))
            # One file for each bucket, or several where a bucket is large.
            write_parquet(rows.hint("rebalance", BUCKET), os.path.join(version, name), partition_by=(BUCKET,))
        switch_to(self.root, version)
        return True
