"""Batch jobs over the order-records table: full validation and incremental, file-by-file runs."""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import quality, validation
from tidemark.plans.csv_orders import write_order_outputs
from tidemark.plans.orders import KEYS, order_records
from tidemark.session import work_dir
from tidemark.sources.sinks import write_json, write_parquet

CLEAN_SCHEMA = (
    "source_file string, line_no bigint, order_id string, customer_name string, amount double, "
    "order_date string, status string, amount_category string"
)
REPORT_SCHEMA = (
    "total_records bigint, valid_records bigint, error_records bigint, error_rate double, "
    "error_counts map<string,bigint>"
)


def orders_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the whole table, write clean rows, rejected rows and the report; return the report."""
    out = work_dir(spark, "orders_validation_job")
    write_order_outputs(order_records(spark, data_dir), out, keys=KEYS)
    return spark.read.schema(REPORT_SCHEMA).json(os.path.join(out, "quality_report"))


def json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three JSON outputs; return the clean orders read back from their output."""
    out = work_dir(spark, "json_sink")
    write_order_outputs(order_records(spark, data_dir), out)
    schema = ", ".join(CLEAN_SCHEMA.split(", ")[2:])
    return spark.read.schema(schema).json(os.path.join(out, "order_clean"))


RUN_TABLE_SCHEMAS = {
    "commits": "source_file string, landed_at timestamp, run string",
    "clean": CLEAN_SCHEMA + ", run string",
    "errors": (
        "source_file string, line_no bigint, raw struct<order_id:string,customer_name:string,amount:string,"
        "order_date:string,status:string,note:string>, issues array<string>, run string"
    ),
    "report": (
        "run string, total_records bigint, valid_records bigint, error_records bigint, issue string, count bigint"
    ),
}


class IncrementalOrders:
    """File-by-file validation into append-only outputs, with a durable commit log.

    Layout under ``root``:

    * ``clean/run=<id>/``, ``errors/run=<id>/``: rows appended by one run;
    * ``report/run=<id>/``: that run's counts and issue histogram;
    * ``commits/run=<id>/``: the source files the run committed, written last;
    * ``issue_counts/``, ``quality_report/``: one row per distinct message, and totals over
      committed runs (one row), refreshed after each commit;
    * ``reported/``: the number of runs that this report covers, written last.

    A run's outputs count only once its commit entry exists, so a run stopped
    midway leaves nothing visible and its files are taken again by the next run
    (under a new run id). A report that misses a committed run is refreshed by the next
    run, even if that finds no new files. Files are taken by set difference with the committed
    files, not by landing time, so late files are never skipped. The landing times of a run's files
    only bound what it reads: on a table written in that order, the rest of it is skipped.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        for name, schema in RUN_TABLE_SCHEMAS.items():
            empty = spark.createDataFrame([], schema)
            empty.write.mode("ignore").partitionBy("run").parquet(self._path(name))

    def _path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(RUN_TABLE_SCHEMAS[name]).parquet(self._path(name))

    def committed(self) -> DataFrame:
        """``(source_file, landed_at, run)`` of every committed file."""
        return self._read("commits")

    @staticmethod
    def landed_files(records: DataFrame) -> DataFrame:
        """``(source_file, landed_at, last_landed_at)`` of every file, from one pass over the whole table."""
        return records.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"), F.max("landed_at").alias("last_landed_at"))

    def pending_files(self, records: DataFrame, files: DataFrame | None = None) -> DataFrame:
        """The :meth:`landed_files` of ``records`` not yet committed; ``files`` has them if the caller listed them before."""
        files = self.landed_files(records) if files is None else files
        return files.join(self.committed().select("source_file"), "source_file", "left_anti")

    @staticmethod
    def _landed_between(records: DataFrame, start: int | None, end: int | None) -> DataFrame:
        """Rows that landed in a range of microseconds since 1970, or at no known time: a filter that the scan can use."""
        known = F.col("landed_at").between(*(F.timestamp_micros(F.lit(at).cast("long")) for at in (start, end)))
        return records.where(F.col("landed_at").isNull() | known)

    def run(self, records: DataFrame, max_files: int | None = None, stop_before_commit: bool = False,
            files: DataFrame | None = None) -> int:
        """Process up to ``max_files`` uncommitted files (oldest landing first); return files committed.

        Several runs over the same ``records`` can share one persisted list of its :meth:`landed_files`.
        """
        pending = self.pending_files(records, files)
        if max_files is not None:
            pending = pending.orderBy("landed_at", "source_file").limit(max_files)
        batch = pending.persist()
        try:
            found = batch.agg(
                F.count("*").alias("files"),
                F.unix_micros(F.min("landed_at")).alias("start"),
                F.unix_micros(F.max("last_landed_at")).alias("end"),
            ).first()
            if not found.files:
                if self._reported_runs() != self._runs().count():
                    self.refresh_report()
                return 0
            run_id = uuid.uuid4().hex
            rows = self._landed_between(records, found.start, found.end)
            rows = rows.join(batch.select("source_file"), "source_file", "left_semi")
            annotated = validation.annotate(rows).withColumn("run", F.lit(run_id)).persist()
            try:
                part = ("run",)
                write_parquet(validation.clean(annotated, keys=(*KEYS, "run")), self._path("clean"), partition_by=part)
                write_parquet(validation.rejected(annotated, keys=(*KEYS, "run")), self._path("errors"), partition_by=part)
                write_parquet(self._run_report(annotated, run_id), self._path("report"), partition_by=part)
            finally:
                annotated.unpersist()
            if stop_before_commit:
                return 0
            n = write_parquet(batch.drop("last_landed_at").withColumn("run", F.lit(run_id)), self._path("commits"), partition_by=part)
            self.refresh_report()
            return n
        finally:
            batch.unpersist()

    def _runs(self) -> DataFrame:
        return self.committed().select("run").distinct()

    def _reported_runs(self) -> int | None:
        """How many committed runs the report covers; None if there is no complete report."""
        try:
            row = self.spark.read.schema("runs bigint").json(self._path("reported")).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return row and row.runs

    def refresh_report(self) -> None:
        """Write the report over all committed runs, and then how many they are."""
        runs = self._runs().count()
        write_json(self.issue_counts(), self._path("issue_counts"))
        write_json(quality.with_rate(self.totals()), self._path("quality_report"))
        write_json(self.spark.createDataFrame([(runs,)], "runs bigint"), self._path("reported"))

    @staticmethod
    def _run_report(annotated: DataFrame, run_id: str) -> DataFrame:
        """One totals row (issue null) plus one row per issue message for this run."""
        totals = quality.quality_totals(annotated).select(
            F.lit(run_id).alias("run"), "total_records", "valid_records", "error_records",
            F.lit(None).cast("string").alias("issue"), F.lit(None).cast("bigint").alias("count"),
        )
        counts = quality.issue_counts(annotated).select(
            F.lit(run_id).alias("run"),
            *[F.lit(None).cast("bigint").alias(c) for c in ("total_records", "valid_records", "error_records")],
            "issue", F.col("count").cast("bigint"),
        )
        return totals.unionByName(counts)

    def _committed_rows(self, name: str) -> DataFrame:
        return self._read(name).join(self._runs(), "run", "left_semi").drop("run")

    def clean_rows(self) -> DataFrame:
        return self._committed_rows("clean")

    def rejected_rows(self) -> DataFrame:
        return self._committed_rows("errors")

    def totals(self) -> DataFrame:
        """Total, valid and rejected records of all committed runs."""
        return self._committed_rows("report").where(F.col("issue").isNull()).agg(
            *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("total_records", "valid_records", "error_records")]
        )

    def issue_counts(self) -> DataFrame:
        """Rejected records of all committed runs per full message (bad value included)."""
        rows = self._committed_rows("report").where(F.col("issue").isNotNull())
        return rows.groupBy("issue").agg(F.sum("count").cast("bigint").alias("count"))

    def quality_report(self) -> DataFrame:
        """Totals, rate and message histogram in one row, for inputs with few distinct messages.

        The row grows with the number of distinct messages; :meth:`issue_counts` has them as a table.
        """
        totals, counts = self.totals(), self.issue_counts()
        entries = counts.select(
            *[F.lit(None).cast("bigint").alias(c) for c in ("total_records", "valid_records", "error_records")],
            F.struct("issue", "count").alias("entry"),
        )
        merged = totals.withColumn("entry", F.lit(None).cast("struct<issue:string,count:bigint>")).unionByName(entries)
        report = merged.agg(
            *[F.max(c).alias(c) for c in ("total_records", "valid_records", "error_records")],
            F.map_from_entries(F.sort_array(F.collect_list("entry"))).alias("error_counts"),
        )
        return quality.with_rate(report).select(
            "total_records", "valid_records", "error_records", "error_rate", "error_counts"
        )


def orders_incremental_job(spark: SparkSession, data_dir: str, runs: int = 2, stop_first_run: bool = False) -> DataFrame:
    """Validate the table in ``runs`` incremental runs, oldest landed files first.

    With ``stop_first_run`` an extra first run stops before committing, as an
    interrupted run would. Returns the clean rows of all committed runs, which
    equal a single full run however the input was split.
    """
    records = order_records(spark, data_dir)
    job = IncrementalOrders(spark, work_dir(spark, "orders_incremental_job"))
    files = job.landed_files(records).persist()
    try:
        per_run = max(1, -(-files.count() // runs))
        if stop_first_run:
            job.run(records, max_files=per_run, stop_before_commit=True, files=files)
        while job.run(records, max_files=per_run, files=files):
            pass
    finally:
        files.unpersist()
    return job.clean_rows().select(*[c.split()[0] for c in CLEAN_SCHEMA.split(", ")])
