"""The incremental orders job, stopped after each of its writes."""

import itertools

import pytest

from tests.test_plans import plan_text
from tidemark.plans import orders_jobs

# Made up: three files of one order each, the second without a customer.
ROWS = [(f"f{n}", 1, f"2024-01-0{n}", str(n), name, "5.00", "2024-01-01", "new", None) for n, name in ((1, "Ann"), (2, ""), (3, "Bo"))]


def test_report_is_current_after_any_stop(spark, scratch, monkeypatch):
    columns = "source_file string, line_no long, landed_at string, order_id string, customer_name string, amount string, order_date string, status string, note string"
    records = spark.createDataFrame(ROWS, columns).withColumn("landed_at", orders_jobs.F.to_timestamp("landed_at"))
    writers = {name: getattr(orders_jobs, name) for name in ("write_parquet", "write_json")}
    for stop_after in itertools.count(1):
        left, job = iter(range(stop_after)), orders_jobs.IncrementalOrders(spark, f"{scratch}/{stop_after}")

        def stopping(write, left=left):
            def run(*args, **kwargs):
                if next(left, None) is None:
                    raise RuntimeError("stopped")
                return write(*args, **kwargs)

            return run

        stopped = False
        with monkeypatch.context() as patch:
            for name, write in writers.items():
                patch.setattr(orders_jobs, name, stopping(write))
            try:
                job.run(records)
            except RuntimeError:
                stopped = True
        job.run(records)
        report = spark.read.json(f"{scratch}/{stop_after}/quality_report").first()
        counts = spark.read.json(f"{scratch}/{stop_after}/issue_counts").collect()
        assert (report.total_records, report.valid_records, report.error_rate) == (3, 2, pytest.approx(33.3))
        assert [tuple(row) for row in counts] == [(1, "Missing customer_name")]
        if not stopped:
            break
    assert stop_after > 5


def test_a_run_reads_only_the_time_its_files_landed_in(spark, scratch, monkeypatch):
    columns = "source_file string, line_no long, landed_at string, order_id string, customer_name string, amount string, order_date string, status string, note string"
    # Made up: besides the three files, one that landed at no known time, and a row that landed long after the rest of its file.
    rows = [*ROWS, ("f0", 1, None, "4", *ROWS[0][4:]), ("f1", 2, "2024-03-01", "5", *ROWS[0][4:])]
    spark.createDataFrame(rows, columns).withColumn("landed_at", orders_jobs.F.to_timestamp("landed_at")).write.parquet(f"{scratch}/records")
    records, read = spark.read.parquet(f"{scratch}/records"), []
    between = orders_jobs.IncrementalOrders._landed_between
    monkeypatch.setattr(orders_jobs.IncrementalOrders, "_landed_between", lambda self, *args: read.append(between(*args)) or read[-1])
    job = orders_jobs.IncrementalOrders(spark, f"{scratch}/job")
    while job.run(records, max_files=1):
        pass
    assert [sorted(row.source_file for row in df.collect()) for df in read] == [["f0"], ["f0", "f1", "f1", "f2", "f3"], ["f0", "f2"], ["f0", "f3"]]
    pushed = next(line for line in plan_text(read[-1]).splitlines() if line.startswith("PushedFilters"))
    assert "GreaterThanOrEqual(landed_at" in pushed and "LessThanOrEqual(landed_at" in pushed
    assert sorted((r.source_file, r.line_no) for r in job.clean_rows().collect()) == [("f0", 1), ("f1", 1), ("f1", 2), ("f3", 1)]


def test_runs_over_one_table_list_its_files_once(spark, scratch, monkeypatch):
    columns = "source_file string, line_no long, landed_at string, order_id string, customer_name string, amount string, order_date string, status string, note string"
    # Made up: besides the three files, one that landed at no known time, and a record that is there twice.
    rows = [*ROWS, ("f0", 1, None, "4", *ROWS[0][4:]), ROWS[2]]
    records = spark.createDataFrame(rows, columns).withColumn("landed_at", orders_jobs.F.to_timestamp("landed_at"))
    records.write.parquet(f"{scratch}/order_records.parquet")
    listed, listing = [], orders_jobs.IncrementalOrders.landed_files
    monkeypatch.setattr(orders_jobs.IncrementalOrders, "landed_files", staticmethod(lambda table: listed.append(listing(table)) or listed[-1]))
    found = orders_jobs.orders_incremental_job(spark, scratch, runs=4, stop_first_run=True)
    assert sorted((r.source_file, r.line_no, r.order_id) for r in found.collect()) == [("f0", 1, "4"), ("f1", 1, "1"), ("f3", 1, "3"), ("f3", 1, "3")]
    assert len(listed) == 1 and not listed[0].storageLevel.useMemory
