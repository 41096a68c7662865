"""The log of loaded files, its summaries, and the seeds."""

import pytest

from starmart import jobs
from starmart.sources.raw import RawTables


@pytest.fixture(scope="module")
def log(spark, tiny):
    return jobs.run_log(spark, tiny).orderBy("log_id").collect()


def test_every_delivered_file_is_logged_once_in_arrival_order(spark, tiny, log):
    arrivals = {r.file_name: r for r in RawTables(spark, tiny).file_arrivals.collect()}
    assert len(log) == len(arrivals) and {r.source_file for r in log} == set(arrivals)
    assert [r.log_id for r in log] == list(range(1, len(log) + 1))
    for row in log:
        arrival = arrivals[row.source_file]
        assert row.batch_id == f"{arrival.arrived_at:%Y%m%d_%H%M%S}" and row.started_at <= row.finished_at
        assert row.load_type == ("incremental" if arrival.feed in ("sales", "returns") else "dims")
    assert [r.batch_id for r in log] == sorted(r.batch_id for r in log)


def test_log_agrees_with_the_contracts_and_the_landed_rows(spark, tiny, log):
    accepted = {r.file_name: r.accepted for r in jobs.sales_file_contract(spark, tiny).collect()}
    sales = [r for r in log if r.table_name == "fact_sales"]
    assert {r.source_file: r.status == "success" for r in sales} == accepted and not all(accepted.values())
    assert all((r.message is None) == (r.status == "success") and (r.row_count == 0 or r.status == "success") for r in log)
    assert sum(r.row_count for r in sales) == jobs.stage_sales(spark, tiny).count()


def test_summary_and_recent_loads(spark, tiny, log):
    summary = jobs.run_summary(spark, tiny).collect()
    assert sum(r.files for r in summary) == len(log)
    assert sum(r.rows_loaded for r in summary) == sum(r.row_count for r in log)
    assert sum(r.failed_files for r in summary) == sum(r.status == "failed" for r in log)
    recent = jobs.recent_loads(spark, tiny, 5).collect()
    assert [r.batch_id for r in recent] == sorted((r.batch_id for r in log), reverse=True)[:5]


def test_seeds_are_loaded_whole(spark, tiny):
    raw = RawTables(spark, tiny)
    assert jobs.seed_load(spark, tiny).count() == raw.product_subcategories.count()
