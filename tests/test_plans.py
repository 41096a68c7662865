"""Physical plans stay on the JVM and scale: no Python UDFs, no nested-loop or
cartesian joins, no window without partitioning over fact-sized input, and
scans read only the columns they need."""

import contextlib
import datetime as dt
import io

import pytest

from starmart import jobs
from starmart.plans import facts as FX
from starmart.plans.checks import _sale_key_failures
from starmart.plans.mart import Mart
from starmart.plans.warehouse import SLICE, Warehouse
from starmart.session import new_workspace
from starmart.sources.raw import RawTables

QUERIES = ["executive_kpis", "monthly_trend", "regional_performance", "customer_segments", "top_products",
           "top_customers", "ytd_totals", "historical_margin", "sales_vs_returns", "role_kpis", "territory_growth",
           "check_suite", "return_losses", "sliced_kpis", "measure_query"]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", QUERIES)
def test_plans_stay_on_the_jvm_without_pairwise_joins(spark, tiny, name):
    plan = plan_of(getattr(jobs, name)(spark, tiny))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan, (name, bad)


def test_fact_and_history_builds_never_gather_into_one_partition(spark, tiny):
    mart = Mart.from_folder(spark, tiny)
    for df in (mart.fact_sales, mart.fact_returns, mart.snapshot_customers, mart.snapshot_products):
        assert "SinglePartition" not in plan_of(df)


def test_dimension_numbering_gathers_only_bucket_sizes(spark, tiny):
    plan = plan_of(Mart.from_folder(spark, tiny).dim_customer)
    lines = plan.splitlines()
    singles = [i for i, line in enumerate(lines) if "SinglePartition" in line]
    assert len(singles) == 1
    tree = plan.split("\n\n")[0]
    exchange_rows = [line for line in tree.splitlines() if "Exchange" in line]
    assert len(exchange_rows) >= 2


def test_report_scans_are_pruned(spark, tiny):
    plan = plan_of(jobs.executive_kpis(spark, tiny))
    fact_scans = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "order_number" in line]
    assert fact_scans and all("stock_date" not in s and "batch_id" not in s for s in fact_scans)
    assert "EqualTo(scd_is_current,true)" in plan


def test_facts_are_dealt_out_once(spark, tiny):
    """Grouping by key and writing by slice share one shuffle."""
    raw, wh = RawTables(spark, tiny), Warehouse(spark, new_workspace(spark, "test-plans"))
    stamps = ["timestamp_ntz'2024-01-02' loaded_at", "'b' batch_id"]
    sales = raw.sales_rows.selectExpr(
        "date_add(date'2024-01-01', length(product_key)) order_date", "date'2024-01-01' stock_date", "order_number", "1 product_key", "2 customer_key",
        "3 territory_key", "1S order_line_item", "1S order_quantity", *stamps)
    returns = raw.return_rows.selectExpr(
        "date_add(date'2024-01-01', length(product_key)) return_date", "1 territory_key", "2 product_key", "1S return_quantity", *stamps)
    for rows, key, date, delta in ((sales, FX.SALE_KEY, "order_date", FX.sales_delta),
                                   (returns, FX.RETURN_GRAIN, "return_date", FX.returns_delta)):
        tree = plan_of(delta(wh.dealt(rows, key, date, 3), SLICE)).split("\n\n")[0]
        assert tree.count("Exchange") == 1, tree


def test_rows_of_some_slices_are_shuffled_once(spark):
    wh = Warehouse(spark, new_workspace(spark, "test-plans"))
    rows = spark.range(100).selectExpr("id", "date_add(date'2024-01-01', int(id)) day")
    found = wh.within(rows, ["id", "day"], "day", 1, ["202402/0", "202403/0"])
    assert found.count() == 60
    assert plan_of(found).split("\n\n")[0].replace("BroadcastExchange", "").count("Exchange") == 1


def test_only_rows_with_repeated_keys_are_compared_in_full(spark):
    """Made-up sales: one key twice for one sale, one key for two sales, and two that are unique."""
    day = dt.date(2023, 1, 10)
    sales = spark.createDataFrame([("a", "o1", 1, day), ("a", "o1", 1, day), ("b", "o2", 1, day), ("b", "o3", 1, day),
                                   ("c", "o4", 1, day), ("d", "o4", 2, day)],
                                  "order_sk string, order_number string, order_line_item int, order_date date")
    checked = _sale_key_failures(sales)
    assert {tuple(r) for r in checked.collect()} == {("unique:fact_sales.order_sk", 4), ("grain:fact_sales", 2)}
    assert "Repartition" not in checked._jdf.queryExecution().optimizedPlan().toString()
