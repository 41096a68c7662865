"""Runnable jobs: each takes a session and the folder of raw tables and returns
the job's result as a DataFrame. Reports read the folder's warehouse, which keeps its
state between calls below the session's checkpoint root; jobs that would change what
reports show keep warehouses of their own there. Verdicts and staged rows of returns,
customers and products don't wait for the first load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import audit as AU
from starmart.plans import checks as CK
from starmart.plans import contracts as C
from starmart.plans import facts as FX
from starmart.plans import loads as L
from starmart.plans import reports as R
from starmart.plans import trends as T
from starmart.plans import dimensions as D
from starmart.plans.mart import Mart
from starmart.plans.stored import current_mart, feed_mart, open_warehouse
from starmart.plans.warehouse import Warehouse
from starmart.session import new_workspace, stored
from starmart.sources.raw import RawTables
from starmart.streaming import ingest as I


def prepare(spark: SparkSession, root: str) -> str:
    """Bring the warehouse of a raw folder up to date; returns its location."""
    return current_mart(RawTables(spark, root)).loader.wh.root


def _mart(spark: SparkSession, root: str) -> Mart:
    """The warehouse of a raw folder with all delivered files loaded."""
    return current_mart(RawTables(spark, root))


# contracts and staging -----------------------------------------------------------
def _verdicts(report: DataFrame) -> DataFrame:
    return report.select("file_name", "rows", "bad_rows", "unknown_columns", "missing_columns", "accepted")


def sales_file_contract(spark, root):
    return _verdicts(_mart(spark, root).sales_report)


def returns_file_contract(spark, root):
    return _verdicts(feed_mart(RawTables(spark, root), "returns").returns_report)


def customer_extract_contract(spark, root):
    return _verdicts(feed_mart(RawTables(spark, root), "customers").customers_report).select("file_name", "rows", "bad_rows", "accepted")


def product_extract_contract(spark, root):
    return _verdicts(feed_mart(RawTables(spark, root), "products").products_report).select("file_name", "rows", "bad_rows", "accepted")


def schema_drift_report(spark, root):
    return C.schema_drift_report(RawTables(spark, root).file_arrivals)


def stage_sales(spark, root):
    return _mart(spark, root).stage_sales


def stage_returns(spark, root):
    return feed_mart(RawTables(spark, root), "returns").stage_returns


def stage_customers(spark, root):
    return feed_mart(RawTables(spark, root), "customers").stage_customers


def stage_products(spark, root):
    return feed_mart(RawTables(spark, root), "products").stage_products


# facts ------------------------------------------------------------------------------
def fact_sales(spark, root):
    return _mart(spark, root).fact_sales


def fact_returns(spark, root):
    return _mart(spark, root).fact_returns


def returns_rollup(spark, root):
    return FX.returns_rollup(_mart(spark, root).stage_returns)


def late_sales(spark, root, days: int = 30):
    return FX.late_sales(_mart(spark, root).fact_sales, days)


# history and dimensions ---------------------------------------------------------------
def snapshot_customers(spark, root):
    return _mart(spark, root).snapshot_customers


def snapshot_products(spark, root):
    return _mart(spark, root).snapshot_products


def dim_customer(spark, root):
    return _mart(spark, root).dim_customer


def dim_product(spark, root):
    return _mart(spark, root).dim_product


def dim_territory(spark, root):
    return _mart(spark, root).dim_territory


def dim_calendar(spark, root, start: dt.date | None = None, end: dt.date | None = None):
    """One row per day from ``start`` to before ``end``; by default the whole years with sales."""
    m = _mart(spark, root)
    if start and end:
        return D.dim_calendar(spark, start, end)
    first, last = m.calendar_range
    return D.dim_calendar(spark, start or first, end or last)


def product_hierarchy(spark, root):
    return _mart(spark, root).product_hierarchy


def scd1_corrections(spark, root):
    m = _mart(spark, root)
    return D.scd1_corrections(m.dim_customer, m.latest_customer_extract())


def seed_load(spark, root):
    """Load both seed tables into the warehouse and return the subcategory seed."""
    loader = _mart(spark, root).loader
    with loader.step("seed", _latest_arrival(loader.raw)) as entries:
        entries += loader.seeds()
    return loader.wh.current("mart/product_subcategories")


# checks -----------------------------------------------------------------------------------
def check_unique(spark, root):
    m = _mart(spark, root)
    return CK.check_unique_extracts(m.stage_customers, m.stage_products)


def check_not_null(spark, root):
    return CK.check_not_null(CK.tables_of(_mart(spark, root)))


def check_relationships(spark, root):
    return CK.check_relationships(CK.tables_of(_mart(spark, root)))


def check_grain(spark, root):
    return CK.check_grain(_mart(spark, root).stage_sales)


def check_current_keys(spark, root):
    m = _mart(spark, root)
    return CK.check_current_keys(m.fact_sales, m.dim_customer, m.dim_product)


def check_suite(spark, root):
    return CK.check_suite(_mart(spark, root))


# reports ----------------------------------------------------------------------------------
def executive_kpis(spark, root):
    return R.executive_kpis(_mart(spark, root).model())


def monthly_trend(spark, root):
    return R.monthly_trend(_mart(spark, root).model())


def orders_by_category(spark, root):
    return R.orders_by_category(_mart(spark, root).model())


def regional_performance(spark, root, continents=None):
    return R.regional_performance(_mart(spark, root).model(), continents)


def product_vs_target(spark, root, product_key: int = 200):
    m = _mart(spark, root)
    return R.product_vs_target(m.model(), m.raw.sales_targets, product_key)


def customer_trend(spark, root):
    return R.customer_trend(_mart(spark, root).model())


def customer_segments(spark, root):
    return R.customer_segments(_mart(spark, root).model())


def return_losses(spark, root):
    return R.return_losses(_mart(spark, root).model())


def high_return_products(spark, root, threshold: float = 0.05):
    return R.high_return_products(_mart(spark, root).model(), threshold)


def territory_growth(spark, root):
    return R.territory_growth(_mart(spark, root).model())


def top_products(spark, root, measure: str = "revenue", k: int = 10):
    return R.top_products(_mart(spark, root).model(), measure, k)


def top_customers(spark, root, k: int = 100):
    return R.top_customers(_mart(spark, root).model(), k)


def yoy_comparison(spark, root):
    return R.yoy_comparison(_mart(spark, root).model())


def ytd_totals(spark, root):
    return R.ytd_totals(_mart(spark, root).model())


def historical_margin(spark, root):
    m = _mart(spark, root)
    return R.historical_margin(m.fact_sales, m.dim_product)


def sales_vs_returns(spark, root):
    m = _mart(spark, root)
    return R.sales_vs_returns(m.fact_sales, m.fact_returns)


def role_kpis(spark, root):
    return R.role_kpis(_mart(spark, root).model())


def sliced_kpis(spark, root, continent="Europe", category="Camping"):
    return R.sliced_kpis(_mart(spark, root).model(), continent, category)


def what_if_profit(spark, root, adjustments=R.DEFAULT_ADJUSTMENTS):
    return R.what_if_profit(_mart(spark, root).model(), adjustments)


def territory_map(spark, root):
    return R.territory_map(_mart(spark, root).model())


def customer_cohorts(spark, root):
    return T.customer_cohorts(_mart(spark, root).model())


def price_change_response(spark, root, days: int = 90):
    m = _mart(spark, root)
    return T.price_change_response(m.fact_sales, m.dim_product, days)


def restated_months(spark, root, days: int = 7):
    m = _mart(spark, root)
    return T.restated_months(m.stage_sales, m.fact_sales, m.current_products, days)


def report_cube(spark, root):
    """Store the cube of report measures for dashboards and return it."""
    return stored(T.report_cube(_mart(spark, root).model()), "report_cube")


def approx_monthly_customers(spark, root):
    return R.approx_monthly_customers(_mart(spark, root).fact_sales)


def approx_order_value_quantiles(spark, root):
    return R.approx_order_value_quantiles(_mart(spark, root).model())


def customer_history_report(spark, root):
    return R.customer_history_report(_mart(spark, root).dim_customer)


def measure_query(spark, root, measures=("revenue", "profit", "orders", "returned_units", "return_rate"),
                  by=("continent", "category_name"), role: str | None = "executive", **slicers):
    """Any measures by any dimension attributes under slicers and a role."""
    model = _mart(spark, root).model()
    if role is not None:
        model = model.for_role(role)
    if slicers:
        model = model.slice(**slicers)
    return model.evaluate(list(measures), list(by))


# loads and the nightly run ---------------------------------------------------------------
def _latest_arrival(raw: RawTables) -> dt.datetime:
    return raw.file_arrivals.agg(F.max("arrived_at")).first()[0]


def _loader(spark, root, name: str = "main") -> L.Loader:
    raw = RawTables(spark, root)
    return L.Loader(open_warehouse(raw, name), raw)


def full_load(spark, root, run_time: dt.datetime | None = None):
    """Works in a warehouse of its own, as all rows get the run's stamp."""
    loader = _loader(spark, root, "full_load")
    return L.full_load(loader, run_time or _latest_arrival(loader.raw))


def incremental_load(spark, root, after: dt.datetime | None = None, upto: dt.datetime | None = None):
    """By default all files up to the latest arrival. Works in a warehouse of its own, as each run appends its rows."""
    loader = _loader(spark, root, "incremental_load")
    return L.incremental_load(loader, after, upto or _latest_arrival(loader.raw))


def dims_load(spark, root, run_time: dt.datetime | None = None):
    """Works in a warehouse of its own, as it passes over all extracts but the latest."""
    loader = _loader(spark, root, "dims_load")
    return L.dims_load(loader, run_time or _latest_arrival(loader.raw))


def nightly_refresh(spark, root, run_time: dt.datetime | None = None, raise_on_check_failure: bool = False):
    """Brings the warehouse that all reports read up to date and checks it."""
    loader = _loader(spark, root)
    return L.nightly_refresh(loader, run_time or _latest_arrival(loader.raw), raise_on_check_failure)


def withdraw_files(spark, root, files: list[str] | None = None):
    """Take wrongly delivered files back out; by default all resent sales and returns files. Works in a warehouse
    of its own, so that reports still show all files."""
    loader = _loader(spark, root, "withdraw_files")
    latest = _latest_arrival(loader.raw)
    loader.refresh(latest)
    if files is None:
        resent = F.col("feed").isin("sales", "returns") & F.col("file_name").endswith("_resend.csv")
        files = [r[0] for r in loader.raw.file_arrivals.where(resent).select("file_name").collect()]
    return L.withdraw_files(loader, files, latest)


def csv_load(spark, root, folder: str, unknown_columns: str = "drop", file: str | None = None):
    """Load the CSV files of a ``folder``, or one of them, whose arrivals the raw folder lists. Works in a warehouse
    of its own for each folder and way to treat unknown columns."""
    from starmart.plans.csv_loads import csv_load as load
    warehouse = open_warehouse(RawTables(spark, folder), f"csv_{unknown_columns}")
    return load(warehouse, RawTables(spark, root).file_arrivals, folder, unknown_columns, file)


def _streamed(spark, root, feed: str) -> L.Loader:
    """Stream all delivered files of a feed that its warehouse doesn't hold yet."""
    loader = _loader(spark, root, f"stream_{feed}")
    I.run_to_end(I.start_ingest(loader, f"{loader.raw.root}/file_arrivals.parquet", loader.wh.path("checkpoint"), [feed]))
    return loader


def stream_ingest(spark, root):
    """Pick up sales files as a stream; a later call goes on where the last one ended. Returns the sales fact."""
    return _streamed(spark, root, "sales").wh.current("mart/fact_sales")


def stream_returns_ingest(spark, root):
    """Pick up returns files as a stream. Returns the returns fact."""
    return _streamed(spark, root, "returns").wh.current("mart/fact_returns")


def streaming_revenue(spark, root):
    """Daily revenue and orders per territory, brought up to date after each micro-batch of sales files."""
    products = _mart(spark, root).current_products
    loader = _loader(spark, root, "streaming_revenue")
    I.run_to_end(I.start_ingest(
        loader, f"{loader.raw.root}/file_arrivals.parquet", loader.wh.path("checkpoint"), ["sales"],
        then=lambda: I.refresh_daily_revenue(loader, products)))
    return loader.wh.current(I.DAILY)


def _loaded_log(spark, root) -> DataFrame:
    """The stored log of loading every delivered file."""
    # Stored as bigint for whole-table loads; one file's lines fit an int.
    return _mart(spark, root).run_log.withColumn("row_count", F.col("row_count").cast("int"))


def run_log(spark, root):
    return _loaded_log(spark, root)


def run_summary(spark, root):
    return AU.run_summary(_loaded_log(spark, root))


def recent_loads(spark, root, k: int = 20):
    return AU.recent_loads(_loaded_log(spark, root), k)


def reconcile_counts(spark, root):
    m = _mart(spark, root)
    return AU.reconcile_counts(m.sales_report, m.stage_sales)


def sales_quarantine(spark, root):
    """Land valid lines and set aside invalid ones with their failed fields;
    returns the quarantine table."""
    from starmart.plans.quarantine import quarantine_load
    raw = RawTables(spark, root)
    wh = Warehouse(spark, new_workspace(spark, "sales_quarantine"))
    return quarantine_load(wh, raw)


# learned views -----------------------------------------------------------------------------
def order_forecast(spark, root, horizons: int = 3):
    from starmart.plans.analytics import order_forecast as forecast
    m = _mart(spark, root)
    return forecast(m.fact_sales, m.raw.sales_targets, horizons)


def return_risk_scores(spark, root):
    from starmart.plans.analytics import return_risk_scores as scores
    m = _mart(spark, root)
    return scores(m.fact_sales, m.fact_returns)


def customer_clusters(spark, root, k: int = 4):
    from starmart.plans.analytics import customer_clusters as clusters
    return clusters(_mart(spark, root).model().lines, k)


# relational export --------------------------------------------------------------------------
DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def relational_export(spark, root, url: str | None = None, table: str = "FACT_SALES"):
    """Truncate-and-refill a relational table from the sales fact, then append
    the latest batch's landing rows to a second table; returns the exported
    fact read back over JDBC. Without a URL an embedded database is created in
    a fresh folder of the workspace (visible to this process only)."""
    from starmart.sources.relational import export_table, read_table
    props = {}
    if url is None:
        url = f"jdbc:derby:{new_workspace(spark, 'relational_export')}/db;create=true"
        props = {"driver": DERBY_DRIVER}
    m = _mart(spark, root)
    fact = m.fact_sales
    export_table(fact, url, table, mode="replace", properties=props)
    latest = m.stage_sales.join(
        m.stage_sales.agg(F.max("loaded_at").alias("loaded_at")), "loaded_at", "left_semi")
    export_table(latest.drop("source_file"), url, f"{table}_DELTA", mode="append", properties=props)
    return read_table(spark, url, table, props)
