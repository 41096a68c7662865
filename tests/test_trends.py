"""Reports over a small shop made up for the tests, with results worked out by hand."""

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starmart.operators.calendar import calendar_columns, date_spine
from starmart.plans import analytics as A
from starmart.plans import facts as FX
from starmart.plans import reports as R
from starmart.plans import trends as T
from starmart.plans.model import SalesModel

day = dt.date.fromisoformat
FACT = ("order_sk string, order_number string, order_line_item smallint, order_date date, stock_date date, product_key int, "
        "customer_key int, territory_key int, order_quantity smallint, loaded_at timestamp_ntz, batch_id string")


def sale(order, date, product, customer, territory, units, loaded=None):
    at = dt.datetime.combine(day(loaded or date), dt.time(9))
    return (f"{order}/{product}", order, product, day(date), None, product, customer, territory, units, at, str(at))


SALES = [
    sale("o1", "2023-01-10", 1, 70, 1, 2),            # 2 boots: 20.00
    sale("o1", "2023-01-10", 2, 70, 1, 1),            # and a hat: 5.00
    sale("o2", "2023-01-20", 1, 71, 2, 1, "2023-03-01"),  # known only in March
    sale("o3", "2023-03-05", 1, 70, 1, 4),
    sale("o4", "2023-03-06", 9, 72, 8, 1),            # unknown product and territory
]


@pytest.fixture(scope="module")
def shop(spark):
    versions = spark.createDataFrame([
        (1, 1, day("2022-01-01"), day("2023-02-01"), False, Decimal("8.00"), Decimal("5.0000")),
        (1, 2, day("2023-02-01"), None, True, Decimal("10.00"), Decimal("6.0000")),
        (2, 1, day("2022-01-01"), None, True, Decimal("5.00"), Decimal("1.0000"))],
        "product_key int, scd_version smallint, scd_start_date date, scd_end_date date, scd_is_current boolean, "
        "product_price decimal(10,2), product_cost decimal(12,4)")
    details = {"product_name": "name", "product_sku": "sku", "model_name": "model", "product_color": "red",
               "product_size": "M", "product_style": "U"}
    versions = versions.select("*", *[F.lit(v).alias(c) for c, v in details.items()])
    current = versions.where("scd_is_current")
    hierarchy = current.select("product_key", "product_name", F.lit(1).alias("product_subcategory_key"),
                               F.when(F.col("product_key") == 1, "Boots").otherwise("Hats").alias("subcategory_name"),
                               F.lit(1).alias("product_category_key"), F.lit("Wear").alias("category_name"))
    territory = spark.createDataFrame([(1, "North", "Norland", "Europe", None, None), (2, "South", "Sudland", "Europe", None, None)],
                                      "sales_territory_key int, region string, country string, continent string, "
                                      "latitude double, longitude double")
    customers = spark.createDataFrame([(70, "Ms", "A", "B", 30000, "Baker"), (71, None, "C", "D", 120000, "Smith")],
                                      "customer_key int, prefix string, first_name string, last_name string, annual_income int, "
                                      "occupation string").select(
        "*", *[F.lit("x").alias(c) for c in ("education_level", "marital_status", "gender", "home_owner")])
    returns = spark.createDataFrame([(day("2023-01-31"), 1, 1, 1), (day("2023-03-31"), 2, 2, 1)],
                                    "return_date date, territory_key int, product_key int, return_quantity int")
    sales = spark.createDataFrame(SALES, FACT)
    return SimpleNamespace(
        fact_sales=sales, monthly_units=FX.monthly_units(sales), monthly_counts=FX.monthly_counts(sales), fact_returns=returns, dim_product=versions, current_products=current,
        product_hierarchy=hierarchy, dim_territory=territory, current_customers=customers, raw=None,
        dim_calendar=date_spine(spark, day("2023-01-01"), day("2024-01-01")).select(*calendar_columns(F.col("date"))))


@pytest.fixture(scope="module")
def model(shop):
    return SalesModel.from_mart(shop)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_cohorts_keep_months_without_buyers(model):
    got = rows(T.customer_cohorts(model), "cohort_month", "months_since", "cohort_customers", "active_customers",
               "retention", "revenue", "value_per_customer")
    assert got == [(202301, 0, 2, 2, 1.0, Decimal(35), 17.5), (202301, 1, 2, 0, 0.0, Decimal(0), 17.5),
                   (202301, 2, 2, 1, 0.5, Decimal(40), 37.5), (202303, 0, 1, 1, 1.0, Decimal(0), 0.0)]


def test_price_change_compares_equal_windows(shop):
    """3 units at 8.00 - 5.00 before, none or 4 units at 10.00 - 6.00 after; the elasticity needs full windows."""
    columns = ["product_key", "scd_version", "units_before", "units_after", "profit_before", "profit_after", "elasticity"]
    assert rows(T.price_change_response(shop.fact_sales, shop.dim_product, 20), *columns) == [
        (1, 2, 1, 0, Decimal(3), Decimal(0), pytest.approx(-4.0))]
    assert rows(T.price_change_response(shop.fact_sales, shop.dim_product, 40), *columns) == [
        (1, 2, 3, 4, Decimal(9), Decimal(16), None)]


def test_late_sales_restate_their_month(shop):
    got = rows(T.restated_months(shop.fact_sales, shop.fact_sales, shop.current_products), "year_month", "closed_orders",
               "closed_revenue", "orders", "revenue", "revenue_change")
    assert got == [(202301, 1, Decimal(25), 2, Decimal(35), Decimal(10)), (202303, 2, Decimal(40), 2, Decimal(40), Decimal(0))]


def test_cube_recounts_each_level(model):
    cube = T.report_cube(model)
    total = cube.where("time_level = 'all' and territory_level = 'all' and product_level = 'all'").drop("unique_customers")
    assert rows(total, *R.executive_kpis(model).columns) == rows(R.executive_kpis(model), "*")
    january = cube.where("period = 202301 and territory_level = 'country' and product_level = 'category'")
    assert rows(january, "area", "product_group", "revenue", "orders", "unique_customers", "returned_units") == [
        ("Norland", "Wear", Decimal(25), 1, 1, 1), ("Sudland", "Wear", Decimal(10), 1, 1, 0)]
    for level, period in (("year", "year(order_date)"), ("month", "year(order_date) * 100 + month(order_date)")):
        counted = model.lines.groupBy(F.expr(period).alias("period")).agg(
            F.count_distinct("order_number").alias("orders"), F.count_distinct("customer_key").alias("unique_customers"))
        at_level = cube.where(f"time_level = '{level}' and territory_level = 'all' and product_level = 'all' and orders > 0")
        assert rows(at_level, *counted.columns) == rows(counted, *counted.columns)
    unknown = cube.where("time_level = 'all' and territory_level = 'continent' and area is null and product_level = 'all'")
    assert rows(unknown, "orders", "revenue") == [(1, Decimal(0))]


def test_cube_shuffles_sales_lines_once_by_order_and_once_by_customer(model):
    plan = T.report_cube(model)._jdf.queryExecution().executedPlan().toString().splitlines()
    for member in ("order_number", "customer_key"):
        assert len([line for line in plan if "Exchange" in line and f"{member}#" in line]) == 1


@pytest.mark.parametrize("slicers, orders, revenue", [
    ({"date": slice(day("2023-01-15"), day("2023-03-05"))}, 2, 50), ({"product_key": 2}, 1, 5),
    ({"occupation": "Baker"}, 2, 65), ({"month_name": ["January"], "country": "Norland"}, 1, 25),
    ({"subcategory_name": "Boots", "income_level": "High"}, 1, 10), ({"customer_key": 72}, 1, 0), ({"continent": None}, 4, 75)])
def test_slicers(model, slicers, orders, revenue):
    if "customer_key" in slicers:  # a customer who is in no extract
        with pytest.raises(ValueError):
            model.slice(**slicers).kpis()
        return
    assert rows(model.slice(**slicers).evaluate(["orders", "revenue"]), "*") == [(orders, Decimal(revenue))]


def test_grouping_by_any_attribute(model):
    assert rows(model.evaluate(["orders", "returned_units"], ["product_color", "quarter_name"]), "*") == [
        ("red", "Q1", 3, 2), (None, "Q1", 1, 0)]
    assert rows(model.evaluate(["revenue"], ["date", "full_name"]).where("date < '2023-01-15'"), "revenue", "full_name") == [
        (Decimal(25), "Ms A B")]


def test_growth_and_products(model):
    assert rows(R.territory_growth(model), "territory_key", "year", "revenue", "prior_revenue", "growth_rank") == [
        (1, 2023, Decimal(65), Decimal(0), 1), (2, 2023, Decimal(10), Decimal(0), 2), (8, 2023, Decimal(0), Decimal(0), 3)]
    assert rows(R.top_products(model, k=2), "rank", "product_key", "orders", "revenue", "return_rate") == [
        (1, 1, 3, Decimal(70), pytest.approx(1 / 3)), (2, 2, 1, Decimal(5), 1.0)]
    assert rows(R.regional_performance(model, ["Asia"]), "level", "revenue", "orders") == [("total", Decimal(0), 0)]


def test_product_reports_never_join_sales_lines_on_the_product(spark, model):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for report in (R.top_products(model), R.high_return_products(model)):
            plan = report._jdf.queryExecution().optimizedPlan().toString()
            below_joins = [line for line in plan.splitlines() if "order_number" in line and "Join" in line]
            assert not below_joins and plan.index("Aggregate") > plan.index("Join")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_return_risk_with_thousands_of_products(spark):
    """One product in ten comes back often; made-up sales of 5,000 products."""
    ids = spark.range(5000).select(F.col("id").cast("int").alias("product_key"), F.lit(1).alias("territory_key"))
    sales = ids.select("*", F.lit(day("2023-01-10")).alias("order_date"), F.lit(40).alias("order_quantity"))
    returns = ids.where("product_key % 10 = 0").select(
        "*", F.lit(day("2023-01-12")).alias("return_date"), F.lit(10).alias("return_quantity"))
    risk = A.return_risk_scores(sales, returns).groupBy((F.col("product_key") % 10 == 0).alias("often")).agg(
        F.min("risk_score").alias("low"), F.max("risk_score").alias("high"))
    found = {r.often: r for r in risk.collect()}
    assert found[True].low > 0.1 > found[False].high
