"""Business reports on the measure layer.

Each report aggregates the facts once to its grain; comparisons across time
(previous month, same month last year, year to date) run on those aggregates,
whose size is the number of months or territories, not the number of lines.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.text import full_name, income_level
from starmart.operators.asof import asof_versions
from starmart.operators.calendar import month_spine, year_month
from starmart.plans.model import (
    PROFIT, REVENUE, SalesModel, orders_count, priced_totals, profit_sum, ratio, revenue_sum,
)


def executive_kpis(model: SalesModel) -> DataFrame:
    return model.kpis()


def monthly_trend(model: SalesModel) -> DataFrame:
    """Every calendar month from the first to the last with sales (empty months
    as zeros) with month-over-month deltas; the month before the first counts 0."""
    monthly = _monthly_money(model).join(model.monthly_counts, "month")
    bounds = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    months = month_spine(bounds, "first", "last").join(monthly, "month", "left")
    w = Window.orderBy("month")
    revenue = F.coalesce("revenue", F.lit(0).cast(REVENUE))
    orders = F.coalesce("orders", F.lit(0).cast("bigint"))
    filled = months.select("month", revenue.alias("revenue"),
                           F.coalesce("profit", F.lit(0).cast(PROFIT)).alias("profit"),
                           orders.alias("orders"))
    prev_rev = F.coalesce(F.lag("revenue").over(w), F.lit(0).cast(REVENUE))
    prev_orders = F.coalesce(F.lag("orders").over(w), F.lit(0).cast("bigint"))
    return filled.select(
        year_month("month").alias("year_month"), "revenue", "profit", "orders",
        (F.col("revenue") - prev_rev).cast(REVENUE).alias("mom_revenue_delta"),
        (F.col("orders") - prev_orders).cast("bigint").alias("mom_orders_delta"),
        ratio(F.col("revenue") - prev_rev, prev_rev).alias("mom_revenue_pct"))


def orders_by_category(model: SalesModel) -> DataFrame:
    cats = model.products.select("product_key", "category_name")
    return (model.lines.join(cats, "product_key", "left").groupBy("category_name")
            .agg(orders_count().alias("orders"), revenue_sum().alias("revenue")))


def regional_performance(model: SalesModel, continents: list[str] | None = None) -> DataFrame:
    """Country rows, continent subtotals and a grand total, each recounting
    distinct orders. With a continent filter, other and unknown territories are
    left out; without one, unknown territories count only in the total."""
    t = model.territory.select(F.col("sales_territory_key").alias("territory_key"), "continent", "country")
    lines = model.lines.join(t, "territory_key", "left")
    if continents:
        lines = lines.where(F.col("continent").isin(*continents))
    measures = [revenue_sum().alias("revenue"), profit_sum().alias("profit"), orders_count().alias("orders")]
    g = lines.rollup("continent", "country").agg(*measures, F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, "country").when(F.col("_gid") == 1, "continent").otherwise("total")
    parts = (g.where((F.col("_gid") == 3) | F.col("continent").isNotNull())
             .select(level.alias("level"), "continent", "country", "revenue", "profit", "orders"))
    # Without lines the rollup has no total; a row of zeros adds one and changes no other.
    none = model.lines.sparkSession.range(1).select(
        F.lit("total").alias("level"), F.lit(None).cast("string").alias("continent"),
        F.lit(None).cast("string").alias("country"), F.lit(0).cast(REVENUE).alias("revenue"),
        F.lit(0).cast(PROFIT).alias("profit"), F.lit(0).cast("bigint").alias("orders"))
    return parts.unionByName(none).groupBy("level", "continent", "country").agg(
        revenue_sum().alias("revenue"), profit_sum().alias("profit"), F.sum("orders").cast("bigint").alias("orders"))


def product_vs_target(model: SalesModel, targets: DataFrame, product_key: int = 200) -> DataFrame:
    """One product's months (with a line or a target) against its targets."""
    units = (model.sales.where(F.col("product_key") == product_key)
             .groupBy("product_key", F.trunc("order_date", "month").alias("target_month"))
             .agg(orders_count().alias("orders"), F.sum("order_quantity").alias("order_quantity")))
    monthly = priced_totals(units, model.current_products).select("target_month", "orders", "revenue", "profit")
    goal = (targets.where(F.col("product_key") == product_key)
            .select("target_month", "target_orders", "target_revenue").distinct())
    j = monthly.join(goal, "target_month", "full_outer")
    orders = F.coalesce("orders", F.lit(0).cast("bigint"))
    revenue = F.coalesce("revenue", F.lit(0).cast(REVENUE))
    return j.select(
        "target_month", orders.alias("orders"), revenue.alias("revenue"),
        F.coalesce("profit", F.lit(0).cast(PROFIT)).alias("profit"),
        F.col("target_orders").cast("bigint").alias("target_orders"),
        F.col("target_revenue").cast("decimal(14,2)").alias("target_revenue"),
        (orders - F.col("target_orders")).cast("bigint").alias("orders_gap"),
        (revenue - F.col("target_revenue")).cast("decimal(27,2)").alias("revenue_gap"))


def customer_trend(model: SalesModel) -> DataFrame:
    g = _monthly_money(model).join(model.monthly_counts, "month")
    return g.select(year_month("month").alias("year_month"), "unique_customers", "revenue",
                    ratio(F.col("revenue"), F.col("unique_customers")).alias("revenue_per_customer"))


def customer_segments(model: SalesModel) -> DataFrame:
    """Orders and revenue by income level and, separately, by occupation, in one
    pass with grouping sets; lines without a current customer fall in NULL."""
    c = model.customers.select("customer_key", income_level(F.col("annual_income")).alias("income_level"),
                               "occupation")
    lines = model.lines.join(c, "customer_key", "left")
    g = lines.groupingSets([["income_level"], ["occupation"]], "income_level", "occupation").agg(
        orders_count().alias("orders"), revenue_sum().alias("revenue"), F.grouping_id().alias("_gid"))
    kind = F.when(F.col("_gid") == 1, "income_level").otherwise("occupation")
    return g.select(kind.alias("segment_type"),
                    F.when(F.col("_gid") == 1, F.col("income_level")).otherwise(F.col("occupation"))
                    .alias("segment"), "orders", "revenue")


def return_losses(model: SalesModel) -> DataFrame:
    """Returned units and their value at the current list price, by territory
    and category; returns of unknown products add units but no value."""
    p = model.products.select("product_key", "category_name", "product_price")
    r = model.returns.join(p, "product_key", "left")
    value = (F.col("return_quantity") * F.col("product_price")).cast("decimal(16,2)")
    return r.groupBy("territory_key", "category_name").agg(
        F.sum("return_quantity").cast("bigint").alias("returned_units"),
        F.coalesce(F.sum(value), F.lit(0)).cast(REVENUE).alias("lost_revenue"))


def _per_product(model: SalesModel) -> DataFrame:
    sales = priced_totals(model.sales.groupBy("product_key").agg(
        orders_count().alias("orders"), F.sum("order_quantity").alias("order_quantity")), model.current_products)
    rets = model.returns.groupBy("product_key").agg(
        F.sum("return_quantity").cast("bigint").alias("returned_units"))
    return (sales.join(rets, "product_key", "left")
            .withColumn("returned_units", F.coalesce("returned_units", F.lit(0).cast("bigint"))))


def high_return_products(model: SalesModel, threshold: float = 0.05) -> DataFrame:
    per = _per_product(model).where(F.col("orders") > 0)
    names = model.products.select("product_key", "product_name")
    rate = ratio(F.col("returned_units"), F.col("orders"))
    return (per.withColumn("return_rate", rate).where(F.col("return_rate") > threshold)
            .join(names, "product_key", "left")
            .select("product_key", "product_name", "orders", "returned_units", "return_rate"))


def top_products(model: SalesModel, measure: str = "revenue", k: int = 10) -> DataFrame:
    """The k products with the highest measure (orders, revenue or return rate),
    ties by product key, NULLs last, showing all three measures."""
    if measure not in ("orders", "revenue", "return_rate"):
        raise ValueError(f"unknown ranking measure {measure!r}")
    per = _per_product(model).withColumn(
        "return_rate", ratio(F.col("returned_units"), F.col("orders")))
    order = [F.col(measure).desc_nulls_last(), F.col("product_key").asc_nulls_last()]
    top = per.orderBy(*order).limit(k)
    names = model.products.select("product_key", "product_name")
    return (top.join(names, "product_key", "left")
            .select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                    "product_key", "product_name", "orders", "revenue", "return_rate"))


def top_customers(model: SalesModel, k: int = 100) -> DataFrame:
    """The k customers with the highest revenue (ties by key) with full name."""
    per = (model.lines.where(F.col("customer_key").isNotNull()).groupBy("customer_key")
           .agg(revenue_sum().alias("revenue"), orders_count().alias("orders")))
    order = [F.col("revenue").desc_nulls_last(), F.col("customer_key").asc()]
    top = per.orderBy(*order).limit(k)
    names = model.customers.select(
        "customer_key", full_name(F.col("prefix"), F.col("first_name"), F.col("last_name")).alias("full_name"))
    return (top.join(names, "customer_key", "left")
            .select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                    "customer_key", "full_name", "revenue", "orders"))


def _monthly_money(model: SalesModel) -> DataFrame:
    return model.monthly_money.groupBy("month").agg(revenue_sum().alias("revenue"), profit_sum().alias("profit"))


def yoy_comparison(model: SalesModel) -> DataFrame:
    """Each month with sales against the same month a year earlier (0 when none)."""
    monthly = _monthly_money(model).withColumn("year_month", year_month("month"))
    prior = monthly.select((F.col("year_month") + 100).alias("year_month"),
                           F.col("revenue").alias("prior_revenue"), F.col("profit").alias("prior_profit"))
    j = monthly.join(prior, "year_month", "left")
    prev_rev = F.coalesce("prior_revenue", F.lit(0).cast(REVENUE))
    prev_prof = F.coalesce("prior_profit", F.lit(0).cast(PROFIT))
    return j.select("year_month", "revenue", "profit", prev_rev.alias("prior_revenue"),
                    prev_prof.alias("prior_profit"),
                    (F.col("revenue") - prev_rev).cast(REVENUE).alias("revenue_delta"),
                    (F.col("profit") - prev_prof).cast(PROFIT).alias("profit_delta"),
                    ratio(F.col("revenue") - prev_rev, prev_rev).alias("revenue_pct"))


def ytd_totals(model: SalesModel) -> DataFrame:
    """Year-to-date revenue, profit and distinct orders at each month with sales.

    Distinct orders are not additive across months, so each order is counted
    in the first month it appears within its year and those counts are summed.
    """
    lines = model.sales.withColumn("year_month", year_month("order_date"))
    monthly = _monthly_money(model).withColumn("year_month", year_month("month"))
    first_seen = (lines.groupBy((F.col("year_month") / 100).cast("int").alias("year"), "order_number")
                  .agg(F.min("year_month").alias("year_month"))
                  .groupBy("year_month").agg(F.count(F.lit(1)).alias("new_orders")))
    j = monthly.join(first_seen, "year_month", "left")
    w = (Window.partitionBy((F.col("year_month") / 100).cast("int")).orderBy("year_month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return j.select("year_month",
                    F.sum("revenue").over(w).cast(REVENUE).alias("ytd_revenue"),
                    F.sum("profit").over(w).cast(PROFIT).alias("ytd_profit"),
                    F.sum(F.coalesce("new_orders", F.lit(0))).over(w).cast("bigint").alias("ytd_orders"))


def historical_margin(fact_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Each sale priced with the product version valid on its order date."""
    versions = dim_product.select("product_key", "scd_start_date", "scd_end_date", "scd_version",
                                  "product_price", "product_cost")
    j = asof_versions(fact_sales.select("order_sk", "order_date", "product_key", "order_quantity"),
                      versions, "product_key", "order_date")
    qty = F.col("order_quantity")
    return j.select("order_sk", "scd_version", "product_price", "product_cost",
                    (qty * F.col("product_price")).cast("decimal(16,2)").alias("revenue"),
                    (qty * (F.col("product_price") - F.col("product_cost"))).cast("decimal(19,4)")
                    .alias("profit"))


def sales_vs_returns(fact_sales: DataFrame, fact_returns: DataFrame) -> DataFrame:
    """Drill across both facts by month and product: each fact is aggregated to
    the shared grain, then the two aggregates are unioned and summed."""
    keys = ["year_month", "product_key"]
    sales = fact_sales.groupBy(year_month("order_date").alias("year_month"), "product_key").agg(
        orders_count().alias("orders"), F.sum("order_quantity").cast("bigint").alias("units_sold"),
        F.lit(0).cast("bigint").alias("returned_units"))
    rets = fact_returns.groupBy(year_month("return_date").alias("year_month"), "product_key").agg(
        F.lit(0).cast("bigint").alias("orders"), F.lit(0).cast("bigint").alias("units_sold"),
        F.sum("return_quantity").cast("bigint").alias("returned_units"))
    g = sales.unionByName(rets).groupBy(*keys).agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("units_sold").cast("bigint").alias("units_sold"),
        F.sum("returned_units").cast("bigint").alias("returned_units"))
    return g.withColumn("return_rate", ratio(F.col("returned_units"), F.col("orders")))


def role_kpis(model: SalesModel) -> DataFrame:
    """The executive figures as each role sees them. Both facts meet the small
    role-to-territory map; every role in the scope table gets a row."""
    seen = model.role_territories().select("role_name", F.col("sales_territory_key").alias("territory_key"))
    sales = model.lines.join(seen, "territory_key").groupBy("role_name").agg(
        revenue_sum().alias("revenue"), profit_sum().alias("profit"), orders_count().alias("orders"),
        F.lit(0).cast("bigint").alias("returned_units"))
    rets = model.returns.join(seen, "territory_key").groupBy("role_name").agg(
        F.lit(0).cast(REVENUE).alias("revenue"), F.lit(0).cast(PROFIT).alias("profit"),
        F.lit(0).cast("bigint").alias("orders"),
        F.sum("return_quantity").cast("bigint").alias("returned_units"))
    roles = model.roles.select("role_name").distinct().select(
        "role_name", F.lit(0).cast(REVENUE).alias("revenue"), F.lit(0).cast(PROFIT).alias("profit"),
        F.lit(0).cast("bigint").alias("orders"), F.lit(0).cast("bigint").alias("returned_units"))
    g = roles.unionByName(sales).unionByName(rets).groupBy("role_name").agg(
        revenue_sum().alias("revenue"), profit_sum().alias("profit"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("returned_units").cast("bigint").alias("returned_units"))
    return g.withColumn("return_rate", ratio(F.col("returned_units"), F.col("orders")))


def sliced_kpis(model: SalesModel, continent: str | None = "Europe",
                category: str | None = "Camping") -> DataFrame:
    return model.slice(continent=continent, category_name=category).kpis()


DEFAULT_ADJUSTMENTS = ("-0.10", "-0.05", "0", "0.05", "0.10")


def what_if_profit(model: SalesModel, adjustments=DEFAULT_ADJUSTMENTS) -> DataFrame:
    """Total profit under each adjustment a: scaled (profit x (1 + a)) and
    repriced (profit + a x revenue). The totals are one aggregate row; the
    adjustment values are exploded onto it, so no join is needed."""
    totals = model.monthly_money.agg(revenue_sum().alias("revenue"), profit_sum().alias("profit"))
    values = F.array(*[F.lit(Decimal(str(a))).cast("decimal(4,2)") for a in adjustments])
    a = F.col("adjustment")
    return (totals.select(F.explode(values).alias("adjustment"), "revenue", "profit")
            .select("adjustment",
                    (F.col("profit") * (F.lit(1) + a).cast("decimal(5,2)")).cast("decimal(38,6)")
                    .alias("scaled_profit"),
                    (F.col("profit") + a * F.col("revenue")).cast("decimal(38,6)").alias("repriced_profit")))


def territory_growth(model: SalesModel) -> DataFrame:
    """Year-on-year revenue growth per territory, ranked within each year."""
    yearly = model.monthly_money.groupBy("territory_key", F.year("month").alias("year")).agg(
        revenue_sum().alias("revenue"))
    # Each year's revenue counts for its own year and as the prior revenue of the next.
    none, year = F.lit(0).cast(REVENUE), F.col("year").cast("int")
    counts = F.explode(F.array(
        F.struct(year.alias("year"), F.col("revenue").alias("revenue"), none.alias("prior"), F.lit(True).alias("own")),
        F.struct((year + 1).alias("year"), none.alias("revenue"), F.col("revenue").alias("prior"), F.lit(False).alias("own"))))
    per = yearly.select("territory_key", counts.alias("c")).groupBy("territory_key", "c.year").agg(
        revenue_sum("c.revenue").alias("revenue"), revenue_sum("c.prior").alias("prior_revenue"), F.max("c.own").alias("own"))
    has_sales = F.max("own").over(Window.partitionBy("year"))
    out = (per.withColumn("has_sales", has_sales).where("has_sales")
           .select("territory_key", "year", "revenue", "prior_revenue",
                   (F.col("revenue") - F.col("prior_revenue")).cast(REVENUE).alias("growth")))
    out = out.withColumn("growth_pct", ratio(F.col("growth"), F.col("prior_revenue")))
    rank = F.rank().over(Window.partitionBy("year").orderBy(F.col("growth").desc()))
    return out.withColumn("growth_rank", rank.cast("int"))


def territory_map(model: SalesModel) -> DataFrame:
    per = model.lines.groupBy("territory_key").agg(revenue_sum().alias("revenue"),
                                                   orders_count().alias("orders"))
    t = model.territory
    j = t.join(per, t.sales_territory_key == per.territory_key, "left")
    return j.select("sales_territory_key", "region", "country", "continent", "latitude", "longitude",
                    F.coalesce("revenue", F.lit(0).cast(REVENUE)).alias("revenue"),
                    F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"))


def approx_monthly_customers(fact_sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per month; its sketches
    merge in the partial aggregate, so no customer list is shuffled."""
    return fact_sales.groupBy(year_month("order_date").alias("year_month")).agg(
        F.approx_count_distinct("customer_key", rsd).cast("double").alias("approx_customers"))


def approx_order_value_quantiles(model: SalesModel, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of order value per month, from
    mergeable quantile summaries (each result is a value of the data)."""
    orders = (model.lines.groupBy(year_month("order_date").alias("year_month"), "order_number")
              .agg(revenue_sum().alias("value")))
    q = orders.groupBy("year_month").agg(
        F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("year_month", *[F.col("_q")[i].cast(REVENUE).alias(n)
                                    for i, n in enumerate(["p50", "p90", "p99"])])


def customer_history_report(dim_customer: DataFrame) -> DataFrame:
    """Versions, income changes, first appearance and current income level per
    customer, from the type-2 history."""
    w = Window.partitionBy("customer_key").orderBy("scd_version")
    changed = (F.lag("annual_income").over(w).isNotNull() | F.lag("scd_version").over(w).isNotNull()) \
        & ~F.col("annual_income").eqNullSafe(F.lag("annual_income").over(w))
    rows = dim_customer.withColumn("_changed", F.coalesce(changed, F.lit(False)))
    return rows.groupBy("customer_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.count_if("_changed").cast("bigint").alias("income_changes"),
        F.min("scd_start_date").alias("first_seen"),
        F.max(F.when(F.col("scd_is_current"), income_level(F.col("annual_income"))))
        .alias("current_income_level"))
