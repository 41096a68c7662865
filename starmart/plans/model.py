"""The measure layer: facts with their dimensions, filters and measures.

Relationships are many-to-one and filters flow from dimension to fact only.
A slicer or role restricts the dimension and reaches each fact by a semi-join.
Measures are recomputed at each grouping level, never summed across levels:
distinct orders and customers are not additive.

Sales lines are priced with the current product version: revenue is
quantity x list price and profit quantity x (price - cost), exact decimals.
A line without a current product adds nothing to money but counts as an order.

Money by month or longer, territory and product comes from monthly totals, which the loads
keep up to date; lines are read only for counts, days and customers.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import full_name, income_level
from starmart.operators.calendar import year_month
from starmart.plans.facts import monthly_counts, monthly_units

REVENUE_LINE = "decimal(16,2)"
PROFIT_LINE = "decimal(19,4)"
REVENUE = "decimal(26,2)"
PROFIT = "decimal(29,4)"



def zero_revenue() -> Column:
    return F.lit(0).cast(REVENUE)


def zero_profit() -> Column:
    return F.lit(0).cast(PROFIT)


def priced_lines(fact_sales: DataFrame, current_products: DataFrame) -> DataFrame:
    """Sales lines with revenue and profit at the current list price.

    The product side is the current dimension rows (one per product), so the
    join keeps the line count. A hot product key stays cheap: the small side is
    broadcast when under the size threshold, and AQE splits skewed partitions of
    a shuffle join otherwise.
    """
    prices = current_products.select("product_key", "product_price", "product_cost")
    lines = fact_sales.join(prices, "product_key", "left")
    qty = F.col("order_quantity")
    return lines.select(
        *fact_sales.columns,
        F.coalesce((qty * F.col("product_price")).cast(REVENUE_LINE),
                   F.lit(0).cast(REVENUE_LINE)).alias("revenue"),
        F.coalesce((qty * (F.col("product_price") - F.col("product_cost"))).cast(PROFIT_LINE),
                   F.lit(0).cast(PROFIT_LINE)).alias("profit"))


def priced_totals(totals: DataFrame, current_products: DataFrame) -> DataFrame:
    """Revenue and profit of ``order_quantity`` summed per product. Equal to the sums over priced lines, but
    no line meets the product table, so a hot product costs one row."""
    prices = current_products.select("product_key", "product_price", "product_cost")
    units = F.col("order_quantity")
    return totals.join(prices, "product_key", "left").select(
        *totals.columns, F.coalesce(units * F.col("product_price"), F.lit(0)).cast(REVENUE).alias("revenue"),
        F.coalesce(units * (F.col("product_price") - F.col("product_cost")), F.lit(0)).cast(PROFIT).alias("profit"))


def revenue_sum(c: str | Column = "revenue") -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(REVENUE)


def profit_sum(c: str | Column = "profit") -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(PROFIT)


def orders_count() -> Column:
    return F.count_distinct("order_number").cast("bigint")


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


# Attributes by dimension, and how facts reach them.
TERRITORY_ATTRS = ("region", "country", "continent", "latitude", "longitude")
PRODUCT_ATTRS = ("product_name", "subcategory_name", "category_name", "product_subcategory_key",
                 "product_category_key", "product_sku", "model_name", "product_color", "product_size",
                 "product_style")
CUSTOMER_ATTRS = ("income_level", "occupation", "education_level", "marital_status", "gender",
                  "home_owner", "full_name")
CALENDAR_ATTRS = ("date_key", "year", "quarter_number", "quarter_name", "month_number", "month_name", "month_short",
                  "month_year", "year_month", "week_number", "day_of_week", "day_name", "day_short", "is_weekend",
                  "is_weekday")
ATTRIBUTES = {"territory_key": TERRITORY_ATTRS, "product_key": PRODUCT_ATTRS, "customer_key": CUSTOMER_ATTRS,
              "date": CALENDAR_ATTRS}
#: Other names of the keys themselves.
KEY_NAMES = {"sales_territory_key": "territory_key"}

MEASURES = ("revenue", "profit", "orders", "returned_units", "return_rate",
            "unique_customers", "revenue_per_customer")
SALES_MEASURES = {"revenue", "profit", "orders", "unique_customers", "revenue_per_customer",
                  "return_rate"}
RETURN_MEASURES = {"returned_units", "return_rate"}
#: Measures and attributes that monthly totals suffice for.
TOTAL_MEASURES = {"revenue", "profit", "returned_units"}
TOTAL_ATTRS = {"territory_key", "sales_territory_key", "product_key", *TERRITORY_ATTRS, *PRODUCT_ATTRS, "year", "quarter_number",
               "quarter_name", "month_number", "month_name", "month_short", "month_year", "year_month"}


class ModelDims:
    """Lazy access to the dimensions a model may need. Each is built on first
    use, so a query pays only for the dimensions it groups or filters by."""

    def __init__(self, **sources: Callable[[], DataFrame]):
        self._sources = sources
        self._built: dict[str, DataFrame] = {}

    def get(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._sources[name]()
        return self._built[name]


class SalesModel:
    """Sales and returns with lazily attached dimensions.

    Filters (slicers, roles) are kept as keys to apply to both facts by semi-joins.
    """

    def __init__(self, sales: Callable[[], DataFrame], returns: Callable[[], DataFrame],
                 dims: ModelDims, keeps: tuple = ()):
        self._sales, self._returns, self.dims, self._keeps = sales, returns, dims, keeps

    @classmethod
    def from_mart(cls, mart) -> "SalesModel":
        dims = ModelDims(territory=lambda: mart.dim_territory, products=lambda: mart.product_hierarchy,
                         current_products=lambda: mart.current_products,
                         customers=lambda: mart.current_customers, calendar=lambda: mart.dim_calendar,
                         roles=lambda: mart.raw.role_scopes, monthly_units=lambda: mart.monthly_units,
                         monthly_counts=lambda: mart.monthly_counts)
        return cls(lambda: mart.fact_sales, lambda: mart.fact_returns, dims)

    @property
    def territory(self) -> DataFrame:
        return self.dims.get("territory")

    @property
    def products(self) -> DataFrame:
        return self.dims.get("products")

    @property
    def current_products(self) -> DataFrame:
        return self.dims.get("current_products")

    @property
    def customers(self) -> DataFrame:
        return self.dims.get("customers")

    @property
    def calendar(self) -> DataFrame:
        return self.dims.get("calendar")

    @property
    def roles(self) -> DataFrame:
        return self.dims.get("roles")

    def _filtered(self, df: DataFrame, date_column: str) -> DataFrame:
        for key, keys in self._keeps:
            own = date_column if key == "date" else key
            df = df.join(keys().select(F.col(key).alias(own)), own, "left_semi")
        return df

    @property
    def sales(self) -> DataFrame:
        """Sales lines under the filters, without prices."""
        return self._filtered(self._sales(), "order_date")

    @property
    def lines(self) -> DataFrame:
        """Sales lines under the filters with revenue and profit."""
        return priced_lines(self.sales, self.current_products)

    @property
    def monthly_money(self) -> DataFrame:
        """Units, revenue and profit by month, territory and product under the filters. Only filters by day or
        customer need the sales lines."""
        if {key for key, _ in self._keeps} <= {"territory_key", "product_key"}:
            units = self._filtered(self.dims.get("monthly_units"), "month")
        else:
            units = monthly_units(self.sales)
        return priced_totals(units, self.current_products)

    @property
    def monthly_counts(self) -> DataFrame:
        """Distinct orders and customers by month under the filters."""
        return monthly_counts(self.sales) if self._keeps else self.dims.get("monthly_counts")

    @property
    def returns(self) -> DataFrame:
        if any(key == "customer_key" for key, _ in self._keeps):
            raise ValueError("returns carry no customer: return measures cannot be sliced by customer")
        return self._filtered(self._returns(), "return_date")

    def attributes(self, key: str) -> DataFrame:
        """The dimension behind a fact's key: the key and its attributes."""
        if key == "territory_key":
            rows = self.territory.withColumnRenamed("sales_territory_key", key)
        elif key == "product_key":
            own = [c for c in PRODUCT_ATTRS if c not in self.products.columns]
            rows = self.products.join(self.current_products.select(key, *own), key)
        elif key == "customer_key":
            rows = self.customers.select("*", income_level(F.col("annual_income")).alias("income_level"),
                                         full_name(F.col("prefix"), F.col("first_name"), F.col("last_name"))
                                         .alias("full_name"))
        else:
            rows = self.calendar
        return rows.select(key, *ATTRIBUTES[key])

    # filters ---------------------------------------------------------------
    def _keep(self, key: str, keys: Callable[[], DataFrame]) -> "SalesModel":
        return SalesModel(self._sales, self._returns, self.dims, (*self._keeps, (key, keys)))

    def slice(self, **equals) -> "SalesModel":
        """Keep fact rows whose attributes or keys equal the given values; None does not filter.

        A value may be a list of allowed values, or a ``slice(first, last)`` of a range with both ends, such as
        ``date=slice(first_day, last_day)``. Slicers apply to both facts, except that returns have no customer.
        """
        def allowed(name: str, value) -> Column:
            if isinstance(value, slice):
                return F.col(name).between(value.start, value.stop)
            return F.col(name).isin(*value) if isinstance(value, (list, tuple, set)) else F.col(name) == value

        chosen: dict[str, list[Column]] = {}
        for name, value in equals.items():
            name = KEY_NAMES.get(name, name)
            key = next((k for k, names in ATTRIBUTES.items() if name == k or name in names), None)
            if key is None:
                raise ValueError(f"unknown attribute {name!r}")
            if value is not None:
                chosen.setdefault(key, []).append(allowed(name, value))
        model = self
        for key, conditions in chosen.items():
            model = model._keep(key, lambda key=key, conditions=conditions:
                                self.attributes(key).where(reduce(Column.__and__, conditions)))
        return model

    def role_territories(self) -> DataFrame:
        """(role_name, sales_territory_key) for every territory each role sees."""
        scopes = self.roles.select("role_name", "scope_level", "scope_value").distinct()
        t = self.territory.select("sales_territory_key", "continent", "country")
        by_continent = (scopes.where(F.col("scope_level") == "continent")
                        .join(t, F.col("scope_value") == F.col("continent")))
        by_country = (scopes.where(F.col("scope_level") == "country")
                      .join(t, F.col("scope_value") == F.col("country")))
        return (by_continent.select("role_name", "sales_territory_key")
                .unionByName(by_country.select("role_name", "sales_territory_key")).distinct())

    def for_role(self, role: str) -> "SalesModel":
        """Row-level security: keep only rows of territories the role sees. A role
        that is not defined sees nothing."""
        return self._keep("territory_key", lambda: self.role_territories().where(F.col("role_name") == role)
                          .withColumnRenamed("sales_territory_key", "territory_key"))

    # evaluation ------------------------------------------------------------
    def _attach(self, df: DataFrame, attrs: list[str], date_column: str) -> DataFrame:
        """Add the attributes to group by to a fact."""
        df = df.withColumn("date", F.col(date_column)).withColumn("year_month", year_month(date_column))
        df = df.withColumn("sales_territory_key", F.col("territory_key"))
        for key, names in ATTRIBUTES.items():
            wanted = [n for n in names if n in attrs and n != "year_month"]
            if wanted:
                df = df.join(self.attributes(key).select(key, *wanted), key, "left")
        return df

    def evaluate(self, measures: list[str], by: list[str] | None = None) -> DataFrame:
        """Measures grouped by dimension attributes, one row per group present in
        either fact. Distinct counts are recounted per group.

        Sales and returns are aggregated separately and combined by a union and
        a second aggregation on the group keys, so no raw fact rows are joined
        to each other (drill-across).
        """
        by = list(by or [])
        bad = set(measures) - set(MEASURES)
        if bad:
            raise ValueError(f"unknown measures {sorted(bad)}")
        unknown = set(by) - set(ATTRIBUTES) - set(KEY_NAMES) - {n for names in ATTRIBUTES.values() for n in names}
        if unknown:
            raise ValueError(f"unknown attributes {sorted(unknown)}")
        wants_returns = bool(set(measures) & RETURN_MEASURES)
        if wants_returns and set(by) & (set(CUSTOMER_ATTRS) | {"customer_key"}):
            raise ValueError("returns carry no customer: return measures cannot be grouped by customer")
        none = F.lit(0).cast("bigint")
        if set(measures) <= TOTAL_MEASURES and set(by) <= TOTAL_ATTRS:
            rows, date, orders, customers = self.monthly_money, "month", none, none
        else:
            rows, date, orders = self.lines, "order_date", orders_count()
            customers = F.count_distinct("customer_key").cast("bigint")
        sales = self._attach(rows, by, date).groupBy(*by).agg(
            revenue_sum().alias("revenue"), profit_sum().alias("profit"), orders.alias("orders"),
            customers.alias("unique_customers"), none.alias("returned_units"))
        parts = sales
        if wants_returns:
            rets = (self._attach(self.returns, by, "return_date").groupBy(*by).agg(
                zero_revenue().alias("revenue"), zero_profit().alias("profit"),
                F.lit(0).cast("bigint").alias("orders"),
                F.lit(0).cast("bigint").alias("unique_customers"),
                F.sum("return_quantity").cast("bigint").alias("returned_units")))
            parts = sales.unionByName(rets)
        combined = parts.groupBy(*by).agg(
            revenue_sum().alias("revenue"), profit_sum().alias("profit"),
            F.sum("orders").cast("bigint").alias("orders"),
            F.sum("unique_customers").cast("bigint").alias("unique_customers"),
            F.sum("returned_units").cast("bigint").alias("returned_units"))
        out = combined.withColumn("return_rate", ratio(F.col("returned_units"), F.col("orders"))) \
                      .withColumn("revenue_per_customer", ratio(F.col("revenue"), F.col("unique_customers")))
        return out.select(*by, *measures)

    def kpis(self) -> DataFrame:
        """Revenue, profit, orders, returned units and return rate in one row."""
        return self.evaluate(["revenue", "profit", "orders", "returned_units", "return_rate"])
