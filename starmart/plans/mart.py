"""The warehouse built from raw inputs: staging, history, dimensions, facts.

``Mart`` binds the generic operators to the retail schema. Every attribute is
a lazy DataFrame; nothing runs until an action. A query touches only the parts
it needs and Catalyst prunes the columns it does not read.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import contracts as C
from starmart.plans import dimensions as D
from starmart.plans import facts as FX
from starmart.plans import staging as S
from starmart.sources.raw import RawTables


class Mart:
    def __init__(self, raw: RawTables, calendar: tuple[dt.date, dt.date] | None = None):
        self.raw = raw
        self.spark: SparkSession = raw.spark
        self._calendar = calendar

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> "Mart":
        return cls(RawTables(spark, root))

    # contracts -------------------------------------------------------------
    def report(self, feed: str) -> DataFrame:
        return C.file_report(self.raw.raw_for_feed(feed), self.raw.file_arrivals, C.CONTRACTS[feed])

    @cached_property
    def sales_checked(self) -> DataFrame:
        """Every raw sales line parsed once: typed values and verdict."""
        return C.checked_lines(self.raw.sales_rows, C.SALES)

    @cached_property
    def sales_report(self) -> DataFrame:
        return C.file_report(self.raw.sales_rows, self.raw.file_arrivals, C.SALES, self.sales_checked)

    @cached_property
    def returns_report(self) -> DataFrame:
        return self.report("returns")

    @cached_property
    def customers_report(self) -> DataFrame:
        return self.report("customers")

    @cached_property
    def products_report(self) -> DataFrame:
        return self.report("products")

    @cached_property
    def territories_report(self) -> DataFrame:
        return self.report("territories")

    # staging ----------------------------------------------------------------
    @cached_property
    def stage_sales(self) -> DataFrame:
        return S.stage_sales(self.raw.sales_rows, self.raw.file_arrivals, self.sales_report, self.sales_checked)

    @cached_property
    def stage_returns(self) -> DataFrame:
        return S.stage_returns(self.raw.return_rows, self.raw.file_arrivals, self.returns_report)

    @cached_property
    def stage_customers(self) -> DataFrame:
        return S.stage_customers(self.raw.customer_extracts, self.raw.file_arrivals, self.customers_report)

    @cached_property
    def stage_products(self) -> DataFrame:
        return S.stage_products(self.raw.product_extracts, self.raw.file_arrivals, self.products_report)

    @cached_property
    def stage_territories(self) -> DataFrame:
        return S.stage_territories(self.raw.territory_lookup, self.raw.file_arrivals, self.territories_report)

    # history and dimensions -------------------------------------------------
    @cached_property
    def snapshot_customers(self) -> DataFrame:
        return D.snapshot_customers(self.stage_customers)

    @cached_property
    def snapshot_products(self) -> DataFrame:
        return D.snapshot_products(self.stage_products)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return D.dim_customer(self.snapshot_customers)

    @cached_property
    def dim_product(self) -> DataFrame:
        return D.dim_product(self.snapshot_products)

    @cached_property
    def dim_territory(self) -> DataFrame:
        return D.dim_territory(S.latest_file(self.stage_territories), self.raw.territory_geo)

    @cached_property
    def calendar_range(self) -> tuple[dt.date, dt.date]:
        if self._calendar is None:
            self._calendar = D.calendar_range(self.stage_sales)
        return self._calendar

    @cached_property
    def dim_calendar(self) -> DataFrame:
        start, end = self.calendar_range
        return D.dim_calendar(self.spark, start, end)

    @cached_property
    def product_hierarchy(self) -> DataFrame:
        return D.product_hierarchy(self.dim_product, self.raw.product_subcategories,
                                   self.raw.product_categories)

    @cached_property
    def current_customers(self) -> DataFrame:
        return D.current_rows(self.dim_customer)

    @cached_property
    def current_products(self) -> DataFrame:
        return D.current_rows(self.dim_product)

    # facts --------------------------------------------------------------------
    @cached_property
    def fact_sales(self) -> DataFrame:
        return FX.fact_sales(self.stage_sales)

    @cached_property
    def fact_returns(self) -> DataFrame:
        return FX.fact_returns(self.stage_returns)

    @cached_property
    def monthly_units(self) -> DataFrame:
        return FX.monthly_units(self.fact_sales)

    @cached_property
    def monthly_counts(self) -> DataFrame:
        return FX.monthly_counts(self.fact_sales)

    @cached_property
    def seed_subcategories(self) -> DataFrame:
        return D.seed_subcategories(self.raw.product_subcategories)

    @cached_property
    def seed_categories(self) -> DataFrame:
        return D.seed_categories(self.raw.product_categories)

    def latest_customer_extract(self) -> DataFrame:
        return S.latest_file(self.stage_customers)

    def model(self):
        from starmart.plans.model import SalesModel
        return SalesModel.from_mart(self)
