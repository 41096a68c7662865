"""Raw input tables as they arrive from the source systems.

File-shaped tables (sales, returns, customer and product extracts, territory
lookup) hold each CSV line as text, one column per field, with the file name
in ``source_file``. ``file_arrivals`` lists every delivered file with its feed,
arrival time and header. Lookups (seeds, coordinates, roles, targets) are typed.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "sales_rows", "return_rows", "customer_extracts", "product_extracts",
    "territory_lookup", "territory_geo", "product_categories",
    "product_subcategories", "role_scopes", "sales_targets", "file_arrivals",
)

#: The table that holds the lines of each feed's files.
FEED_TABLES = {"sales": "sales_rows", "returns": "return_rows", "customers": "customer_extracts",
               "products": "product_extracts", "territories": "territory_lookup"}


class RawTables:
    """Lazy access to the raw tables stored as Parquet below one folder."""

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._overrides = dict(overrides or {})

    def table(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def with_tables(self, **tables: DataFrame) -> "RawTables":
        """A copy in which the named tables are replaced by given DataFrames."""
        merged = dict(self._overrides)
        merged.update(tables)
        return RawTables(self.spark, self.root, merged)

    @cached_property
    def sales_rows(self) -> DataFrame:
        return self.table("sales_rows")

    @cached_property
    def return_rows(self) -> DataFrame:
        return self.table("return_rows")

    @cached_property
    def customer_extracts(self) -> DataFrame:
        return self.table("customer_extracts")

    @cached_property
    def product_extracts(self) -> DataFrame:
        return self.table("product_extracts")

    @cached_property
    def territory_lookup(self) -> DataFrame:
        return self.table("territory_lookup")

    @cached_property
    def territory_geo(self) -> DataFrame:
        return self.table("territory_geo")

    @cached_property
    def product_categories(self) -> DataFrame:
        return self.table("product_categories")

    @cached_property
    def product_subcategories(self) -> DataFrame:
        return self.table("product_subcategories")

    @cached_property
    def role_scopes(self) -> DataFrame:
        return self.table("role_scopes")

    @cached_property
    def sales_targets(self) -> DataFrame:
        return self.table("sales_targets")

    @cached_property
    def file_arrivals(self) -> DataFrame:
        return self.table("file_arrivals")

    def raw_for_feed(self, feed: str) -> DataFrame:
        return getattr(self, FEED_TABLES[feed])
