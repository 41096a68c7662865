"""Dimensions: customer and product history, territory, calendar, hierarchy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.calendar import calendar_columns, date_spine
from starmart.operators.history import scd1_overwrite, scd2_replay, scd_dimension
from starmart.operators.numbering import dense_sequence
from starmart.plans import contracts as C

CUSTOMER_TRACKED = ["annual_income", "marital_status", "home_owner", "occupation"]
CUSTOMER_UNTRACKED = ["prefix", "first_name", "last_name", "birth_date", "gender",
                      "email_address", "total_children", "education_level"]
PRODUCT_TRACKED = ["product_cost", "product_price"]


def snapshot_customers(stage_customers: DataFrame) -> DataFrame:
    return scd2_replay(stage_customers, "customer_key", CUSTOMER_TRACKED, C.CUSTOMERS.columns)


def snapshot_products(stage_products: DataFrame) -> DataFrame:
    return scd2_replay(stage_products, "product_key", PRODUCT_TRACKED, C.PRODUCTS.columns)


def dim_customer(snapshot: DataFrame) -> DataFrame:
    return scd_dimension(snapshot, "customer_key", "customer_sk", C.CUSTOMERS.columns)


def dim_product(snapshot: DataFrame) -> DataFrame:
    return scd_dimension(snapshot, "product_key", "product_sk", C.PRODUCTS.columns)


def current_rows(dimension: DataFrame) -> DataFrame:
    return dimension.where("scd_is_current")


def scd1_corrections(dimension: DataFrame, latest_extract: DataFrame) -> DataFrame:
    """Untracked customer attributes corrected in every version from the
    latest accepted extract."""
    return scd1_overwrite(dimension, latest_extract, "customer_key", CUSTOMER_UNTRACKED)


def dim_territory(territories: DataFrame, geo: DataFrame) -> DataFrame:
    """Territories of the latest file with coordinates (NULL when unknown) and a
    surrogate key in key order. ``territories`` are the staged rows of that file."""
    coords = geo.select(F.col("sales_territory_key").cast("int").alias("sales_territory_key"),
                        "latitude", "longitude")
    rows = territories.select("sales_territory_key", "region", "country", "continent")
    joined = rows.join(coords, "sales_territory_key", "left")
    return dense_sequence(joined, "territory_sk", ["sales_territory_key"], "sales_territory_key").select(
        "territory_sk", "sales_territory_key", "region", "country", "continent",
        F.col("latitude").cast("decimal(8,4)").alias("latitude"),
        F.col("longitude").cast("decimal(8,4)").alias("longitude"))


def calendar_range(stage_sales: DataFrame) -> tuple[dt.date, dt.date]:
    """1 January of the earliest and 1 January after the latest order year.

    Two scalars come back to the driver; the scan reads only ``order_date``.
    """
    lo, hi = stage_sales.agg(F.min("order_date"), F.max("order_date")).first()
    if lo is None:
        return dt.date(1970, 1, 1), dt.date(1970, 1, 1)   # no sales: an empty calendar
    return dt.date(lo.year, 1, 1), dt.date(hi.year + 1, 1, 1)


def dim_calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    return date_spine(spark, start, end).select(*calendar_columns(F.col("date")))


def product_hierarchy(dim_product: DataFrame, subcategories: DataFrame,
                      categories: DataFrame) -> DataFrame:
    """Current products with subcategory and category names (NULL when unmatched).

    The lookups are the fixed product taxonomy, tens of rows; Spark broadcasts
    them by its size threshold and falls back to a shuffle join beyond it.
    """
    sub = subcategories.select(
        F.col("product_subcategory_key").cast("int").alias("product_subcategory_key"),
        "subcategory_name", F.col("product_category_key").cast("int").alias("product_category_key"))
    cat = categories.select(F.col("product_category_key").cast("int").alias("product_category_key"),
                            "category_name")
    return (current_rows(dim_product)
            .join(sub, "product_subcategory_key", "left")
            .join(cat, "product_category_key", "left")
            .select("product_key", "product_name", "product_subcategory_key", "subcategory_name",
                    "product_category_key", "category_name", "product_cost", "product_price"))


def seed_subcategories(subcategories: DataFrame) -> DataFrame:
    return subcategories.select(
        F.col("product_subcategory_key").cast("int").alias("product_subcategory_key"),
        "subcategory_name",
        F.col("product_category_key").cast("int").alias("product_category_key"))


def seed_categories(categories: DataFrame) -> DataFrame:
    return categories.select(
        F.col("product_category_key").cast("int").alias("product_category_key"), "category_name")
