"""Staging: typed, cleansed, batch-stamped rows of accepted files.

Each function takes the raw lines of a feed and the arrivals manifest and
returns one row per line of every accepted file. Repeated lines stay repeated;
nothing is deduplicated here. ``loaded_at`` is the file's arrival time and
``batch_id`` that time as yyyyMMdd_HHmmss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import title_case
from starmart.plans import contracts as C

STAMPS = ("loaded_at", "batch_id", "source_file")


def _v(column: str):
    """The typed value computed by the contract check."""
    return F.col(f"_v_{column}").alias(column)


def stage_sales(raw: DataFrame, arrivals: DataFrame, report: DataFrame | None = None,
                checked_rows: DataFrame | None = None) -> DataFrame:
    """Accepted sales lines, typed and stamped. ``checked_rows`` (typed lines
    from ``contracts.checked_lines``) replaces parsing the raw lines."""
    report = report if report is not None else C.file_report(raw, arrivals, C.SALES, checked_rows)
    if checked_rows is not None:
        files = report.where("accepted").select(F.col("file_name").alias("source_file"),
                                                F.col("arrived_at").alias("loaded_at"))
        lines = checked_rows.join(files, "source_file")
    else:
        lines = C.accepted_lines(raw, report, C.SALES)
    return C.stamp(lines.select(*[_v(c) for c in C.SALES.columns], "loaded_at", "source_file")
                   ).select(*C.SALES.columns, *STAMPS)


def stage_returns(raw: DataFrame, arrivals: DataFrame, report: DataFrame | None = None) -> DataFrame:
    report = report if report is not None else C.file_report(raw, arrivals, C.RETURNS)
    lines = C.accepted_lines(raw, report, C.RETURNS)
    return C.stamp(lines.select(*[_v(c) for c in C.RETURNS.columns], "loaded_at", "source_file")
                   ).select(*C.RETURNS.columns, *STAMPS)


def stage_customers(raw: DataFrame, arrivals: DataFrame, report: DataFrame | None = None) -> DataFrame:
    """Trimmed prefix (empty as NULL), title-cased names, trimmed lower-case
    e-mail, empty gender as NULL, typed numbers and dates; other text as given."""
    report = report if report is not None else C.file_report(raw, arrivals, C.CUSTOMERS)
    lines = C.accepted_lines(raw, report, C.CUSTOMERS)
    prefix = F.col("_v_prefix")
    return C.stamp(lines.select(
        _v("customer_key"),
        F.when(prefix != "", prefix).alias("prefix"),
        title_case(F.col("first_name")).alias("first_name"),
        title_case(F.col("last_name")).alias("last_name"),
        _v("birth_date"),
        F.col("marital_status"),
        F.when(F.col("gender") != "", F.col("gender")).alias("gender"),
        F.lower(F.col("_v_email_address")).alias("email_address"),
        _v("annual_income"), _v("total_children"),
        F.col("education_level"), F.col("occupation"), F.col("home_owner"),
        "loaded_at", "source_file",
    )).select(*C.CUSTOMERS.columns, *STAMPS)


def stage_products(raw: DataFrame, arrivals: DataFrame, report: DataFrame | None = None) -> DataFrame:
    """'N/A' for a missing colour, size or style, and for a size or style of exactly '0';
    typed keys, exact decimal cost and price; other text as given."""
    report = report if report is not None else C.file_report(raw, arrivals, C.PRODUCTS)
    lines = C.accepted_lines(raw, report, C.PRODUCTS)

    def given(c: str, none: str | None = None):
        missing = F.col(f"_m_{c}") if none is None else F.col(f"_m_{c}") | (F.col(c) == none)
        return F.when(missing, F.lit("N/A")).otherwise(F.col(c)).alias(c)

    return C.stamp(lines.select(
        _v("product_key"), _v("product_subcategory_key"),
        "product_sku", "product_name", "model_name", "product_description",
        given("product_color"), given("product_size", "0"), given("product_style", "0"),
        F.col("_v_product_cost").cast("decimal(10,4)").alias("product_cost"),
        F.col("_v_product_price").cast("decimal(10,2)").alias("product_price"),
        "loaded_at", "source_file",
    )).select(*C.PRODUCTS.columns, *STAMPS)


def stage_territories(raw: DataFrame, arrivals: DataFrame, report: DataFrame | None = None) -> DataFrame:
    """Territory rows kept as given, with the key as int."""
    report = report if report is not None else C.file_report(raw, arrivals, C.TERRITORIES)
    lines = C.accepted_lines(raw, report, C.TERRITORIES)
    return C.stamp(lines.select(
        _v("sales_territory_key"), "region", "country", "continent", "loaded_at", "source_file",
    )).select(*C.TERRITORIES.columns, *STAMPS)


def latest_file(staged: DataFrame) -> DataFrame:
    """Rows of the most recently arrived file in a staged feed.

    The latest arrival time is a one-row aggregate; the semi-join against it
    is broadcast, so the staged rows are read without a shuffle.
    """
    latest = staged.agg(F.max("loaded_at").alias("loaded_at"))
    return staged.join(F.broadcast(latest), "loaded_at", "left_semi")
