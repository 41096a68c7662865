"""File contracts: which delivered files may land, and why others may not.

Each feed has a contract listing its header fields, the snake_case column each
maps to, a type and a length limit. A file lands only as a whole: every line
valid and the header exactly the contract's fields. Validation is one pass over
the raw lines aggregated per file (partial aggregation keeps the shuffle to one
row per file and task), joined to the small arrivals manifest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.keys import batch_id_of
from starmart.functions.parsing import (
    date_of, decimal_of, is_missing, missing_of, parse_date, parse_decimal,
    parse_whole, text_fits, whole_of,
)


@dataclass(frozen=True)
class Field:
    column: str
    header: str
    kind: str                      # int, smallint, date, decimal or text
    required: bool = True
    max_len: int | None = None
    digits: tuple[int, int] | None = None   # integer and fraction digits of a decimal

    def parsed(self, c: Column) -> Column:
        """The typed value, NULL when missing or invalid."""
        if self.kind == "int":
            return parse_whole(c, "int")
        if self.kind == "smallint":
            return parse_whole(c, "smallint")
        if self.kind == "date":
            return parse_date(c)
        if self.kind == "decimal":
            return parse_decimal(c, *self.digits)
        return c

    def parse_trimmed(self, t: Column) -> Column:
        """The typed value of an already trimmed text, NULL when invalid."""
        if self.kind == "int":
            return whole_of(t, "int")
        if self.kind == "smallint":
            return whole_of(t, "smallint")
        if self.kind == "date":
            return date_of(t)
        if self.kind == "decimal":
            return decimal_of(t, *self.digits)
        return t

    def violation(self, c: Column) -> Column:
        """True when the raw value breaks the contract; never NULL."""
        missing = is_missing(c)
        if self.kind == "text":
            bad_present = ~missing & ~text_fits(c, self.max_len) if self.max_len else F.lit(False)
        else:
            bad_present = ~missing & self.parsed(c).isNull()
        if self.required:
            return missing | bad_present
        return bad_present


@dataclass(frozen=True)
class FeedContract:
    feed: str
    table_name: str        # the mart table this feed maintains
    load_type: str         # how the nightly loader treats the feed
    fields: tuple[Field, ...]

    @property
    def headers(self) -> list[str]:
        return [f.header for f in self.fields]

    @property
    def columns(self) -> list[str]:
        return [f.column for f in self.fields]

    def field(self, column: str) -> Field:
        return next(f for f in self.fields if f.column == column)


SALES = FeedContract("sales", "fact_sales", "incremental", (
    Field("order_date", "OrderDate", "date"),
    Field("stock_date", "StockDate", "date"),
    Field("order_number", "OrderNumber", "text", max_len=20),
    Field("product_key", "ProductKey", "int"),
    Field("customer_key", "CustomerKey", "int"),
    Field("territory_key", "TerritoryKey", "int"),
    Field("order_line_item", "OrderLineItem", "smallint"),
    Field("order_quantity", "OrderQuantity", "smallint"),
))

RETURNS = FeedContract("returns", "fact_returns", "incremental", (
    Field("return_date", "ReturnDate", "date"),
    Field("territory_key", "TerritoryKey", "int"),
    Field("product_key", "ProductKey", "int"),
    Field("return_quantity", "ReturnQuantity", "smallint"),
))

CUSTOMERS = FeedContract("customers", "dim_customer", "dims", (
    Field("customer_key", "CustomerKey", "int"),
    Field("prefix", "Prefix", "text", required=False, max_len=5),
    Field("first_name", "FirstName", "text", max_len=50),
    Field("last_name", "LastName", "text", max_len=50),
    Field("birth_date", "BirthDate", "date"),
    Field("marital_status", "MaritalStatus", "text", max_len=1),
    Field("gender", "Gender", "text", required=False, max_len=1),
    Field("email_address", "EmailAddress", "text", max_len=100),
    Field("annual_income", "AnnualIncome", "int"),
    Field("total_children", "TotalChildren", "smallint"),
    Field("education_level", "EducationLevel", "text", max_len=30),
    Field("occupation", "Occupation", "text", max_len=30),
    Field("home_owner", "HomeOwner", "text", max_len=1),
))

PRODUCTS = FeedContract("products", "dim_product", "dims", (
    Field("product_key", "ProductKey", "int"),
    Field("product_subcategory_key", "ProductSubcategoryKey", "int"),
    Field("product_sku", "ProductSKU", "text", max_len=20),
    Field("product_name", "ProductName", "text", max_len=100),
    Field("model_name", "ModelName", "text", max_len=100),
    Field("product_description", "ProductDescription", "text", max_len=500),
    Field("product_color", "ProductColor", "text", required=False, max_len=20),
    Field("product_size", "ProductSize", "text", max_len=5),
    Field("product_style", "ProductStyle", "text", max_len=5),
    Field("product_cost", "ProductCost", "decimal", digits=(6, 4)),
    Field("product_price", "ProductPrice", "decimal", digits=(8, 2)),
))

TERRITORIES = FeedContract("territories", "dim_territory", "dims", (
    Field("sales_territory_key", "SalesTerritoryKey", "int"),
    Field("region", "Region", "text", max_len=50),
    Field("country", "Country", "text", max_len=50),
    Field("continent", "Continent", "text", max_len=20),
))

CONTRACTS = {c.feed: c for c in (SALES, RETURNS, CUSTOMERS, PRODUCTS, TERRITORIES)}


def checked(raw: DataFrame, contract: FeedContract) -> DataFrame:
    """Raw lines with, per field, the typed value ``_v_<column>`` and the
    violation flag ``_x_<column>``, plus ``_bad`` for the whole line.

    Each value is parsed once in one projection; the flags in the next only
    refer to those columns, so no parse is repeated and the generated code
    stays small. The staging step reuses the typed values.
    """
    fields = contract.fields
    parsed = []
    for f in fields:
        raw_value = F.col(f.column)
        t = F.trim(raw_value)
        parsed.append(f.parse_trimmed(t).alias(f"_v_{f.column}"))
        if f.kind == "text" or not f.required:
            parsed.append(missing_of(raw_value, t).alias(f"_m_{f.column}"))
    step = raw.select("*", *parsed)
    flags = []
    for f in fields:
        v = F.col(f"_v_{f.column}")
        m = F.col(f"_m_{f.column}") if (f.kind == "text" or not f.required) else None
        if f.kind == "text":
            too_long = (F.char_length(v) > f.max_len) if f.max_len else F.lit(False)
            flag = (m | too_long) if f.required else (~m & too_long)
        else:
            flag = v.isNull() if f.required else (~m & v.isNull())
        flags.append(F.coalesce(flag, F.lit(False)))
    bad = flags[0]
    for fl in flags[1:]:
        bad = bad | fl
    return step.select("*", *[fl.alias(f"_x_{f.column}") for f, fl in zip(fields, flags)], bad.alias("_bad"))


def failed_fields_of(contract: FeedContract) -> Column:
    """Sorted names of the failing columns, from ``checked`` lines."""
    names = sorted(f.column for f in contract.fields)
    return F.array_compact(F.array(*[F.when(F.col(f"_x_{c}"), F.lit(c)) for c in names]))


def header_drift(contract: FeedContract, header: Column) -> tuple[Column, Column]:
    """(unknown, missing) header fields, each sorted ascending."""
    expected = F.array(*[F.lit(h) for h in contract.headers])
    header = F.coalesce(header, F.array().cast("array<string>"))
    return (F.array_sort(F.array_except(header, expected)),
            F.array_sort(F.array_except(expected, header)))


def checked_lines(raw: DataFrame, contract: FeedContract) -> DataFrame:
    """The typed values, missing flags and line verdict of every raw line,
    without the raw text: what both the file verdicts and staging need."""
    ck = checked(raw.select("source_file", *contract.columns), contract)
    keep = [c for c in ck.columns if c.startswith(("_v_", "_m_"))]
    return ck.select("source_file", *keep, "_bad")


def file_report(raw: DataFrame, arrivals: DataFrame, contract: FeedContract,
                checked_rows: DataFrame | None = None) -> DataFrame:
    """One row per delivered file of the feed: line counts, header drift, verdict.

    Columns: file_name, arrived_at, rows, bad_rows, unknown_columns,
    missing_columns, accepted. ``checked_rows`` (from ``checked_lines``) saves
    parsing the raw lines again.
    """
    lines = checked_rows if checked_rows is not None else \
        checked(raw.select("source_file", *contract.columns), contract)
    per_file = (lines.select("source_file", "_bad")
                .groupBy("source_file")
                .agg(F.count(F.lit(1)).alias("rows"), F.count_if("_bad").alias("bad_rows")))
    files = arrivals.where(F.col("feed") == contract.feed).select("file_name", "arrived_at", "header")
    unknown, missing = header_drift(contract, F.col("header"))
    return (files.join(per_file, files.file_name == per_file.source_file, "left")
            .select(
                "file_name", "arrived_at",
                F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                F.coalesce("bad_rows", F.lit(0)).cast("bigint").alias("bad_rows"),
                unknown.alias("unknown_columns"),
                missing.alias("missing_columns"))
            .withColumn("accepted", (F.col("bad_rows") == 0)
                        & (F.size("unknown_columns") == 0) & (F.size("missing_columns") == 0)))


def contract_result(raw: DataFrame, arrivals: DataFrame, contract: FeedContract) -> DataFrame:
    """The published verdict per file (drops the arrival time)."""
    return file_report(raw, arrivals, contract).select(
        "file_name", "rows", "bad_rows", "unknown_columns", "missing_columns", "accepted")


def rejection_message(report: DataFrame) -> Column:
    """A readable reason for a rejected file, NULL for an accepted one."""
    parts = F.concat_ws("; ",
                        F.when(F.col("bad_rows") > 0,
                               F.format_string("%d of %d lines break the contract",
                                               F.col("bad_rows"), F.col("rows"))),
                        F.when(F.size("unknown_columns") > 0,
                               F.concat(F.lit("unknown columns: "),
                                        F.array_join("unknown_columns", ", "))),
                        F.when(F.size("missing_columns") > 0,
                               F.concat(F.lit("missing columns: "),
                                        F.array_join("missing_columns", ", "))))
    return F.when(~F.col("accepted"), parts)


def accepted_lines(raw: DataFrame, report: DataFrame, contract: FeedContract | None = None) -> DataFrame:
    """Raw lines of accepted files with the file's arrival stamps; with a
    contract, also the typed ``_v_<column>`` values.

    The accepted-file list has one row per file, so the join is a broadcast
    at runtime when it is small and a shuffle join otherwise.
    """
    files = (report.where("accepted")
             .select(F.col("file_name").alias("source_file"),
                     F.col("arrived_at").alias("loaded_at")))
    lines = raw.join(files, "source_file")
    if contract is None:
        return lines
    return checked(lines, contract)


def stamp(df: DataFrame) -> DataFrame:
    return df.withColumn("batch_id", batch_id_of("loaded_at"))


def schema_drift_report(arrivals: DataFrame) -> DataFrame:
    """Files whose header differs from their feed's contract, and what each drift
    policy does with them: reject lands nothing, drop lands the rows when no
    contract field is missing."""
    parts = []
    for contract in CONTRACTS.values():
        unknown, missing = header_drift(contract, F.col("header"))
        parts.append(arrivals.where(F.col("feed") == contract.feed)
                     .select("file_name", "feed", unknown.alias("unknown_columns"),
                             missing.alias("missing_columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.where((F.size("unknown_columns") > 0) | (F.size("missing_columns") > 0))
            .withColumn("reject_lands", F.lit(False))
            .withColumn("drop_lands", F.size("missing_columns") == 0))
