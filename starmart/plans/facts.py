"""Sales and returns facts.

``fact_sales``: one row per sale key (order_number, order_line_item,
order_date). Batches (rows sharing ``loaded_at``) apply in arrival order and a
later batch replaces earlier rows of the same key, so applying every batch at
once equals keeping, per key, the row greatest by (loaded_at, batch_id,
stock_date, product_key, customer_key, territory_key, order_quantity).

``fact_returns``: one row per return grain (return_date, territory_key,
product_key). Within a batch the grain's quantities are summed; the latest
batch holding the grain supplies its row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.keys import surrogate_key
from starmart.operators.merge import latest_per_key

SALE_KEY = ["order_number", "order_line_item", "order_date"]
SALE_ORDER = ["loaded_at", "batch_id", "stock_date", "product_key", "customer_key",
              "territory_key", "order_quantity"]
SALES_COLUMNS = ["order_sk", "order_date", "stock_date", "order_number", "product_key",
                 "customer_key", "territory_key", "order_line_item", "order_quantity",
                 "loaded_at", "batch_id"]

RETURN_GRAIN = ["return_date", "territory_key", "product_key"]
RETURNS_COLUMNS = ["return_sk", "return_date", "territory_key", "product_key",
                   "return_quantity", "loaded_at", "batch_id"]

#: Surrogate keys of the facts, and the columns that they follow from.
SURROGATES = {"order_sk": SALE_KEY, "return_sk": RETURN_GRAIN}


def sales_delta(staged: DataFrame, places: Sequence[str] = ()) -> DataFrame:
    """One row per sale key from staged rows of any number of batches.

    ``places`` are columns that follow from the key and stay. Rows dealt out by them are not shuffled again.
    """
    rows = staged.select(*places, *SALE_KEY, *SALE_ORDER)
    return (latest_per_key(rows, [*places, *SALE_KEY], SALE_ORDER)
            .withColumn("order_sk", surrogate_key(*SALE_KEY))
            .select(*places, *SALES_COLUMNS))


def fact_sales(stage_sales: DataFrame) -> DataFrame:
    """The sales fact over every staged batch."""
    return sales_delta(stage_sales)


def returns_per_batch(staged: DataFrame, places: Sequence[str] = ()) -> DataFrame:
    """Quantities summed to the grain within each batch."""
    return (staged.groupBy(*places, *RETURN_GRAIN, "loaded_at", "batch_id")
            .agg(F.sum("return_quantity").cast("smallint").alias("return_quantity")))


def returns_delta(staged: DataFrame, places: Sequence[str] = ()) -> DataFrame:
    """One row per grain: the latest batch's summed quantity. ``places`` as in ``sales_delta``."""
    per_batch = returns_per_batch(staged, places)
    return (latest_per_key(per_batch, [*places, *RETURN_GRAIN], ["loaded_at", "batch_id"])
            .withColumn("return_sk", surrogate_key(*RETURN_GRAIN))
            .select(*places, *RETURNS_COLUMNS))


def fact_returns(stage_returns: DataFrame) -> DataFrame:
    return returns_delta(stage_returns)


def returns_rollup(stage_returns: DataFrame) -> DataFrame:
    """Every staged return summed to the grain regardless of batch; the largest
    loaded_at and batch_id are each taken on their own."""
    return (stage_returns.groupBy(*RETURN_GRAIN)
            .agg(F.sum("return_quantity").cast("smallint").alias("return_quantity"),
                 F.max("loaded_at").alias("loaded_at"), F.max("batch_id").alias("batch_id")))


def monthly_units(sales: DataFrame) -> DataFrame:
    """Units sold by month, territory and product. Prices are left out, so that a new price changes no total."""
    return (sales.groupBy(F.trunc("order_date", "month").alias("month"), "territory_key", "product_key")
            .agg(F.sum("order_quantity").cast("bigint").alias("order_quantity")))


def monthly_counts(sales: DataFrame) -> DataFrame:
    """Distinct orders and customers of each month, which cannot be added up from smaller groups."""
    return sales.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.count_distinct("order_number").cast("bigint").alias("orders"),
        F.count_distinct("customer_key").cast("bigint").alias("unique_customers"))


def late_sales(fact: DataFrame, days: int = 30) -> DataFrame:
    """Fact rows whose order date lies more than ``days`` before their load day."""
    late = F.datediff(F.to_date("loaded_at"), F.col("order_date"))
    return (fact.select("order_sk", "order_date", "loaded_at", "batch_id",
                        late.cast("int").alias("days_late"))
            .where(F.col("days_late") > days))
