"""Views over the run log and batch reconciliation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.keys import batch_id_of
from starmart.plans import contracts as C
from starmart.plans.facts import SALE_KEY
from starmart.plans.warehouse import lit_ts


def load_log(report: DataFrame, feed: str, load_type: str, started: dt.datetime, finished: dt.datetime,
             stamp: dt.datetime | None = None) -> DataFrame:
    """Log rows of loading the files of a contract report; a ``stamp`` puts them all in one batch."""
    batch = batch_id_of(lit_ts(stamp)) if stamp else batch_id_of("arrived_at")
    return report.select(
        batch.alias("batch_id"), F.lit(load_type).alias("load_type"),
        F.lit(C.CONTRACTS[feed].table_name).alias("table_name"), F.col("file_name").alias("source_file"),
        F.when(F.col("accepted"), F.col("rows")).otherwise(0).cast("bigint").alias("row_count"),
        lit_ts(started).alias("started_at"), lit_ts(finished).alias("finished_at"),
        F.when(F.col("accepted"), "success").otherwise("failed").alias("status"), F.col("message"))


def run_summary(log: DataFrame) -> DataFrame:
    """Rows loaded, files and failed files per batch and table."""
    return log.groupBy("batch_id", "table_name").agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.count_if(F.col("status") == "failed").cast("bigint").alias("failed_files"))


def recent_loads(log: DataFrame, k: int = 20) -> DataFrame:
    """The k newest log rows: batch_id descending, then table and file."""
    order = [F.col("batch_id").desc(), F.col("table_name").asc(), F.col("source_file").asc()]
    return (log.orderBy(*order).limit(k)
            .select("batch_id", "load_type", "table_name", "source_file", "row_count", "status"))


def reconcile_counts(sales_report: DataFrame, stage_sales: DataFrame) -> DataFrame:
    """Per sales batch: source lines, landed lines, rejected lines and the number
    of distinct sale keys once the batch is applied.

    Each key is counted in the first batch that lands it; a running sum over
    batches (one row per batch) gives the fact size after each batch.
    """
    per_batch = (sales_report.groupBy(batch_id_of("arrived_at").alias("batch_id")).agg(
        F.sum("rows").cast("bigint").alias("source_rows"),
        F.sum(F.when(F.col("accepted"), F.col("rows")).otherwise(0)).cast("bigint").alias("landed_rows")))
    first_batch = (stage_sales.groupBy(*SALE_KEY).agg(F.min("batch_id").alias("batch_id"))
                   .groupBy("batch_id").agg(F.count(F.lit(1)).alias("new_keys")))
    j = per_batch.join(first_batch, "batch_id", "left")
    w = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return j.select("batch_id", "source_rows", "landed_rows",
                    (F.col("source_rows") - F.col("landed_rows")).alias("rejected_rows"),
                    F.sum(F.coalesce("new_keys", F.lit(0))).over(w).cast("bigint").alias("fact_rows_after"))
