"""Quarantine load policy: land the valid lines of every file and set the
invalid ones aside with the fields they fail, instead of rejecting files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans import contracts as C
from starmart.plans.warehouse import Warehouse
from starmart.sources.raw import RawTables


def quarantine_load(wh: Warehouse, raw: RawTables) -> DataFrame:
    """Write rejected sales lines (with reasons) to ``quarantine/sales`` and the
    valid lines, typed and stamped, to ``landing/sales``. Returns the
    quarantine table. Both outputs partition the same lines: every line is in
    exactly one of them; lines of files without a logged arrival have no load time."""
    arrivals = raw.file_arrivals.where(F.col("feed") == "sales").select(
        F.col("file_name").alias("source_file"), F.col("arrived_at").alias("loaded_at"))
    lines = C.checked(raw.sales_rows, C.SALES).withColumn("failed_fields", C.failed_fields_of(C.SALES))
    bad = lines.where("_bad").select("source_file", *C.SALES.columns, "failed_fields")
    good = lines.where(~F.col("_bad")).join(arrivals, "source_file", "left")
    typed = C.stamp(good.select(*[F.col(f"_v_{c}").alias(c) for c in C.SALES.columns],
                                "loaded_at", "source_file"))
    wh.replace("quarantine/sales", bad)
    wh.append("landing/sales", typed)
    return wh.current("quarantine/sales")
