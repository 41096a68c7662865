"""Data checks: each returns the violating rows or values, so an empty result
means the check passes. Counting checks over one table share one scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_values(df: DataFrame, columns: list[str], count_name: str = "occurrences") -> DataFrame:
    """Values of ``columns`` (none NULL) that occur on more than one row."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return (df.where(cond).groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """One row: the number of rows whose non-NULL value of ``column`` repeats."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0))
                      .cast("bigint").alias("failures"))


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One row per column with the number of NULLs, from a single scan."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows"))
                                  for c in columns]))
    return agg.select(stacked.alias("_s")).select(
        F.lit(table).alias("table_name"), "_s.column_name", "_s.null_rows")


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
            relationship: str) -> DataFrame:
    """Distinct non-NULL child values with no parent row, with the number of
    child rows holding each. The child is aggregated before the anti-join, so
    only distinct values meet the parent keys."""
    values = (child.where(F.col(child_col).isNotNull()).groupBy(F.col(child_col).alias("_v"))
              .agg(F.count(F.lit(1)).cast("bigint").alias("child_rows")))
    keys = parent.select(F.col(parent_col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    return (values.join(keys, "_v", "left_anti")
            .select(F.lit(relationship).alias("relationship"),
                    F.col("_v").cast("string").alias("child_value"), "child_rows"))


def grain_violations(df: DataFrame, grain: list[str]) -> DataFrame:
    """Grain values held by more than one row (NULL parts grouped like values)."""
    return (df.groupBy(*grain).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
            .where(F.col("row_count") > 1))


def missing_parents(child: DataFrame, child_key: str, parent_keys: DataFrame, label: str) -> DataFrame:
    """Child rows whose key (NULL included) has no parent: a left anti-join."""
    keys = parent_keys.select(F.col(child_key)).distinct()
    return child.join(keys, child_key, "left_anti").withColumn("dimension", F.lit(label))
