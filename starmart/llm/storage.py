"""Intermediate results kept in the shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.session import new_workspace


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result below the shared folder and read it back.

    This cuts the lineage, so a lost executor costs no more than one stage, and
    gives the planner the true size, on which it decides about broadcasts.
    """
    spark: SparkSession = df.sparkSession
    path = f"{new_workspace(spark, name)}/data"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
