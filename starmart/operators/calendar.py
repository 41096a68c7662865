"""Calendar days and month spines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` (inclusive) to ``end`` (exclusive)."""
    days = (end - start).days
    return spark.range(0, max(days, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))


def calendar_columns(date: Column) -> list[Column]:
    """Keys, ISO week and weekday, names and labels of a date."""
    iso_day = (F.weekday(date) + 1).cast("smallint")
    return [
        date.alias("date"),
        F.date_format(date, "yyyyMMdd").cast("int").alias("date_key"),
        F.year(date).cast("smallint").alias("year"),
        F.quarter(date).cast("smallint").alias("quarter_number"),
        F.concat(F.lit("Q"), F.quarter(date).cast("string")).alias("quarter_name"),
        F.month(date).cast("smallint").alias("month_number"),
        F.date_format(date, "MMMM").alias("month_name"),
        F.date_format(date, "MMM").alias("month_short"),
        F.weekofyear(date).cast("smallint").alias("week_number"),
        iso_day.alias("day_of_week"),
        F.date_format(date, "EEEE").alias("day_name"),
        F.date_format(date, "EEE").alias("day_short"),
        (iso_day >= 6).alias("is_weekend"),
        (iso_day < 6).alias("is_weekday"),
        F.date_format(date, "MMM yyyy").alias("month_year"),
        F.date_format(date, "yyyyMM").cast("int").alias("year_month"),
    ]


def year_month(date: Column | str) -> Column:
    """yyyyMM as int."""
    d = F.col(date) if isinstance(date, str) else date
    return (F.year(d) * 100 + F.month(d)).cast("int")


def month_spine(bounds: DataFrame, first: str, last: str) -> DataFrame:
    """Every month start from ``first`` to ``last`` (columns of a one-row frame),
    as a ``month`` date column. The spine's size is the time span, not the data."""
    return bounds.select(F.explode(F.sequence(
        F.trunc(F.col(first), "month"), F.trunc(F.col(last), "month"),
        F.expr("INTERVAL 1 MONTH"))).alias("month"))
