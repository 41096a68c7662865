"""Dense global numbering without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead rows are bucketed by ranges of an integer key, numbered within each
bucket, and shifted by the running total of the bucket sizes. Only the bucket
sizes (one row per bucket) are ordered globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_seq_bucket"


def key_bucket(key: Column | str, width: int) -> Column:
    """Monotone bucket of an integer key: keys in [k*width, (k+1)*width)."""
    c = F.col(key) if isinstance(key, str) else key
    return F.floor(c.cast("bigint") / F.lit(width)).cast("bigint")


def dense_sequence(df: DataFrame, name: str, order_cols: list[str], key: str,
                   width: int = 4096, keep_bucket: bool = False) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order_cols`` order.

    ``key`` must be an integer column and the first ordering column. Rows
    are numbered exactly like ``row_number().over(Window.orderBy(*order_cols))``.
    A NULL key sorts first, as in that window. With ``keep_bucket`` the bucket
    column stays, so a later window partitioned by (bucket, key) reuses this
    shuffle.
    """
    if order_cols[0] != key:
        raise ValueError("the bucketing key must lead the ordering")
    bucketed = df.withColumn(BUCKET, F.coalesce(key_bucket(key, width),
                                                F.lit(-(1 << 62)).cast("bigint")))
    sizes = bucketed.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        BUCKET,
        (F.sum("_n").over(Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    within = Window.partitionBy(BUCKET).orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    return (bucketed.withColumn("_pos", F.row_number().over(within))
            .join(offsets, BUCKET)
            .withColumn(name, (F.coalesce("_offset", F.lit(0)) + F.col("_pos")).cast("bigint"))
            .drop("_pos", "_offset")
            .drop(*([] if keep_bucket else [BUCKET])))
