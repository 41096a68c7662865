"""Keyed merges: latest row per key, and idempotent upserts into stored tables.

``latest_per_key`` keeps, for each key, the row greatest by an ordering. It is a
hash aggregate of ``max(struct(order..., rest...))``, so duplicates collapse in
the map-side partial aggregate before the shuffle; a window would sort and
shuffle every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per ``key``: the row greatest by ``order`` (all descending), with
    the remaining columns as tie-breakers so exact repeats collapse."""
    rest = [c for c in df.columns if c not in key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return (df.groupBy(*key).agg(best)
            .select(*key, *[F.col(f"_best.{c}").alias(c) for c in order + rest])
            .select(*df.columns))
