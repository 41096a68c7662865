"""Point-in-time (as-of) join of facts to type-2 dimension versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def asof_versions(fact: DataFrame, versions: DataFrame, key: str, date_col: str,
                  start: str = "scd_start_date", end: str = "scd_end_date",
                  version: str = "scd_version") -> DataFrame:
    """Each fact row with the version of its key valid on ``date_col``.

    Versions cover [start, end) with an open end when NULL; version 1 also
    covers every earlier date, so the intervals of a key partition the
    timeline and each fact row meets at most one version. A version whose start
    equals its end covers nothing, so the last version of a day wins.

    An equi-join on the key with the interval as a residual condition: a key
    has a handful of versions, so no range join or nested loop is needed, and
    the fact row count is kept by the left join.
    """
    v = versions.select(*[F.col(c).alias(f"_v_{c}") for c in versions.columns])
    cond = ((fact[key] == F.col(f"_v_{key}"))
            & ((F.col(f"_v_{version}") == 1) | (fact[date_col] >= F.col(f"_v_{start}")))
            & (F.col(f"_v_{end}").isNull() | (fact[date_col] < F.col(f"_v_{end}"))))
    joined = fact.join(v, cond, "left")
    return joined.select(*fact.columns, *[F.col(f"_v_{c}").alias(c) for c in versions.columns
                                          if c not in fact.columns])
