"""Hashed surrogate keys and batch identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex md5 of the fields as text joined by '-', NULL as empty.

    Dates render as yyyy-MM-dd. ``concat_ws`` would skip NULLs, so each field is
    coalesced to the empty string first.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
             for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def batch_id_of(ts: Column | str) -> Column:
    """The batch identifier of an arrival time: yyyyMMdd_HHmmss."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "yyyyMMdd_HHmmss")
