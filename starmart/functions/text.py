"""Text cleansing and derived labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_RUNS = r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"


def title_case(c: Column | str) -> Column:
    """Upper-case the first character of each run of letters and digits and
    lower-case the rest; every other character is kept.

    ``O'BRIEN mary-jane`` becomes ``O'Brien Mary-Jane``. Spark's ``initcap`` only
    starts words after spaces, so the text is split into runs instead.
    """
    col = F.col(c) if isinstance(c, str) else c
    pieces = F.regexp_extract_all(col, F.lit(_RUNS), 1)
    cased = F.transform(
        pieces,
        lambda p: F.when(p.rlike(r"^[\p{L}\p{N}]"),
                         F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))))
                   .otherwise(p))
    return F.array_join(cased, "")


def full_name(prefix: Column, first: Column, last: Column) -> Column:
    """Prefix, first and last name joined by single spaces, NULL parts left out."""
    return F.concat_ws(" ", prefix, first, last)


# Income bands: below 50,000 is Low, below 100,000 Average, else High.
LOW_INCOME_BELOW = 50_000
HIGH_INCOME_FROM = 100_000


def income_level(income: Column, low_below: int = LOW_INCOME_BELOW,
                 high_from: int = HIGH_INCOME_FROM) -> Column:
    return (F.when(income < low_below, F.lit("Low"))
             .when(income < high_from, F.lit("Average"))
             .when(income.isNotNull(), F.lit("High")))
