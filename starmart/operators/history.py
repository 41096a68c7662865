"""Type-2 history (slowly changing dimensions).

Two equivalent forms:

* ``scd2_replay`` builds the whole history from a sequence of full extracts in
  one pass: one shuffle by key, then windows over each key's rows in arrival
  order. A version opens where the tracked columns differ from the key's
  previous row, which always carries the open version's tracked values.
* ``scd2_extend`` applies all pending extracts to stored history in one pass,
  as a nightly job does.

Rules: a new key opens a version; a difference in a tracked column (NULL
against a value differs, two NULLs are equal) closes the open version at the
extract time and opens a new one holding the whole new row; no difference
changes nothing; a key missing from an extract stays open; keys that occur more
than once within one extract are left out of that step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.numbering import BUCKET, dense_sequence


def _differs(left: list[Column], right: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, [~l.eqNullSafe(r) for l, r in zip(left, right)])


def scd2_replay(extracts: DataFrame, key: str, tracked: list[str], columns: list[str],
                time_col: str = "loaded_at") -> DataFrame:
    """History from every extract at once. ``extracts`` holds the rows of all
    extracts, each extract identified by its ``time_col``.

    Returns ``columns`` plus valid_from and valid_to.
    """
    by_key = Window.partitionBy(key).orderBy(time_col)
    same_extract = by_key.rangeBetween(Window.currentRow, Window.currentRow)
    rows = (extracts.where(F.col(key).isNotNull())
            .withColumn("_copies", F.count(F.lit(1)).over(same_extract))
            .where(F.col("_copies") == 1))
    prev = [F.lag(c).over(by_key) for c in tracked]
    first = F.lag(F.lit(1)).over(by_key).isNull()
    opened = rows.withColumn("_opens", first | _differs([F.col(c) for c in tracked], prev))
    versions = opened.where("_opens").withColumnRenamed(time_col, "valid_from")
    next_from = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    return versions.select(*columns, "valid_from", next_from.alias("valid_to"))


def scd2_extend(history: DataFrame | None, extracts: DataFrame, key: str, tracked: list[str], columns: list[str],
                time_col: str = "loaded_at") -> DataFrame:
    """Apply any number of later extracts to stored history (None: none yet) in one pass.

    Closed versions pass through untouched. An open version takes part as its key's first row, so the result
    equals applying the extracts one by one.
    """
    if history is None:
        return scd2_replay(extracts, key, tracked, columns, time_col)
    known = history.where("valid_to is null").select(*columns, F.col("valid_from").alias(time_col))
    later = scd2_replay(known.unionByName(extracts.select(*columns, time_col)), key, tracked, columns, time_col)
    return history.where("valid_to is not null").select(*columns, "valid_from", "valid_to").unionByName(later)


def scd_dimension(history: DataFrame, key: str, sk_name: str, columns: list[str],
                  width: int = 4096) -> DataFrame:
    """Dimension rows from history: a dense surrogate key ordered by key then
    valid_from, start and end dates, current flag and 1-based version number.

    The numbering and the version window share one shuffle: the version window
    is partitioned by (key bucket, key), which the bucket partitioning satisfies.
    """
    numbered = dense_sequence(history, sk_name, [key, "valid_from"], key, width, keep_bucket=True)
    version = F.row_number().over(Window.partitionBy(BUCKET, key).orderBy("valid_from"))
    return numbered.select(
        sk_name, *columns,
        F.to_date("valid_from").alias("scd_start_date"),
        F.to_date("valid_to").alias("scd_end_date"),
        F.col("valid_to").isNull().alias("scd_is_current"),
        version.cast("smallint").alias("scd_version"))


def scd1_overwrite(dimension: DataFrame, source: DataFrame, key: str, overwrite: list[str]) -> DataFrame:
    """Overwrite untracked attributes of every version of each key present in
    ``source`` (one row per key; keys repeated in the source are ignored), even
    with NULL. Keys absent from the source keep their values."""
    counts = source.groupBy(key).agg(F.count(F.lit(1)).alias("_copies"))
    single = (source.join(counts.where("_copies = 1").select(key), key, "left_semi")
              .select(key, *[F.col(c).alias(f"_src_{c}") for c in overwrite])
              .withColumn("_matched", F.lit(True)))
    joined = dimension.join(single, key, "left")
    out = [F.when(F.col("_matched"), F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c)
           if c in overwrite else F.col(c) for c in dimension.columns]
    return joined.select(*out)
