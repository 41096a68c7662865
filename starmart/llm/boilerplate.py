"""Removal of lines that recur across the pages of one site: menus, footers, licence notes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored


def boilerplate_lines(docs: DataFrame, site: str, text: str, max_ratio: float, min_pages: int) -> DataFrame:
    """Per site, the hashes of the lines found on more than ``max_ratio`` of its pages.

    Pages with the same lines count as one, so that copies of a page cannot make its text boilerplate.
    A site has at most (mean distinct lines per page / max_ratio) such lines, so
    the list per site stays short whatever the number of pages.
    """
    keys = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"),
                       lambda line: F.when(F.trim(line) != "", F.xxhash64(F.trim(line))))
    pages = docs.select(F.col(site).alias("site_"), F.array_distinct(F.array_compact(keys)).alias("keys_")).distinct()
    # explode_outer, as explode would filter the pages and so keep both counts from sharing one shuffle
    lines = pages.select("site_", F.explode_outer("keys_").alias("line_")).where("line_ is not null")
    sizes = pages.groupBy(F.col("site_").alias("of_site_")).agg(F.count(F.lit(1)).alias("pages_"))
    found = lines.groupBy("site_", "line_").agg(F.count(F.lit(1)).alias("on_")).where(F.col("on_") >= min_pages)
    return (found.join(sizes, F.col("site_").eqNullSafe(F.col("of_site_")))
            .where(F.col("on_") > max_ratio * F.col("pages_"))
            .groupBy("site_").agg(F.collect_list("line_").alias("lines_")))


def drop_boilerplate(docs: DataFrame, site: str = "source", text: str = "text", max_ratio: float = 0.02,
                     min_pages: int = 3) -> DataFrame:
    """Cut from each text the lines that more than ``max_ratio`` of its site's pages carry.

    Lines are compared without surrounding spaces, by a 64-bit hash; each page
    counts a line once. Lines on fewer than ``min_pages`` pages always stay, since
    one or two pages cannot show what a site repeats. Blank lines stay. Pages
    without a site form one site. A null text stays null. Pages with the same lines
    count as one. All columns are kept; ``dropped_lines`` (int) is added, in place
    of a column of that name.
    """
    common = stored(boilerplate_lines(docs, site, text, max_ratio, min_pages), "boilerplate")
    lines, hashed = F.split(F.col("row")[text], "\n"), lambda line: F.xxhash64(F.trim(line))
    kept = F.filter(lines, lambda line: ~F.array_contains("lines_", hashed(line)))
    return (docs.select(F.struct(*docs.columns).alias("row"))  # one column, so that no name can clash
            .join(common, F.col("row")[site].eqNullSafe(F.col("site_")), "left")
            .withColumn("kept", F.when(F.col("lines_").isNotNull(), kept).otherwise(lines))
            .select(*[F.array_join("kept", "\n").alias(c) if c == text else F.col("row")[c].alias(c)
                      for c in docs.columns if c != "dropped_lines"],
                    F.coalesce(F.size(lines) - F.size("kept"), F.lit(0)).alias("dropped_lines")))
