"""Mixing of sources to target weights by weighted sampling without replacement.

Each document draws the exponential key -ln(u) / quality from a uniform number u fixed
by its id and text (Efraimidis and Spirakis). A source with a target of 1.4 times its
size gives one complete epoch, then its documents in rising key order until their
running size comes nearest to the missing 0.4.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored

#: Key ranges for each factor e between keys; their sizes are summed before single documents are ordered. On this
#: scale no range holds more than 0.04 % of the documents of one quality, be it high or low.
KEY_RANGES = 1024


def words(text: str) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def prose_quality(text: str) -> Column:
    """Quality weight of a text: the share of characters that are not signs or digits, squared, 0.05 at least."""
    signs = "|#$%&*@^~_=+<>{}[]()/\\!0123456789"
    share = F.length(F.translate(F.coalesce(text, F.lit("")), signs, "")) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.coalesce(share * share, F.lit(0.0)), F.lit(0.05))


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, max_epochs: float) -> DataFrame:
    """Share ``budget`` times all words among the sources.

    ``sizes`` has ``source_`` and ``source_size``. Sources in code point order, null
    last, take the weights in turn. No target exceeds ``max_epochs`` times its source's
    size; what is cut off there is shared again by weight. Sorted by size per weight,
    the sources that hit their limit come first, and the level per unit of weight is the
    greatest of the levels found when capping the first 0, 1, 2, ... sources.
    """
    order = Window.orderBy(F.col("source_").isNull(), "source_")
    filling = Window.orderBy(F.col("limit_") / F.col("weight_"), "nth_")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.col("nth_") - 1, F.lit(len(weights))) + 1).cast("int"))
    return (sizes.withColumn("nth_", F.row_number().over(order))
            .withColumn("weight_", weight)
            .withColumn("limit_", F.col("source_size") * float(max_epochs))
            .withColumn("level_", (F.sum("source_size").over(everything) * float(budget)
                                   - F.coalesce(F.sum("limit_").over(before), F.lit(0.0)))
                        / (F.sum("weight_").over(everything) - F.coalesce(F.sum("weight_").over(before), F.lit(0.0))))
            .withColumn("target", F.least("limit_", F.max("level_").over(everything) * F.col("weight_")))
            .select("source_", "source_size", "target"))


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
        weights: Sequence[float] = (3, 1, 2), budget: float = 1.5, max_epochs: float = 2.0,
        quality: Column | None = None, seed: int = 7) -> DataFrame:
    """Add to each document how often the mix takes it.

    Adds ``size``, ``source_size``, ``target`` (its source's, in words) and ``times``
    (0 up to ``max_epochs``), in place of columns of those names. Each source's taken
    words miss its target by half a document at most. Equal inputs give equal mixes; rows
    that repeat an id and its text draw one common key, and as many of them are taken as the
    target asks for. Null texts have size 0, null sources form one source, null ids are told
    apart by their texts, and documents without a quality come last. ``doc_id``, ``text`` and
    ``source`` may name fields of a struct.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), 11) + 0.5) / float(2**53)
    quality = F.greatest(F.coalesce(prose_quality(text) if quality is None else quality, F.lit(0.0)), F.lit(1e-9))
    added = ["size", "source_size", "target", "times"]
    columns = [F.col("row")[c].alias(c) for c in docs.columns if c not in added]
    # Stored with a place of their own, so that equal rows can be told apart when they are read again.
    drawn = stored(docs.select(F.struct(*docs.columns).alias("row"), F.col(source).alias("source_"), words(text).alias("size"),
                               (-F.log(uniform) / quality).alias("key_"), F.monotonically_increasing_id().alias("place_")),
                   "mix-documents").withColumn("range_", F.floor(F.log("key_") * KEY_RANGES))
    rank = F.struct("key_", "place_")

    ranges = stored(drawn.groupBy("source_", "range_").agg(F.sum("size").alias("words_")), "mix-ranges")
    sizes = ranges.groupBy("source_").agg(F.sum("words_").alias("source_size"))
    targets = stored(
        source_targets(sizes, weights, budget, max_epochs)
        .withColumn("epochs_", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                    .otherwise(0))
        .withColumn("rest_", F.col("target") - F.col("epochs_") * F.col("source_size"))
        .withColumnRenamed("source_", "of_"), "mix-targets")

    # The key range in which a source's running size passes its rest, and the last document taken from it.
    same = F.col("source_").eqNullSafe(F.col("of_"))
    rising = Window.partitionBy("source_").orderBy("range_")
    passed = stored(
        ranges.withColumn("upto_", F.sum("words_").over(rising)).join(targets.select("of_", "rest_"), same)
        .where((F.col("upto_") - F.col("words_") <= F.col("rest_")) & (F.col("rest_") < F.col("upto_")))
        .select("of_", "rest_", F.col("range_").alias("cut_"), (F.col("upto_") - F.col("words_")).alias("base_")), "mix-cuts")
    within = Window.partitionBy("source_").orderBy("key_", "place_").rowsBetween(Window.unboundedPreceding, -1)
    last = (drawn.select("source_", "range_", "key_", "place_", "size")
            .join(passed, same & (F.col("range_") == F.col("cut_")))
            .withColumn("before_", F.col("base_") + F.coalesce(F.sum("size").over(within), F.lit(0)))
            .where(F.col("before_") + F.col("size") / 2 <= F.col("rest_"))
            .groupBy("source_").agg(F.max(rank).alias("last_")))
    cuts = passed.select(F.col("of_").alias("cut_of_"), "cut_")
    plan = stored(targets.join(cuts, F.col("of_").eqNullSafe(F.col("cut_of_")), "left")
                  .join(last, same, "left")
                  .select("of_", "source_size", "target", "epochs_", "cut_", "last_"), "mix-plan")

    earlier = F.coalesce(F.col("range_") < F.col("cut_"), F.lit(False))
    again = earlier | F.coalesce(rank <= F.col("last_"), F.lit(False))
    return (drawn.join(plan, F.col("source_").eqNullSafe(F.col("of_")))
            .withColumn("times", (F.col("epochs_") + again.cast("int")).cast("int"))
            .select(*columns, *added))
