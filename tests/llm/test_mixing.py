import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starmart.llm.mixing import mix


def fill(sizes, weights, budget, limit):
    """Share again and again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_ = {}, set(names)
    while True:
        left = budget * sum(sizes.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = {s for s in open_ if share[s] > limit * sizes[s]}
        if not over:
            return target | share
        target |= {s: limit * sizes[s] for s in over}
        open_ -= over


def test_sources_come_near_their_targets(documents):
    rows = mix(documents).collect()
    words = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        assert r.size == words(r.text) and 0 <= r.times <= 2
        sizes[r.source] += r.size
        taken[r.source] += r.times * r.size
        longest[r.source] = max(longest[r.source], r.size)
    targets = fill(sizes, (3, 1, 2), 1.5, 2)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= longest[s]
    again = sorted((r.doc_id, r.size, r.times) for r in mix(documents.repartition(3)).collect())
    assert again == sorted((r.doc_id, r.size, r.times) for r in rows)


def test_better_documents_are_taken_more_often(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.lit("s").alias("source"))
    rows = mix(docs, budget=0.5, quality=F.when(F.col("doc_id") % 2 == 0, 3.0).otherwise(1.0)).groupBy(
        (F.col("doc_id") % 2).alias("odd")).agg(F.sum("times").alias("n")).collect()
    n = {r.odd: r.n for r in rows}
    assert sum(n.values()) == 2000 and n[0] > 1.5 * n[1]


def test_no_documents(no_documents):
    assert mix(no_documents).count() == 0


@pytest.mark.parametrize("doc_id", [7, None])
def test_rows_that_share_an_id_are_taken_one_by_one(spark, doc_id):
    docs = spark.range(1000).select(F.lit(doc_id).cast("long").alias("doc_id"), F.lit("a b c d").alias("text"),
                                    F.when(F.col("id") < 900, "s").alias("source"))
    taken = mix(docs, weights=(1,), budget=1.25).groupBy("source").agg(F.sum(F.col("times") * F.col("size")).alias("n"),
                                                                       F.max("target").alias("target")).collect()
    assert len(taken) == 2 and all(abs(r.n - r.target) <= 4 for r in taken)


def test_the_smallest_keys_are_taken(spark):
    """One source and documents of one word each: those taken have the smallest -ln(u) / quality."""
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.concat(F.lit("w"), "id").alias("text"), F.lit("s").alias("source"))
    quality = (F.col("doc_id") % 5 + 1) / 5
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(7), "doc_id", "text"), 11) + 0.5) / float(2**53)
    keys = sorted((r.k, r.doc_id) for r in docs.select("doc_id", (-F.log(u) / quality).alias("k")).collect())
    taken = {r.doc_id for r in mix(docs, budget=0.3, quality=quality).where("times = 1").collect()}
    assert taken == {doc for _, doc in keys[:150]}
