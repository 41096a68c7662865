import random

from pyspark.sql import functions as F

from starmart.llm.quality import fit_quality


def test_unseen_texts_are_told_apart(spark):
    rng = random.Random(4)  # good and bad texts made up for the test
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 7))) for _ in range(400)]
    good = lambda: " ".join(rng.choices(words, k=60)) + "."
    bad = lambda: " ".join(w.upper() + "!!" for w in rng.choices(words, k=60))
    rows = [(i, good() if i % 4 else bad(), int(i % 4 > 0)) for i in range(1200)]
    rows += [(5000, None, 1), (5001, "", 0), (5002, good(), None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, quality int").withColumn("score", F.lit("own"))
    model = fit_quality(docs, docs.where("doc_id % 5 != 0"))
    out = docs.select("doc_id", "quality", model.score("text").alias("chance")).collect()
    assert all(0 <= r.chance <= 1 for r in out)
    held = [r for r in out if r.doc_id % 5 == 0 and r.doc_id < 5000]
    assert sum((r.chance >= 0.5) == bool(r.quality) for r in held) >= 0.97 * len(held)


def test_without_labels_every_text_scores_alike(spark):
    docs = spark.createDataFrame([(1, "a", None), (2, None, None)], "doc_id int, text string, quality int")
    assert len({r[0] for r in docs.select(fit_quality(docs, docs).score("text")).collect()}) == 1


def test_an_id_on_many_rows_counts_once(spark):
    """Texts made up for the test; one labelled id stands on most rows."""
    rows = [(min(i, 20), f"text {i} " * 30, i % 2) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, quality int")
    labels = docs.where("doc_id < 20").union(docs.where("doc_id = 20").limit(1))
    once = docs.groupBy("doc_id").agg(F.min("text").alias("text"))
    assert fit_quality(docs, labels) == fit_quality(once, labels)
