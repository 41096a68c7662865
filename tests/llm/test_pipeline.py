import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, drop_near_copies, run


def test_one_of_each_group_of_copies_stays_whatever_the_ids(spark):
    """Made-up documents with repeated and missing ids."""
    copied, unique, again, lost = (" ".join(f"{name}{i}" for i in range(50)) for name in ("copied", "unique", "again", "lost"))
    docs = spark.createDataFrame([(1, copied), (2, copied), (2, unique), (3, again), (3, again), (None, lost), (None, lost),
                                  (None, copied)], "doc_id long, text string")
    found = [tuple(r) for r in drop_near_copies(spark, docs, "").collect()]
    assert sorted(found, key=str) == sorted([(1, copied), (2, unique), (3, again), (None, lost)], key=str)


CLASHING = ["row", "doc", "key", "row_", "size", "times", "target", "source_size", "copy_", "dropped_lines", "others", "place"]


@pytest.mark.parametrize("name", [name for name, _ in STAGES[:-1]])
def test_stages_keep_the_columns_of_documents(spark, documents, tmp_path, name):
    """Made-up columns named like those that the stages use themselves come through unchanged."""
    folder = str(tmp_path)
    spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    docs = documents.select("doc_id", "text", "source", F.length("text").cast("long").alias("n_chars"),
                            *[F.lit(f"own {c}").alias(c) for c in CLASHING])
    for rows in (docs, docs.limit(0)):
        out = dict(STAGES)[name](spark, rows, folder)
        assert out.columns == docs.columns
        found = out.collect()
        assert bool(found) == (rows is docs)
        assert all(r[c] == f"own {c}" for r in found for c in CLASHING)
        assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in found)


def test_the_whole_pipeline_packs_what_its_stages_keep(spark, tmp_path):
    """Made-up documents: prose, shouting that the labels call bad, one copy and one repeated line."""
    rng, folder = random.Random(5), str(tmp_path)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 7))) for _ in range(400)]
    good = lambda: "\n".join([" ".join(rng.choices(words, k=60)), "read more here"])
    bad = lambda: " ".join(w.upper() + "!!" for w in rng.choices(words, k=60))
    rows = [(i, good() if i % 4 else bad(), f"s{i % 2}") for i in range(400)]
    rows.append((1000, rows[1][1], "s1"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality")).write.parquet(f"{folder}/labels.parquet")
    packed = run(spark, folder).collect()
    ids = {r.doc_id for r in packed}
    assert len([i for i in ids if i % 4 == 0]) <= 3 and 1000 not in ids
    used = defaultdict(int)
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used[r.sequence_id]
        used[r.sequence_id] += r.length
    assert max(used.values()) <= 2048
