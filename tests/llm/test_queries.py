import os
import zlib

import pytest

from starmart.llm import queries


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents with labels; one has no id."""
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, f"word{i} and text") for i in range(40)] + [(None, "only here")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def fold(doc_id):
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % 5


def test_language_scores_learn_from_all_but_one_fold(spark, folder):
    rows = queries.language_scores(spark, folder).collect()
    assert len(rows) == 41 and all(r.held_out == (fold(r.doc_id) == 1) for r in rows)
    assert {r.train_tokens for r in rows} == {sum(r.n_tokens for r in rows if not r.held_out)}
    assert all(r.n_known == r.n_tokens - r.held_out for r in rows)   # the first word of each text is its own


def test_quality_scores_hold_out_one_fold(spark, folder):
    rows = queries.quality_scores(spark, folder).collect()
    assert len(rows) == 41 and all(r.held_out == (fold(r.doc_id) == 0) for r in rows)
    assert all(r.predicted == int(r.score >= 0.3) for r in rows)


def test_every_twentieth_vector_is_searched(spark, tmp_path):
    spark.createDataFrame([(i, [float(i), 1.0], None) for i in range(50)], "vec_id long, embedding array<float>, label string"
                          ).write.parquet(os.path.join(tmp_path, "embeddings.parquet"))
    rows = queries.nearest_vectors(spark, str(tmp_path)).collect()
    assert {r.query_id for r in rows} == {0, 20, 40} and len(rows) == 60
    assert [r.vec_id for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == 40][:3] == [49, 48, 47]
