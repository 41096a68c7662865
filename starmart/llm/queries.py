"""One function per operator over the standard tables: each takes (spark, folder of tables).

``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``embeddings`` (vec_id, embedding, label), ``pages`` (page_id, url, html) and ``conversations``
(conv_id, turn, role, text) lie in the folder as Parquet. Tokenizer files come from the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import boilerplate, chat, lattice, mixing, nearest, ngram_model, packing, quality, simhash, token_files, wrappers

#: Documents with at least this chance of being good are kept.
KEEP_SCORE = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(doc_id: str = "doc_id") -> F.Column:
    """A fifth of all documents each, by their id; those without an id are in none (-1), so they are never held out."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(5)), F.lit(-1))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours, among all embeddings, of every 20th one."""
    vectors = _table(spark, folder, "embeddings")
    return nearest.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from each participant's view, ready for training."""
    return chat.perspectives(_table(spark, folder, "conversations"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's links to near copies with the same label."""
    return lattice.near_vectors(_table(spark, folder, "embeddings"))


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token shard files and report what each document reads back as."""
    return token_files.read_tokens(token_files.write_tokens(
        _table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), end_id=2))


def boilerplate_free(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats."""
    return boilerplate.drop_boilerplate(_table(spark, folder, "documents")).select("doc_id", "text", "dropped_lines")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.mix(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near copies."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document by an n-gram model of four fifths of them."""
    docs = _table(spark, folder, "documents")
    model = ngram_model.fit_ngrams(docs.where(_fold() != 1))
    return ngram_model.score_texts(docs, model).select(
        "doc_id", (_fold() == 1).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def quality_model(docs: DataFrame, folder: str) -> quality.QualityModel:
    """The quality model, learnt from the labelled documents among four fifths of ``docs``."""
    return quality.fit_quality(docs, _table(docs.sparkSession, folder, "labels").where(_fold() != 0))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is good, and whether that is enough to keep it."""
    docs = _table(spark, folder, "documents")
    model = quality_model(docs, folder)
    return docs.select(
        "doc_id", (_fold() == 0).alias("held_out"), model.score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    return wrappers.extract_text(_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
