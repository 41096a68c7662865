"""From raw documents to packed training sequences: score, clean, deduplicate, mix, pack.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame, which ``run`` writes
as Parquet and reads again, so that a lost executor never costs more than its stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import boilerplate, mixing, packing, queries, simhash
from starmart.llm.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality model rejects. Null and empty texts are scored as average ones."""
    model = queries.quality_model(docs, folder)
    return docs.where(model.score("text") >= queries.KEEP_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the lines that a source repeats on many of its pages, and count the characters anew.

    Every row stays, repeated ones included; null texts stay null, and rows without a source form one source.
    """
    others = [c for c in docs.columns if c not in ("source", "text")]
    cleaned = boilerplate.drop_boilerplate(docs.select("source", "text", F.struct(*others).alias("others")))
    values = {c: F.col("others")[c] for c in others} | {
        "source": F.col("source"), "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(*[values[c].alias(c) for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: that with the smallest id, or any if none has one.

    Rows are told apart by a key of their own, as ids can be missing or repeated. They are stored with it, so that
    it stays the same when they are read again. Texts without words, nulls included, are copies of each other.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("place"))
    keyed = stored(docs.select(key.alias("key"), F.struct(*docs.columns).alias("doc")), "keyed-documents")
    copies = simhash.near_duplicates(keyed.select("key", "doc.text"), "key").where("key != component_id").select("key.place")
    return keyed.join(copies, F.col("key.place") == copies["place"], "left_anti").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights.

    Rows without a source form one source, and texts without words count nothing towards a target.
    """
    mixed = mixing.mix(docs.select(F.struct(*docs.columns).alias("doc")), "doc.doc_id", "doc.text", "doc.source")
    return mixed.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document its place in training sequences of 2048 tokens; null and empty texts take one token."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
