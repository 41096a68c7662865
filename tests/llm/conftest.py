import os
import random

import pytest
from pyspark.sql import functions as F

#: Columns named like those that operators add or use inside.
CLASHING = ["size", "times", "target", "lines_", "length", "piece", "bits", "key_", "component", "rank_", "score"]


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(spark):
    """Texts made up for the tests: nulls, empty and long texts, copies, ties and clashing column names."""
    rng = random.Random(3)
    words = ["the", "quick", "Fox", "runs", "über", "hill", "don't", "3", "ok."] + [f"w{i}" for i in range(60)]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\n", "  "]) for _ in range(n))
    rows = [(i, text(rng.choice([1, 5, 40, 200])), f"s{i % 4}") for i in range(150)]
    copy = text(80)
    rows += [(200 + i, copy, "s0") for i in range(60)]
    rows += [(300, None, "s1"), (301, "", None), (302, " \n\t ", "s1"), (303, text(9000), "s2"), (304, "x" * 5000, None),
             (305, text(30), None), (305, "same id, other text", "s3"), (306, "Footer\nbody", "s3")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return docs.select("*", *[F.lit("own").alias(c) for c in CLASHING]).repartition(5)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.limit(0)
