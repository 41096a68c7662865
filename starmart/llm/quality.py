"""Quality scores by compression.

Text compresses better with a dictionary made from texts of its own kind. Two
zstandard dictionaries, one from good and one from bad labelled texts, compress
each text block by block. The difference of the two sizes per byte, and the smaller
size per byte, which shows empty repetition, are put through a logistic curve fitted
on the labels: the chance that the text is good.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes compressed at a time, so that a long text cannot serve as its own dictionary.
BLOCK = 2048
DICTIONARY_BYTES = 65_536


@lru_cache(maxsize=4)
def _compressors(good: bytes, bad: bytes) -> tuple[Callable, Callable]:
    def compressor(data: bytes) -> Callable:
        dictionary = zstandard.ZstdCompressionDict(data)
        dictionary.precompute_compress(level=3)
        return zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False).compress
    return compressor(good), compressor(bad)


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad texts, and the logistic curve over the measures of a text."""

    good: bytes
    bad: bytes
    centre: tuple[float, float] = (0.0, 0.0)
    slope: tuple[float, float] = (0.0, 0.0)
    offset: float = 0.0

    def measures(self, text: str | None) -> tuple[float, float]:
        """How much smaller the text gets with the good dictionary than with the bad one, and its smaller size, per
        byte. An empty text is taken as an average one."""
        data = (text or "").encode()
        if not data or not self.good:
            return self.centre
        good, bad = _compressors(self.good, self.bad)
        blocks = [data[a:a + BLOCK] for a in range(0, len(data), BLOCK)]
        with_good, with_bad = sum(len(good(b)) for b in blocks), sum(len(bad(b)) for b in blocks)
        return (with_bad - with_good) / len(data), min(with_good, with_bad) / len(data)

    def score(self, text: str | Column) -> Column:
        """The chance between 0 and 1 that a text is good; nulls count as empty."""
        @F.pandas_udf("double")
        def chance(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                x = np.array([self.measures(t) for t in texts], np.float64).reshape(-1, 2) - self.centre
                yield pd.Series(1 / (1 + np.exp(-np.clip(x @ self.slope + self.offset, -30, 30))))
        return chance(text)


def _dictionary(texts: list[str]) -> bytes:
    samples = [t.encode()[a:a + BLOCK] for t in texts for a in range(0, len(t.encode()), BLOCK)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to choose from: they are the dictionary
        return b"".join(samples)[-DICTIONARY_BYTES:]


def fit_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                label: str = "quality", sample: int = 3000, sample_chars: int = 100_000) -> QualityModel:
    """Fit the dictionaries and the curve on at most ``sample`` documents of each label, 1 good and 0 bad.

    ``labels`` has ``doc_id`` and ``label``. The sample is fixed by a hash of the ids, and only its
    texts are fetched: one for each id, and ``sample_chars`` characters of each text at most. Half of it
    makes the dictionaries; the other half, unseen by them, fits the curve, weighted back to the true
    shares of the labels. Null labels and empty texts are not used; without both labels every text
    scores alike.
    """
    marked = labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("id_"), F.col(label).alias("label_"))
    shares = {r[0]: r[1] for r in marked.groupBy("label_").count().collect()}
    drawn = [marked.where(F.col("label_") == k).orderBy(F.xxhash64("id_"), "id_").limit(sample) for k in (0, 1)]
    chosen = docs.select(F.col(doc_id).alias("id_"), F.substring(text, 1, sample_chars).alias("text_")).where("text_ != ''").join(
        F.broadcast(drawn[0].union(drawn[1])), "id_").groupBy("id_", "label_").agg(
        F.min("text_").alias("text_"))  # both the broadcast and the result have twice ``sample`` rows at most
    texts: dict[int, list[str]] = {0: [], 1: []}
    for row in sorted(chosen.collect(), key=lambda r: (xxhash.xxh64_intdigest(str(r["id_"])), r["text_"])):
        texts[row["label_"]].append(row["text_"])
    known = (shares.get(1, 0) + 1) / (sum(shares.values()) + 2)
    prior = float(np.log(known / (1 - known)))
    if min(map(len, texts.values())) < 4:
        return QualityModel(b"", b"", offset=prior)
    model = QualityModel(_dictionary(texts[1][::2]), _dictionary(texts[0][::2]))
    x = np.array([model.measures(t) for k in (0, 1) for t in texts[k][1::2]])
    y = np.concatenate([np.full(len(texts[k][1::2]), float(k)) for k in (0, 1)])
    weight = np.where(y == 1, known / y.sum(), (1 - known) / (1 - y).sum()) * len(y)
    centre = np.average(x, axis=0, weights=weight)
    scale = np.maximum(x.std(axis=0), 1e-9)
    design, beta = np.c_[(x - centre) / scale, np.ones(len(x))], np.array([0.0, 0.0, prior])
    ridge = np.diag([0.1, 0.1, 1e-3])
    for _ in range(50):  # Newton steps of a slightly damped logistic regression
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        rise = design.T @ (weight * (y - p)) - ridge @ beta
        beta = beta + np.linalg.solve((design.T * (weight * p * (1 - p))) @ design + ridge, rise)
    return QualityModel(model.good, model.bad, tuple(centre.tolist()), tuple((beta[:2] / scale).tolist()), float(beta[2]))
