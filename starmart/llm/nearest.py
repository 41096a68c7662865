"""Approximate nearest neighbours by learned partitions.

On a sample, the graph of nearest neighbours is cut into parts of equal size such
that neighbours share a part, and a softmax classifier learns to tell the part from
the vector. Every row is stored in its most probable part; a query searches its
several most probable parts and ranks what it finds by the exact inner product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.lattice import main_dimension, matrix, usable
from starmart.llm.storage import stored

#: Rows, and queries, compared at a time; larger parts are split into blocks.
BLOCK = 4096


def _neighbours(queries: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """The k rows with the largest inner product for each query."""
    return np.concatenate([np.argpartition(-(queries[a:a + 64] @ rows.T), k - 1, axis=1)[:, :k].copy()
                           for a in range(0, len(queries), 64)])


def balanced_parts(graph: np.ndarray, parts: int, start: np.ndarray, rounds: int = 12) -> np.ndarray:
    """Cut a graph (the neighbours of each node) into parts of nearly equal size with few cut edges.

    Starting from each node's liking for each part (nodes x parts), every round moves the nodes, surest
    first, to the part that holds most of their neighbours and still has room.
    """
    n, room = len(graph), -(-len(graph) * 21 // (parts * 20))
    votes = start
    for _ in range(rounds):
        order, wishes = np.argsort(-votes.max(axis=1), kind="stable"), np.argsort(-votes, axis=1, kind="stable")
        part, free = np.zeros(n, np.int64), np.full(parts, room)
        for node in order:
            part[node] = next(p for p in wishes[node] if free[p])
            free[part[node]] -= 1
        own = np.repeat(np.arange(n), graph.shape[1])
        votes = np.bincount(own * parts + part[graph].ravel(), minlength=n * parts).reshape(n, parts).astype(float)
        votes += np.bincount(graph.ravel() * parts + part[own], minlength=n * parts).reshape(n, parts)
    return part


@dataclass(frozen=True)
class PartitionIndex:
    """A linear classifier from vectors to parts, and how many parts a query searches."""

    weights: np.ndarray
    probes: int

    def parts(self, x: np.ndarray, most: int) -> np.ndarray:
        """The ``most`` most probable parts of each row."""
        scores = np.c_[x / np.linalg.norm(x, axis=1)[:, None], np.ones(len(x))] @ self.weights
        return np.argsort(-scores, axis=1, kind="stable")[:, :most]


def fit_index(sample: np.ndarray, parts: int, recall: float, k: int, steps: int = 300) -> PartitionIndex:
    """Learn parts from a sample and find how many of them a query needs.

    A tenth of the sample is held out as queries: the smallest number of parts is taken in which
    at least the share ``recall`` of their true nearest neighbours is found.
    """
    held, rows = sample[::10], np.delete(sample, np.s_[::10], axis=0)
    if parts < 2 or len(rows) < 20 * parts:
        return PartitionIndex(np.zeros((sample.shape[1] + 1, 1)), 1)
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    seeds = unit[np.random.default_rng(5).choice(len(unit), parts, replace=False)]
    part = balanced_parts(_neighbours(rows, rows, 11), parts, unit @ seeds.T)
    x, goal = np.c_[unit, np.ones(len(unit))], np.eye(parts)[part]
    weights, speed = np.zeros((x.shape[1], parts)), np.zeros((x.shape[1], parts))
    for _ in range(steps):  # gradient steps with momentum
        scores = x @ weights
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        speed = 0.9 * speed + x.T @ (goal - chance) / len(x) - 1e-5 * weights
        weights = weights + 4.0 * speed
    index = PartitionIndex(weights, parts)
    stored_in = index.parts(rows, 1)[:, 0]
    wanted = stored_in[_neighbours(held, rows, min(k, len(rows)))]
    rank = np.argsort(index.parts(held, parts), axis=1)  # the place of each part in a query's order
    places = np.take_along_axis(rank, wanted, axis=1)
    share = np.cumsum(np.bincount(places.ravel(), minlength=parts)) / places.size
    return PartitionIndex(weights, int(np.searchsorted(share, recall)) + 1 if share[-1] >= recall else parts)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding",
            rows_per_part: int = 2000, most_parts: int = 256, sample: int = 10_000, recall: float = 0.97) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product found for each row of ``queries``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product in double
    precision; ties go to the smaller id. Rows with the query's own id are no candidates. The
    index is fitted on at most ``sample`` rows, fixed by a hash of their ids, and holds every row.
    There is a part for every ``rows_per_part`` rows, so a table of fewer than twice as many is one
    part and searched whole. A query goes on to further parts until they hold ``k`` candidates.

    Vectors that are null, zero, not finite or not of the most frequent length take no part. Where
    several queries share an id, the smallest of their vectors counts.
    """
    dimension = main_dimension(vectors, vector)
    fits = usable(vector) & (F.size(vector) == dimension)
    rows = vectors.where(fits).select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vec"))
    asked = queries.where(fits).groupBy(F.col(vec_id).cast("long").alias("id")).agg(F.min(vector).alias("vec"))
    total = rows.count()
    chosen = rows.orderBy(F.xxhash64("id"), "vec").limit(sample).toArrow()
    known = matrix(chosen["vec"].combine_chunks(), dimension) if total else np.zeros((0, 1))
    known_ids = chosen["id"].to_numpy()
    index = fit_index(known, min(most_parts, total // rows_per_part), recall, k)

    known_part = index.parts(known, 1)[:, 0] if total else np.zeros(0, np.int64)

    def worth(ids: np.ndarray, x: np.ndarray, parts: list[np.ndarray]) -> np.ndarray:
        """The k-th best score of each query among the sample rows in the parts it searches: as those rows will be
        found, no row below it can be among the k nearest found."""
        least = np.full(len(x), -np.inf)
        for i, (own, one, searched) in enumerate(zip(ids, x, parts)):
            scores = (known @ one)[np.isin(known_part, searched) & (known_ids != own)]
            if len(scores) >= k:
                least[i] = np.partition(scores, -k)[-k]
        return least

    def place(sizes: np.ndarray | None = None, enough: int = 0) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Rows with their part; with the ``sizes`` of all parts, queries with the parts that they search."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    x = matrix(batch.column(1), dimension)
                    if sizes is None:
                        parts, least = list(index.parts(x, 1)), np.full(len(x), -np.inf)
                    else:
                        ranked = index.parts(x, len(sizes))
                        short = (np.cumsum(sizes[ranked], axis=1) < enough).sum(axis=1)
                        parts = [order[:max(index.probes, n + 1)] for order, n in zip(ranked, short)]
                        least = worth(batch.column(0).to_numpy(), x, parts)
                    at = np.repeat(np.arange(len(batch)), [len(p) for p in parts])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(at)), batch.column(1).take(pa.array(at)), pa.array(np.concatenate(parts)),
                         pa.array(least[at])], ["id", "vec", "part", "least"])
        return run

    kind = f"id long, vec {vectors.schema[vector].dataType.simpleString()}, part long, least double"
    placed = stored(rows.mapInArrow(place(), kind), "vector-parts")
    sizes = np.zeros(index.weights.shape[1], np.int64)
    for part, size in placed.groupBy("part").count().collect():  # at most ``most_parts`` rows
        sizes[part] = size
    # Rows that share a query's id are no candidates, so as many more are needed.
    copies = placed.groupBy("id").count().agg(F.max("count")).first()[0] or 0
    sent = stored(asked.mapInArrow(place(sizes, k + copies), kind), "vector-queries")
    blocks = placed.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("row_blocks")).join(
        sent.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("query_blocks")), "part")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return (side.join(F.broadcast(blocks), "part")  # at most ``most_parts`` rows
                .withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}s")))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1)))
                .select("id", "vec", "least", "part", "row_block", "query_block")
                .groupBy("part", "row_block", "query_block"))

    def search(q: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(q) and len(r):
            ids, x = r["id"].to_numpy(), np.stack(r["vec"]).astype(np.float64)
            for a in range(0, len(q), 256):
                y = np.stack(q["vec"][a:a + 256]).astype(np.float64)
                scores = y @ x.T
                for one, own, bound, score in zip(y, q["id"][a:a + 256], q["least"][a:a + 256], scores):
                    score[ids == own] = -np.inf
                    least = max(bound, np.partition(score, -k)[-k] if len(score) > k else -np.inf)
                    near = np.flatnonzero((score >= least - 1e-9 * (1 + abs(least))) & (score > -np.inf)
                                          if least > -np.inf else score > -np.inf)
                    exact = (x[near] * one).sum(axis=1)  # summed row by row: equal vectors score equally
                    best = np.lexsort((ids[near], -exact))[:k]
                    out.append(pd.DataFrame({"query_id": own, "vec_id": ids[near][best], "score": exact[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = dealt(sent, "query_block", "row_block").cogroup(dealt(placed, "row_block", "query_block")).applyInPandas(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
