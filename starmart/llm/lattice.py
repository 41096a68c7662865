"""Near-duplicate embeddings by lattice hashing.

Random projections of a unit vector to eight dimensions are decoded to the nearest
points of the E8 lattice; the points name the vector's cell in a table. Vectors
at a small angle share a cell, or one lies in a cell next to the other's, in at
least one of several tables. Vectors that meet in a cell are compared exactly.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.storage import stored

#: Vectors compared with each other at a time; larger cells are split into pairs of blocks.
BLOCK = 1024


def usable(vector: str) -> Column:
    """Whether a vector has a direction: not null, not zero, and only finite components."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def main_dimension(vectors: DataFrame, vector: str) -> int:
    """The most frequent length of the usable vectors; 0 if there are none."""
    found = (vectors.where(usable(vector)).groupBy(F.size(vector).alias("n")).count()
             .orderBy(F.desc("count"), "n").first())
    return found.n if found else 0


def matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """Lists of equal length as the rows of a double-precision matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)


def _e8_neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8: two entries of 1 or -1, or eight halves with an even number of minus signs."""
    whole = [v for v in itertools.product((-1, 0, 1), repeat=8) if np.abs(v).sum() == 2]
    halves = [v for v in itertools.product((-0.5, 0.5), repeat=8) if sum(x < 0 for x in v) % 2 == 0]
    return np.array(whole + halves, np.float64)


NEIGHBOURS = _e8_neighbours()


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """The nearest point of the E8 lattice to each row of eight numbers."""
    def even(y: np.ndarray) -> np.ndarray:  # nearest integers with an even sum
        near = np.rint(y)
        odd = np.flatnonzero(near.sum(axis=1) % 2)
        worst = np.abs(y[odd] - near[odd]).argmax(axis=1)
        near[odd, worst] += np.where(y[odd, worst] >= near[odd, worst], 1, -1)
        return near

    a, b = even(x), even(x - 0.5) + 0.5
    return np.where((((x - a) ** 2).sum(axis=1) <= ((x - b) ** 2).sum(axis=1))[:, None], a, b)


class LatticeTables:
    """The lattice cells of unit vectors in several tables: each vector's own cell and the ``probes`` nearest others."""

    def __init__(self, dimension: int, tables: int = 4, scale: float = 1.8, probes: int = 5, seed: int = 11):
        rng = np.random.default_rng(seed)
        width = min(8, dimension)
        self.maps = np.zeros((tables, dimension, 8))
        for one in self.maps:
            one[:, :width] = np.linalg.qr(rng.standard_normal((dimension, width)))[0]
        self.maps *= scale * np.sqrt(dimension / 8)
        self.mix = rng.integers(1, 2**63, (tables, 8), dtype=np.uint64) | np.uint64(1)
        self.probes = probes

    def cells(self, unit: np.ndarray) -> np.ndarray:
        """The names of the cells of each row, (rows, tables * (1 + probes))."""
        found = []
        for map_, mix in zip(self.maps, self.mix):
            x = unit @ map_
            home = nearest_e8(x)
            # |x - home - v| is least where (x - home) . v is greatest, as all neighbours v are equally long.
            best = np.argpartition(-((x - home) @ NEIGHBOURS.T), self.probes, axis=1)[:, :self.probes]
            points = np.concatenate([home[:, None], home[:, None] + NEIGHBOURS[best]], axis=1)
            found.append(((2 * points).astype(np.int64).view(np.uint64) * mix).sum(axis=-1, dtype=np.uint64))
        return np.concatenate(found, axis=1).view(np.int64)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The groups of two or more neighbouring rows with an equal first column."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(0).to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        for a, b in zip(edges, edges[1:]):
            if a == b:
                continue
            if held and held[0].column(0)[0].as_py() != keys[a]:
                if sum(map(len, held)) > 1:
                    yield pa.Table.from_batches(held)
                held = []
            if b < len(keys) and not held:
                if b - a > 1:
                    yield pa.Table.from_batches([batch.slice(a, b - a)])
            else:
                held.append(batch.slice(a, b - a))
    if sum(map(len, held)) > 1:
        yield pa.Table.from_batches(held)


def compare_within(members: DataFrame, classes: DataFrame, dimension: int, threshold: float,
                   use: Callable[[np.ndarray, np.ndarray, np.ndarray], list[tuple[int, int]]]) -> DataFrame:
    """Compare the classes of each group with each other and return what ``use`` makes of the links.

    ``members`` has ``group`` and ``class``. Groups of more than ``BLOCK`` members are dealt into
    blocks, and each pair of blocks is a task of its own, so no task grows with a group. ``use`` gets the
    linked classes, their weights and the matrix of their links, and returns pairs of integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _runs(batches):
            table = table.combine_chunks()
            x = matrix(table["embedding"].combine_chunks(), dimension)
            x /= np.linalg.norm(x, axis=1)[:, None]
            block, label = table["block"].to_numpy(), table["label"].to_numpy()
            linked = (x @ x.T >= threshold) & (label[:, None] == label)
            if table["across"][0].as_py():  # pairs within a block are compared where that block meets itself
                linked &= block[:, None] != block
            np.fill_diagonal(linked, False)
            at = np.flatnonzero(linked.any(axis=1))
            if len(at):
                out = use(table["class"].to_numpy()[at], table["same"].to_numpy()[at], linked[np.ix_(at, at)])
                yield pa.RecordBatch.from_pydict({"a": pa.array([p[0] for p in out], pa.int64()),
                                                  "b": pa.array([p[1] for p in out], pa.int64())})

    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    dealt = (members.join(sizes, "group").withColumn("blocks", F.ceil(F.col("n") / BLOCK))
             .withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select(F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other")).alias("task"),
                     "class", "block",
                     (F.least("block", "other") != F.greatest("block", "other")).alias("across")))
    return (dealt.join(classes, "class").select("task", "class", "block", "across", "label", "same", "embedding")
            .repartition("task").sortWithinPartitions("task").mapInArrow(run, "a long, b long"))


def _spanning(classes: np.ndarray, _: np.ndarray, linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all that is linked, one for each class reached."""
    out, new = [], np.ones(len(classes), bool)
    while new.any():
        queue = [int(new.argmax())]
        new[queue[0]] = False
        while queue:
            one = queue.pop()
            reached = np.flatnonzero(linked[one] & new)
            new[reached] = False
            out += [(int(classes[one]), int(classes[r])) for r in reached]
            queue += reached.tolist()
    return out


def _degrees(classes: np.ndarray, same: np.ndarray, linked: np.ndarray) -> list[tuple[int, int]]:
    """Each class with the number of vectors in the classes linked to it."""
    return list(zip(classes.tolist(), (linked @ same).tolist()))


def near_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                 threshold: float = 0.93) -> DataFrame:
    """Link vectors with equal labels whose cosine is ``threshold`` (0.9 or more) at least.

    Returns per row ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest id reachable) and ``kept`` (whether the row carries that id).

    Equal vectors are compared once and counted as often as they occur. The lattice
    tables find the links that connect each component; the links of each vector are then
    counted among all of its component. Null labels and vectors that are null, zero, not finite or not of
    the most frequent length link with nothing. Rows that repeat an id are vectors of their own.
    """
    dimension = main_dimension(vectors, vector)
    takes_part = usable(vector) & F.col(label).isNotNull() & (F.size(vector) == dimension)
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("embedding"),
                          F.when(takes_part, F.xxhash64(label, vector)).alias("class"))
    classes = stored(rows.where("class is not null").groupBy("class").agg(
        F.min("id").alias("least"), F.count(F.lit(1)).alias("same"),
        F.first("label").alias("label"), F.first("embedding").alias("embedding")), "vector-classes")

    def hash_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = LatticeTables(dimension)
        for batch in batches:
            x = matrix(batch.column(1), dimension)
            if len(x):
                cells = tables.cells(x / np.linalg.norm(x, axis=1)[:, None])
                yield pa.RecordBatch.from_pydict({"class": np.repeat(batch.column(0).to_numpy(), cells.shape[1]),
                                                  "cell": cells.ravel()})

    cells = classes.select("class", "embedding").mapInArrow(hash_, "class long, cell long")
    members = stored(cells.join(classes.select("class", "label"), "class").select(
        F.xxhash64("cell", "label").alias("group"), "class").distinct(), "lattice-cells")
    links = compare_within(members, classes, dimension, threshold, _spanning)
    components = stored(connected_components(links), "vector-components")
    counts = compare_within(components.select(F.col("component").alias("group"), F.col("node").alias("class")),
                            classes, dimension, threshold, _degrees).groupBy(F.col("a").alias("class")).agg(
        F.sum("b").alias("linked"))

    placed = classes.select("class", "least", "same").join(
        components.withColumnRenamed("node", "class"), "class", "left").withColumn(
        "component", F.coalesce("component", "class"))
    first = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    known = placed.join(first, "component").join(counts, "class", "left").select(
        "class", "component_id", (F.col("same") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"))
    return rows.select("id", "class").join(known, "class", "left").select(
        F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id")).withColumn(
        "kept", F.col(vec_id).eqNullSafe(F.col("component_id")))
