"""Near-duplicate documents by 64-bit SimHash fingerprints.

Two fingerprints that differ in at most two bits differ in at most one bit in one
of their two halves. So each half is indexed once for every bit left out (64 keys
a fingerprint), and only fingerprints that share a key are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.storage import stored

#: Shingles whose bits are counted at a time.
STEP = 100_000


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit integer: a bit is set if more than half of the
    shingle hashes set it."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space separates
    n = max(len(words) - shingle + 1, min(len(words), 1))
    if not n:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    hashes = xxhash.xxh64_intdigest
    stops = ends[min(shingle, len(words)) - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, n, STEP):
        part = [hashes(joined[a:b], 42) for a, b in zip(starts[at:min(at + STEP, n)], stops[at:at + STEP])]
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, doc_id: str, text: str, shingle: int) -> DataFrame:
    """``doc_id`` and the fingerprint of each whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], [doc_id, "bits"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(run, f"`{doc_id}` {kind}, bits long")


def _forest(bits: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Links that connect what ``most`` differing bits or fewer connect: one for each fingerprint reached."""
    links, rest = [], np.unique(bits)
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            near = np.bitwise_count((rest ^ one).view(np.uint64)) <= most
            links += [(int(one), int(x)) for x in rest[near]]
            queue += list(rest[near])
            rest = rest[~near]
    return links


def near_fingerprints(bits: DataFrame, most: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints differing in at most ``most`` (0 to 2) bits."""
    if not 0 <= most <= 2:
        raise ValueError("two halves with one bit left out find at most two differing bits")
    half = F.when(F.col("cut_") < 32, F.col("bits").bitwiseAND(0xFFFFFFFF)).otherwise(
        F.shiftrightunsigned("bits", 32))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("cut_", F.lit(32)).cast("int"))
    key = half.bitwiseAND(F.bitwise_not(bit)) + F.col("cut_").cast("long") * (1 << 32)
    keys = (bits.select("bits", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("cut_"))
            .select(key.alias("key"), "bits"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros((0, 2), np.int64)]  # the rows of the last key so far; its group may go on

        def found(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            cuts = np.flatnonzero(np.diff(rows[:, 0])) + 1
            starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(rows)]])
            pairs = starts[ends - starts == 2]
            x, y = rows[pairs, 1], rows[pairs + 1, 1]
            near = np.bitwise_count((x ^ y).view(np.uint64)) <= most
            links = list(zip(x[near].tolist(), y[near].tolist()))
            for a, b in zip(starts[ends - starts > 2], ends[ends - starts > 2]):
                links += _forest(rows[a:b, 1], most)
            links = sorted(set(links))
            yield pa.RecordBatch.from_pydict({"a": pa.array([p[0] for p in links], pa.int64()),
                                              "b": pa.array([p[1] for p in links], pa.int64())})

        for batch in batches:
            rows = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()], axis=1)
            if not len(rows):
                continue
            last = int(np.searchsorted(rows[:, 0], rows[-1, 0]))
            if len(held[0]) and held[0][0, 0] == rows[-1, 0]:
                held.append(rows)
                continue
            yield from found(np.concatenate([*held, rows[:last]])) if last or len(held[0]) else ()
            held = [rows[last:]]
        if len(held[0]):
            yield from found(np.concatenate(held))

    return keys.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                    most: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``most`` differing bits, directly or in steps.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``,
    the smallest id in the group. Equal fingerprints count once in the search,
    so groups of copies cost nothing extra. Texts without words, nulls included, have
    fingerprint zero and link like any other. Repeated rows are returned as often.
    """
    found = stored(fingerprints(docs, doc_id, text, shingle), "simhash-bits")
    classes = stored(found.groupBy("bits").agg(F.min(doc_id).alias("least_")), "simhash-classes")
    links = near_fingerprints(classes.select("bits"), most)
    groups = connected_components(links).withColumnRenamed("node", "bits")
    joined = classes.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    least = joined.groupBy("component").agg(F.min("least_").alias("component_id"))
    ids = joined.join(least, "component").select("bits", "component_id")
    return found.join(ids, "bits").select(
        doc_id, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
