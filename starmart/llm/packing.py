"""Best-fit packing of documents into fixed-length training sequences.

Only the histogram of piece lengths is planned: at most ``capacity`` counts,
however many documents there are. The plan says which ranks of each length go to
which sequences, and every piece finds its slot by its rank within its length.
"""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.encoding import encoder
from starmart.llm.storage import stored

#: Pieces of one length are dealt into groups of about so many rows at most to be ranked.
RANK_ROWS = 1_000_000


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, doc_id: str, text: str, end_id: int,
                 keep_ids: bool) -> DataFrame:
    """Encode each whole text, end it with ``end_id`` and cut what exceeds ``capacity``; the first piece is the
    shorter one."""
    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"`{doc_id}` {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            rows = []
            for i, body in enumerate(batch.column(1)):
                ids = encode(body.as_py()) + end
                n = len(ids) // 4
                edges = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                parts = [ids[4 * a:4 * b] for a, b in zip(edges, edges[1:])]
                rows += [(i, p, a, len(x) // 4, zlib.crc32(x), x if keep_ids else None)   # ids take much memory
                         for p, (a, x) in enumerate(zip(edges, parts))]
            doc, piece, start, length, crc, ids = zip(*rows) if rows else [[]] * 6
            columns = [batch.column(0).take(pa.array(doc, pa.int64())), pa.array(piece, pa.int32()),
                       pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                       pa.array(crc, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(ids, pa.binary())] * keep_ids,
                                             [doc_id, "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids)

    return docs.select(doc_id, text).mapInArrow(cut, schema)


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit in falling length order, over counts.

    Returns rows (length, first rank, ranks, first sequence, pieces per sequence, offset).
    Sequences with equal free space are kept as ranges, so a step fills many at once.
    """
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free space -> ranges of sequences
    spaces: list[int] = []
    plan, sequences = [], 0

    def put(space: int, first: int, n: int) -> None:
        if n and space:
            if not free[space]:
                bisect.insort(spaces, space)
            free[space].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(spaces, length)
            if at == len(spaces):
                needed = -(-left // (capacity // length))
                put(capacity, sequences, needed)
                sequences += needed
                continue
            space = spaces[at]
            first, n = free[space].pop()
            if not free[space]:
                spaces.pop(at)
            each = min(space // length, left)
            filled = min(n, left // each)
            plan.append((length, rank, filled * each, first, each, capacity - space))
            put(space - each * length, first, filled)
            put(space, first + filled, n - filled)
            rank, left = rank + filled * each, left - filled * each
    return plan


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, doc_id: str = "doc_id", text: str = "text",
         end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    Returns one row per piece: its document, number, start within the document, length
    and crc32 of its ids (little-endian, unsigned 32 bits), with ``sequence_id`` and
    ``offset``; with ``keep_ids`` also the packed ids, for ``sequences``. Null and empty
    texts are an end token alone. Repeated rows are documents of their own. Other
    columns are left out.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, doc_id, text, end_id, keep_ids), "packing-pieces")
    many = max(256, pieces.count() // RANK_ROWS)
    tie = [doc_id, "piece", "ids_crc32"]
    dealt = pieces.withColumn("group_", F.pmod(F.xxhash64(*tie), F.lit(many)))
    groups = stored(dealt.groupBy("length", "group_").agg(F.count(F.lit(1)).alias("n_")), "packing-lengths")
    counts = {r.length: r.n for r in groups.groupBy("length").agg(F.sum("n_").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("group_").rowsBetween(Window.unboundedPreceding, -1)
    bases = groups.select("length", "group_", F.coalesce(F.sum("n_").over(before), F.lit(0)).alias("base_"))
    ranked = (dealt.join(bases, ["length", "group_"])
              .withColumn("rank_", F.col("base_") + F.row_number().over(
                  Window.partitionBy("length", "group_").orderBy(*tie)) - 1))
    slots = docs.sparkSession.createDataFrame(
        plan_slots(counts, capacity), "length_ long, first_ long, ranks_ long, sequence_ long, each_ long, offset_ long")
    inside = F.col("rank_") - F.col("first_")
    found = (F.col("length") == F.col("length_")) & (inside >= 0) & (inside < F.col("ranks_"))
    # The plan's size depends on the capacity alone.
    return (ranked.join(F.broadcast(slots), found)
            .withColumn("sequence_id", F.col("sequence_") + F.floor(inside / F.col("each_")))
            .withColumn("offset", F.col("offset_") + F.pmod(inside, F.col("each_")) * F.col("length"))
            .select(*pieces.columns, "sequence_id", "offset"))


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences of ``pack(..., keep_ids=True)``: ``sequence_id`` and its packed ids."""
    return packed.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda all_, p: F.concat(all_, p["ids"])).alias("ids"))
