"""Token ids in binary shard files with keyed access.

A shard holds the ids of a range of documents in ascending key order:

    magic "TOKSHRD1" | ids, 2 or 4 bytes each, little-endian | index | index length, 8 bytes

The index (an uncompressed .npz) maps a key to its documents in constant time: a
minimal perfect hash gives each distinct key a slot, and the slot holds a 32-bit
fingerprint, which rejects nearly all absent keys, and the place of the ids.
The hash is a cascade of bit arrays: a key takes the first level on which it
meets no other key, and its slot is the number of set bits before its own.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.encoding import encoder
from starmart.llm.storage import stored
from starmart.session import new_workspace

MAGIC = b"TOKSHRD1"
#: Stands for a null key within a shard.
NULL_KEY = np.iinfo(np.int64).min


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A different one-to-one scrambling of 64-bit keys for each seed."""
    with np.errstate(over="ignore"):
        x = keys.astype("<i8").view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps n distinct keys to the slots 0 to n-1 with about 4 bits a key."""

    def __init__(self, bits: np.ndarray, levels: np.ndarray):
        self.bits, self.levels = bits, levels
        self.starts = np.concatenate([[0], np.cumsum(levels)])
        ones = np.bitwise_count(bits).astype(np.int64)
        self.before = np.concatenate([[0], np.cumsum(ones)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        parts, levels = [], []
        while len(keys):
            size = -(-max(64, 2 * len(keys)) // 8) * 8
            at = (_mixed(keys, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            parts.append(np.packbits(alone, bitorder="little"))
            levels.append(size)
            keys = keys[~alone[at]]
        return cls(np.concatenate(parts) if parts else np.zeros(0, np.uint8), np.array(levels, np.int64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1, or any slot, for a key that was not built in."""
        out = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for level, size in enumerate(self.levels):
            at = self.starts[level] + (_mixed(keys[open_], level) % np.uint64(size)).astype(np.int64)
            byte, bit = self.bits[at >> 3], (at & 7).astype(np.uint8)
            hit = (byte >> bit) & 1 == 1
            lower = byte & ((np.uint8(1) << bit) - np.uint8(1))
            out[open_[hit]] = (self.before[at >> 3] + np.bitwise_count(lower))[hit]
            open_ = open_[~hit]
        return out


def _index(keys: np.ndarray, ends: np.ndarray, width: int) -> bytes:
    """The index of documents with ascending ``keys`` whose ids end at ``ends``."""
    distinct, first = np.unique(keys, return_index=True)
    hash_ = PerfectHash.build(distinct)
    slots = hash_.slots(distinct)
    place, prints = np.empty(len(distinct), np.int64), np.empty(len(distinct), np.uint32)
    place[slots], prints[slots] = first, _mixed(distinct, -2) >> np.uint64(32)
    out = io.BytesIO()
    np.savez(out, width=width, bits=hash_.bits, levels=hash_.levels, place=place, prints=prints, keys=keys, ends=ends)
    return out.getvalue()


class Shard:
    """One shard file, open for reading by key or in order."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(name)
        size = self.file.size()
        length = int.from_bytes(self.file.read_at(8, size - 8), "little")
        index = np.load(io.BytesIO(self.file.read_at(length, size - 8 - length)))
        self.width = int(index["width"])
        self.keys, self.ends = index["keys"], index["ends"]
        self.place, self.prints = index["place"], index["prints"]
        self.hash = PerfectHash(index["bits"], index["levels"])

    def ids(self, at: int) -> np.ndarray:
        """The ids of the document in place ``at``."""
        start = int(self.ends[at - 1]) if at else 0
        raw = self.file.read_at((int(self.ends[at]) - start) * self.width, len(MAGIC) + start * self.width)
        return np.frombuffer(raw, f"<u{self.width}")

    def crcs(self, first: int, last: int) -> list[int]:
        """The crc32 of the ids, as little-endian unsigned 32-bit integers, of each document in a range of places."""
        edges = np.concatenate([self.ends[first - 1:first] if first else [0], self.ends[first:last]])
        raw = self.file.read_at(int(edges[-1] - edges[0]) * self.width, len(MAGIC) + int(edges[0]) * self.width)
        ids = np.frombuffer(raw, f"<u{self.width}").astype("<u4")
        return [zlib.crc32(ids[a:b]) for a, b in zip(edges - edges[0], edges[1:] - edges[0])]

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key's first document, found by its hash; -1 where the fingerprint differs."""
        slots = self.hash.slots(keys)
        known = (slots >= 0) & (self.prints[slots] == _mixed(keys, -2) >> np.uint64(32))
        return np.where(known, self.place[slots], -1)

    def get(self, key: int | None) -> list[np.ndarray]:
        """The ids of each document with this key; none if the key is absent."""
        key = np.array([NULL_KEY if key is None else key], np.int64)
        at, found = int(self.places(key)[0]), []
        while 0 <= at < len(self.keys) and self.keys[at] == key[0]:
            found.append(self.ids(at))
            at += 1
        return found


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text",
                 width: int = 2, shards: int | None = None, folder: str | None = None) -> DataFrame:
    """Encode every whole text, end it with ``end_id`` and write shards in ascending ``doc_id`` order.

    Returns the manifest: one row per shard with its number, path, first and last
    key, documents, tokens and ``start``, the number of ids in all shards before it.
    A shard of a task that was repeated stays unlisted. Null and empty texts hold
    the end token alone, a null key comes first, and repeated keys are neighbours.
    ``width`` is the bytes per id, 2 for vocabularies of up to 65,536 ids. ``folder`` (default: a new one
    in the shared working folder) must be reachable from every executor.
    """
    folder = folder or new_workspace(docs.sparkSession, "token-files")
    dtype, end = f"<u{width}", np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, number = encoder(tokenizer).encode, TaskContext.get().partitionId()
        keys, lengths, out, path = [], [], None, f"{folder}/{number:06d}-{uuid.uuid4().hex[:8]}.tok"
        for batch in batches:
            if out is None:
                system, name = fs.FileSystem.from_uri(path)
                out = system.open_output_stream(name)
                out.write(MAGIC)
            keys.append(batch.column(0).fill_null(NULL_KEY).to_numpy())
            for body in batch.column(1):
                ids = np.frombuffer(encode(body.as_py()) + end, "<u4")
                lengths.append(len(ids))
                out.write(ids.astype(dtype).tobytes())
        if out is None:
            return
        keys, ends = np.concatenate(keys), np.cumsum(np.array(lengths, np.int64))
        index = _index(keys, ends, width)
        out.write(index + len(index).to_bytes(8, "little"))
        out.close()
        yield pa.RecordBatch.from_pydict({
            "shard": pa.array([number], pa.int32()), "path": [path], "first_id": [int(keys[0])], "last_id": [int(keys[-1])],
            "documents": [len(keys)], "tokens": [int(ends[-1])]})

    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col(doc_id).cast("long").alias("key"), text).repartitionByRange(shards, "key")
               .sortWithinPartitions("key", text))
    manifest = stored(ordered.mapInArrow(
        write, "shard int, path string, first_id long, last_id long, documents long, tokens long"), "token-manifest")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row per shard
    return manifest.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_tokens(manifest: DataFrame) -> DataFrame:
    """Read every shard back: per document its ``doc_id``, ``start`` among all ids, ``n_tokens`` and
    ``ids_crc32``, the crc32 of its ids as little-endian unsigned 32-bit integers.

    Each document is looked up by its key, and an index that does not lead to it raises a ValueError."""
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, start in zip(frame["path"], frame["start"]):
                shard = Shard(path)
                at = np.arange(len(shard.keys))
                new = np.r_[True, shard.keys[1:] != shard.keys[:-1]]
                nth = at - np.maximum.accumulate(np.where(new, at, 0))  # among the documents with the same key
                for a in range(0, len(shard.keys), 1000):
                    b = min(a + 1000, len(shard.keys))
                    if (shard.places(shard.keys[a:b]) + nth[a:b] != at[a:b]).any():
                        raise ValueError(f"the index of {path} does not lead to all its documents")
                    ends = shard.ends[a:b]
                    begins = np.concatenate([shard.ends[a - 1:a] if a else [0], ends[:-1]])
                    keys = pd.array(shard.keys[a:b], "Int64")
                    keys[keys == NULL_KEY] = pd.NA
                    yield pd.DataFrame({"doc_id": keys, "start": start + begins, "n_tokens": ends - begins,
                                        "ids_crc32": shard.crcs(a, b)})

    shards = manifest.select("shard", "path", "start")
    return (shards.repartition(int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions")), "shard")
            .mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def lookup(manifest: DataFrame, keys: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The ids of the wanted documents, by keyed access: ``doc_id`` and ``ids``, one row per stored document."""
    def find(key: tuple, wanted: pd.DataFrame) -> pd.DataFrame:
        shard = Shard(key[0])
        found = [(k, ids.astype(np.int64)) for k in wanted["key"] for ids in shard.get(k)]
        return pd.DataFrame(found, columns=["doc_id", "ids"])

    wanted = keys.select(F.col(doc_id).cast("long").alias("key")).where("key is not null").distinct()
    return (wanted.join(manifest, F.col("key").between(F.col("first_id"), F.col("last_id")))
            .groupBy("path").applyInPandas(find, "doc_id long, ids array<long>"))
