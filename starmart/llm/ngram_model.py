"""An n-gram language model as a trie of compact, memory-mapped levels.

Level 1 holds the words, sorted by hash, with their counts. A node of level k is an
n-gram: a parent of level k - 1 followed by one more word. The children of a parent
are neighbours; an Elias-Fano sequence of pointers says where they begin. A child is
named relative to its context: by its place among the words that follow the
parent's last words on the level below, which keeps the names short. Probabilities and
back-off weights take two bytes each.

Probabilities are smoothed by absolute discounting: an n-gram seen c times after a
context seen t times has (c - 0.75) / t, plus what the context has left over times
the probability after the context without its first word. Each level is counted with
the levels below, which name its n-grams.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored
from starmart.session import new_workspace

END = b"\n"  # the end of a text, and the context of its first word; never a word
DISCOUNT = 0.75
#: Log probabilities are stored in steps of this size, from 0 down to -20.
STEP = 20 / 65_535
#: Words looked up at a time, and distinct words whose hashes a worker remembers.
CHUNK, CACHE_WORDS = 1_000_000, 1_000_000
#: Longer words rarely come again and are hashed anew.
CACHE_BYTES = 64


def save(folder: str, **arrays: np.ndarray) -> None:
    """Write arrays as .npy files below a folder on any file system."""
    system, name = fs.FileSystem.from_uri(folder)
    system.create_dir(name)
    for key, array in arrays.items():
        with system.open_output_stream(f"{name}/{key}.npy") as out:
            np.save(out, array)


@lru_cache(maxsize=None)
def load(folder: str, key: str) -> np.ndarray:
    """An array written by ``save``: memory-mapped where the folder is mounted, else read."""
    system, name = fs.FileSystem.from_uri(folder)
    if isinstance(system, fs.LocalFileSystem):
        return np.load(f"{name}/{key}.npy", mmap_mode="r")
    with system.open_input_file(f"{name}/{key}.npy") as file:
        return np.load(file)


class EliasFano:
    """A rising sequence in about 2 + log2(range / length) bits a number, with access by place."""

    def __init__(self, low: np.ndarray, high: np.ndarray, before: np.ndarray, shift: int):
        self.low, self.high, self.before, self.shift = low, high, before, np.int64(shift)

    @staticmethod
    def pack(values: np.ndarray) -> dict[str, np.ndarray]:
        """The arrays of the sequence: low bits, the high parts in unary, and set bits before each word of those."""
        shift = max(0, int(np.log2(max(1, int(values[-1]) // len(values)))))
        width = next(t for t in ("<u1", "<u2", "<u4", "<u8") if shift <= 8 * int(t[2]))
        at = (values >> shift) + np.arange(len(values))
        bits = np.zeros((int(at[-1]) // 64 + 1) * 64, np.uint8)
        bits[at] = 1
        high = np.packbits(bits, bitorder="little").view("<u8")
        before = np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)[:-1]])
        return {"low": (values & ((1 << shift) - 1)).astype(width), "high": high, "before": before,
                "shift": np.array([shift])}

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, places, side="right") - 1
        bits, left = self.high[word], places - self.before[word]
        at = 64 * word
        for width in (32, 16, 8, 4, 2, 1):  # halve the word until only the wanted set bit is left
            lower = bits & np.uint64((1 << width) - 1)
            ones = np.bitwise_count(lower).astype(np.int64)
            above = left >= ones
            left, at = left - ones * above, at + width * above
            bits = np.where(above, bits >> np.uint64(width), lower)
        return ((at - places) << self.shift) + self.low[places].astype(np.int64)


@dataclass(frozen=True)
class Part:
    """A range of parents and their children: first parent, number of parents, first child, and folder."""

    parent: int
    parents: int
    child: int
    folder: str

    def pointers(self) -> EliasFano:
        return EliasFano(*(load(self.folder, k) for k in ("low", "high", "before")), load(self.folder, "shift")[0])


def _by_part(parts: tuple[Part, ...], key: str, wanted: np.ndarray) -> Iterator[tuple[Part, np.ndarray]]:
    """The places of ``wanted`` (parents or children, as ``key`` says) that fall into each part."""
    part = np.searchsorted([getattr(p, key) for p in parts], wanted, side="right") - 1
    for i in np.unique(part[part >= 0]):
        yield parts[i], np.flatnonzero(part == i)


@dataclass(frozen=True)
class NgramModel:
    """The words (parts whose ``parent`` is the first hash) and the trie levels above them."""

    words: tuple[Part, ...]
    levels: tuple[tuple[Part, ...], ...]
    tokens: int
    distinct: int

    def find_words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number (-1 if unknown) and count of each word."""
        number, count = np.full(len(hashes), -1, np.int64), np.zeros(len(hashes), np.int64)
        for part, at in _by_part(self.words, "parent", hashes):
            known = load(part.folder, "words")
            place = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
            hit = known[place] == hashes[at]
            number[at[hit]] = part.child + place[hit]
            count[at[hit]] = load(part.folder, "counts")[place[hit]]
        return number, count

    def find(self, level: int, parent: np.ndarray, name: np.ndarray) -> tuple[np.ndarray, ...]:
        """Look for the child called ``name`` of each parent (-1: none).

        Returns its number (-1 if absent), its log probability, the parent's back-off weight and the number of the
        parent's first child.
        """
        distinct, back = np.unique(parent, return_inverse=True)
        start, end = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
        weight, node, score = np.zeros(len(distinct)), np.full(len(parent), -1, np.int64), np.zeros(len(parent))
        parts = self.levels[level - 2]
        for part, at in _by_part(parts, "parent", distinct):
            at = at[distinct[at] < part.parent + part.parents]
            own, pointers = distinct[at] - part.parent, part.pointers()
            start[at], end[at] = part.child + pointers[own], part.child + pointers[own + 1]
            weight[at] = load(part.folder, "weights")[own] * -STEP
        low, high = start[back], end[back]
        asked = np.flatnonzero((low < high) & (name >= 0))
        for part, at in _by_part(parts, "child", low[asked]):
            at, names = asked[at], load(part.folder, "names")
            a, b, wanted = low[at] - part.child, high[at] - part.child, name[at]
            while len(open_ := np.flatnonzero(a < b)):
                middle = (a[open_] + b[open_]) // 2
                less = names[middle] < wanted[open_]
                a[open_], b[open_] = np.where(less, middle + 1, a[open_]), np.where(less, b[open_], middle)
            hit = np.flatnonzero(a < (high[at] - part.child))
            hit = hit[names[a[hit]] == wanted[hit]]
            node[at[hit]] = part.child + a[hit]
            score[at[hit]] = load(part.folder, "scores")[a[hit]] * -STEP
        return node, score, weight[back], start[back]

    def walk(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """Follow each token of some texts up the trie; ``first`` marks the first token of each text.

        Returns per token its log probability by words alone, its count, its log probability by the whole
        model, and its context and name on the next level, where -1 means that it cannot be there.
        """
        distinct, back = np.unique(hashes, return_inverse=True)
        number, count = self.find_words(distinct)
        base = np.log10((count + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))[back]
        score, name = base, number[back]
        context = np.where(first, self.find_words(np.array([word_hash(END)]))[0][0], np.roll(name, 1))
        for level in range(2, len(self.levels) + 2):
            node, found, weight, start = self.find(level, context, name)
            score = np.where(node >= 0, found, weight + score)
            name = np.where(node >= 0, node - start, -1)
            context = np.where(first, -1, np.roll(node, 1))
        return base, count[back], score, context, name


def word_hash(word: bytes) -> int:
    """XXH64 of a word as a signed 64-bit integer."""
    return xxhash.xxh64_intdigest(word) - (1 << 63)


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        found = word_hash(word)
        if len(word) <= CACHE_BYTES:
            self[word] = found
        return found


_HASHES = _Hashes()


def chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """The hashes of all tokens of some whole texts, the place of each text's first token, and how many texts."""
    words: list[bytes] = []
    starts: list[int] = []
    for text in texts:
        starts.append(len(words))
        words += (text.as_py() or "").encode().lower().split()  # bytes: only A-Z change, only ASCII space separates
        words.append(END)
        if len(words) > CHUNK:
            yield np.fromiter(map(_HASHES.__getitem__, words), np.int64, len(words)), np.array(starts), len(starts)
            words, starts = [], []
            if len(_HASHES) > CACHE_WORDS:
                _HASHES.clear()
    if words:
        yield np.fromiter(map(_HASHES.__getitem__, words), np.int64, len(words)), np.array(starts), len(starts)


def _first(n: int, starts: np.ndarray) -> np.ndarray:
    first = np.zeros(n, bool)
    first[starts] = True
    return first


def _write(counted: DataFrame, key: str, folder: str,
           arrays: Callable[..., tuple[int, dict[str, np.ndarray]]]) -> tuple[Part, ...]:
    """Sort by ``key`` into ranges, write what ``arrays`` makes of each and return the parts, a row per range."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if len(batch)]
        if held:
            table = pa.Table.from_batches(held)
            path = f"{folder}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:8]}"
            parents, made = arrays(*(c.to_numpy() for c in table.columns))
            save(path, **made)
            yield pa.RecordBatch.from_pydict({"parent": [table.column(0)[0].as_py()], "parents": [parents],
                                              "children": [len(table)], "folder": [path]})

    order = [c for c in counted.columns if c in (key, "name")]
    parts = stored(counted.repartitionByRange(key).sortWithinPartitions(*order).mapInArrow(
        run, "parent long, parents long, children long, folder string"), "ngram-parts").orderBy("parent").collect()
    before = np.cumsum([0] + [p.children for p in parts]).tolist()
    return tuple(Part(p.parent, p.parents, child, p.folder) for p, child in zip(parts, before))


def fit_ngrams(docs: DataFrame, text: str = "text", order: int = 3, least: int = 1) -> NgramModel:
    """Count all whole texts and write the model below the shared working folder.

    Words are the runs between ASCII white space with A-Z in lower case; each text ends with an end
    token. All n-grams count, also those seen once; a higher ``least`` leaves n-grams of two and more
    words seen fewer times to the levels below.
    Null texts are empty.
    """
    folder = new_workspace(docs.sparkSession, "ngram-model")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, _, _ in chunks(batch.column(0)):
                word, n = np.unique(hashes, return_counts=True)
                yield pa.RecordBatch.from_pydict({"word": word, "n": n})

    counted = stored(docs.select(text).mapInArrow(count_words, "word long, n long")
                     .groupBy("word").agg(F.sum("n").alias("n")), "ngram-words")
    totals = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    words = _write(counted, "word", folder, lambda word, n: (0, {"words": word, "counts": n}))
    model = NgramModel(words, (), *totals)
    for level in range(2, order + 1):
        if not (model.levels[-1] if model.levels else model.words):
            break
        model = _add_level(model, docs.select(text), level, least, folder)
    return model


def _add_level(model: NgramModel, texts: DataFrame, level: int, least: int, folder: str) -> NgramModel:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, starts, _ in chunks(batch.column(0)):
                _, _, score, context, name = model.walk(hashes, _first(len(hashes), starts))
                at = np.flatnonzero((context >= 0) & (name >= 0))
                at = at[np.lexsort((name[at], context[at]))]
                context, name, score = context[at], name[at], score[at]
                if not len(at):
                    continue
                new = np.flatnonzero(np.r_[True, (np.diff(context) != 0) | (np.diff(name) != 0)])
                yield pa.RecordBatch.from_pydict({
                    "parent": context[new], "name": name[new], "n": np.diff(np.r_[new, len(at)]),
                    "lower": score[new].astype(np.float32)})

    def arrays(parent: np.ndarray, name: np.ndarray, n: np.ndarray, lower: np.ndarray) -> tuple[int, dict]:
        parents = int(parent[-1] - parent[0]) + 1
        own = parent - parent[0]
        total = np.ones(parents)
        known = np.unique(parent)
        total[known - parent[0]] = _counts(model, known)
        seen = (n - DISCOUNT) / total[own]
        rest = np.clip(1 - np.bincount(own, seen, parents), 1e-12, 1)
        packed = lambda log: np.clip(np.rint(log / -STEP), 0, 65_535).astype("<u2")
        return parents, EliasFano.pack(np.searchsorted(own, np.arange(parents + 1))) | {
            "names": name.astype("<u4"), "counts": n.astype("<i8"), "weights": packed(np.log10(rest)),
            "scores": packed(np.log10(seen + rest[own] * 10.0 ** lower))}

    counted = (texts.mapInArrow(count, "parent long, name long, n long, lower float").groupBy("parent", "name")
               .agg(F.sum("n").alias("n"), F.max("lower").alias("lower")).where(F.col("n") >= least))
    parts = _write(stored(counted, "ngram-counts"), "parent", folder, arrays)
    return NgramModel(model.words, (*model.levels, parts), model.tokens, model.distinct)


def _counts(model: NgramModel, nodes: np.ndarray) -> np.ndarray:
    """How often the n-grams of the highest level were seen; each was followed by some token."""
    found = np.ones(len(nodes), np.int64)
    for part, at in _by_part(model.levels[-1] if model.levels else model.words, "child", nodes):
        found[at] = load(part.folder, "counts")[nodes[at] - part.child]
    return found


def score_texts(docs: DataFrame, model: NgramModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The log10 probability of each whole text.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (tokens seen in training),
    ``base_score`` (by the words' smoothed shares alone) and ``score`` (by the model). Null and empty
    texts are an end alone; repeated rows are scored as often.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for hashes, starts, n in chunks(batch.column(1)):
                base, count, score, _, _ = model.walk(hashes, _first(len(hashes), starts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, n), pa.array(np.diff(np.r_[starts, len(hashes)])),
                     pa.array(np.add.reduceat((count > 0).astype(np.int64), starts)),
                     pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(score, starts))],
                    [doc_id, "n_tokens", "n_known", "base_score", "score"])
                done += n

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(
        run, f"`{doc_id}` {kind}, n_tokens long, n_known long, base_score double, score double")
