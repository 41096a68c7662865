"""Runs of words that repeat with a fixed period, found in whole texts and cut to their first period.

The method is a dictionary of basic factors: for each power of two, every stretch of so many words
gets a name, equal stretches the same one, made from the names of its two halves. Where a stretch
next occurs no farther away than its own length, the distance is the smallest period there.
Neighbouring starts with the same distance form one progression, and the last of them reaches to
the run's end. A run is taken at the shortest stretch that is no shorter than its period, so no run
comes twice. Stretches that occur once are forgotten, which leaves little of ordinary prose to name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words searched together; a longer text is searched alone.
BLOCK_WORDS = 200_000

RUNS = "array<struct<start:long,length:long,period:long>>"


def word_codes(texts: list[list[bytes]]) -> np.ndarray:
    """The words of all texts as numbers; no number stands in two texts."""
    codes, known = [], 0
    for words in texts:
        code = {word: i for i, word in enumerate(dict.fromkeys(words), known)}
        known += len(code)
        codes.append(np.fromiter(map(code.__getitem__, words), np.int64, len(words)))
    return np.concatenate(codes) if codes else np.empty(0, np.int64)


def find_runs(codes: np.ndarray, least: int = 24, times: int = 3) -> np.ndarray:
    """Rows of (start, length, period): all maximal stretches that repeat their smallest period
    ``times`` times at least (3 or more) and have ``least`` members, by start and then period."""
    if times < 3:
        raise ValueError("runs of fewer than three periods are not found")
    found = [np.empty((0, 3), np.int64)]
    at, names, span = np.arange(len(codes)), codes, 1
    while len(at):
        order = np.argsort(names, kind="stable")
        place, name = at[order], names[order]
        again = name[1:] == name[:-1]
        gap = np.diff(place)
        near = again & (gap <= span) & (2 * gap > span)
        found.append(_progressions(place[:-1][near], gap[near], span, least, times))
        recurs = np.append(again, False) | np.append(False, again)
        ranks = np.cumsum(np.append(True, ~again)[:len(name)])
        named = np.full(len(codes) + span, -1)
        named[place[recurs]] = ranks[recurs]
        at = np.flatnonzero((named[:len(codes)] >= 0) & (named[span:] >= 0))
        names = named[at] * (len(codes) + 1) + named[at + span]
        span *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _progressions(starts: np.ndarray, periods: np.ndarray, span: int, least: int, times: int) -> np.ndarray:
    order = np.argsort(starts)
    starts, periods = starts[order], periods[order]
    breaks = np.flatnonzero((np.diff(starts) != 1) | (np.diff(periods) != 0)) + 1
    first = np.append(0, breaks)[:len(starts)]
    last = np.append(breaks, len(starts))[:len(first)] - 1
    period = periods[first]
    length = starts[last] - starts[first] + period + span
    long = length >= np.maximum(least, times * period)
    return np.stack([starts[first], length, period], axis=1)[long]


def _blocks(texts: list[list[bytes]]) -> Iterator[list[list[bytes]]]:
    block, size = [], 0
    for words in texts:
        if block and size + len(words) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append(words)
        size += len(words)
    if block:
        yield block


def _search(texts: list[str | None], least: int, times: int) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """How many runs each text has, all runs, and the texts without the repeated words."""
    counts, runs, kept = [], [np.empty((0, 3), np.int64)], []
    # Bytes split at ASCII white space alone.
    for block in _blocks([(text or "").encode().split() for text in texts]):
        ends = np.cumsum([len(words) for words in block])
        found = find_runs(word_codes(block), least, times)
        owner = np.searchsorted(ends, found[:, 0], side="right")
        found[:, 0] -= np.append(0, ends)[owner]
        counts.append(np.bincount(owner, minlength=len(block)))
        runs.append(found)
        own = np.split(found, np.cumsum(counts[-1])[:-1])
        kept += [b" ".join(_without(words, r) if len(r) else words).decode() for words, r in zip(block, own)]
    return np.concatenate(counts), np.concatenate(runs), kept


def _without(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = 24, times: int = 3) -> DataFrame:
    """Find every run in every whole text and keep of it only the first period.

    Words are what ASCII white space separates. Returns for each row ``doc_id``, ``runs`` (start,
    length and period in words, by start and period) and ``collapsed``: the kept words with single
    spaces. A word goes if it comes after the first period of any run over it. Null, empty and short
    texts have no runs; a null text collapses to an empty one. Rows with the same or no id are treated
    one by one, and other columns play no part.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            counts, runs, kept = _search(batch.column(1).to_pylist(), least, times)
            rows = pa.StructArray.from_arrays([runs[:, i] for i in range(3)], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(kept, pa.string())],
                                             [doc_id, "runs", "collapsed"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(run, f"`{doc_id}` {kind}, runs {RUNS}, collapsed string")


def strongest(runs: str | Column = "runs") -> Column:
    """The run that repeats most often, by exact length over period; the first of equals, null without runs."""
    return F.aggregate(runs, F.lit(None).cast("struct<start:long,length:long,period:long>"), lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
