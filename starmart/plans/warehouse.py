"""Persistent warehouse state: tables made of written segments, and the journal that makes them count.

Every write goes to a new folder. It becomes part of its table only when an entry in the journal names
it, and one journal entry can publish the writes of several tables at once. So a run that breaks off
leaves the last published state, and repeating it does what is left. Entries also name the state of
the tables that a write was made from, so a step knows whether there is anything new for it.

Tables grow by appended segments or are replaced whole. Facts are divided into slices by the month of
their date and a bucket of their key: an upsert reads and writes only the slices that its rows touch.
Their surrogate keys are hashes, which would take more room than all other columns; they are worked out when read.
Folders that no entry names any more stay for readers that still use them.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import time
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.keys import surrogate_key
from starmart.operators.calendar import year_month
from starmart.operators.merge import latest_per_key
from starmart.plans.facts import SURROGATES

JOURNAL_SCHEMA = ("number long, table_name string, version string, kind string, slices string, inputs string, "
                  "mark timestamp_ntz, schema_json string, note string, committed_at timestamp_ntz")
JOURNAL = "_journal"
#: An entry that is still not written after so many seconds was left by a run that broke off.
WAIT_S = 20

#: Setting for the number of key buckets within a month. By default the first write of a fact fixes it,
#: so that a bucket of the largest month has at most so many rows.
BUCKETS_CONF = "starmart.fact.buckets"
BUCKET_ROWS = 1_000_000
VERSION, MONTH, BUCKET, PRIORITY = "_version", "_month", "_bucket", "_priority"
#: The columns that name a row's slice.
SLICE = [MONTH, BUCKET]
#: Tasks for each bucket of a month, once months have more than one: over some years, each gets a few slices.
BUCKET_TASKS = 100
CODEC = "zstd"


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def read_if_written(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """The Parquet table below ``path``, or None if no file was written there yet. Any other error is raised."""
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def with_surrogates(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, surrogate keys worked out from the columns that they follow from."""
    return rows.select(*[surrogate_key(*SURROGATES[c]).alias(c) if c in SURROGATES else c for c in columns])


class WriteConflict(RuntimeError):
    """Another run published to the warehouse meanwhile. Nothing of this run counts; it can be repeated."""


@dataclass(frozen=True)
class Entry:
    """A published or still unpublished write of one table.

    ``kind``: ``replace`` starts the table anew, ``append`` adds to it, ``repeat`` adds rows that the table
    already holds, ``slices`` replaces slices. ``slices`` maps each replaced slice to whether it holds rows.
    An entry without a version wrote no rows; ``note`` can say what happened.
    """
    table: str
    version: str
    kind: str
    schema: T.StructType = T.StructType()
    slices: dict[str, bool] = field(default_factory=dict)
    inputs: dict[str, int] = field(default_factory=dict)
    mark: dt.datetime | None = None
    note: str | None = None
    number: int = 0


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._entries: list[Entry] | None = None
        self._lock = threading.RLock()

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    # journal ---------------------------------------------------------------
    def entries(self, table: str | None = None) -> list[Entry]:
        """What was published, oldest first; read once and extended by own commits."""
        with self._lock:
            if self._entries is None:
                rows = read_if_written(self.spark, self.path(JOURNAL, "*"), JOURNAL_SCHEMA)
                self._entries = sorted([] if rows is None else [
                    Entry(r.table_name, r.version, r.kind, T.StructType.fromJson(json.loads(r.schema_json)),
                          json.loads(r.slices), json.loads(r.inputs), r.mark, r.note, r.number) for r in rows.collect()],
                    key=lambda e: e.number)
            return [e for e in self._entries if table in (None, e.table)]

    def reload(self) -> None:
        with self._lock:
            self._entries = None

    def last(self, table: str) -> Entry | None:
        return next(reversed(self.entries(table)), None)

    def number(self, table: str) -> int:
        """The state of a table: the number of the entry that last changed it, 0 without any."""
        last = self.last(table)
        return last.number if last else 0

    def is_due(self, table: str, *inputs: str) -> bool:
        """Whether the table is missing or was made from an earlier state of its inputs."""
        last = self.last(table)
        return last is None or any(last.inputs.get(name, 0) != self.number(name) for name in inputs)

    def commit(self, entries: Iterable[Entry]) -> None:
        """Publish writes, all or none."""
        entries = list(entries)
        if not entries:
            return
        with self._lock:
            number = max((e.number for e in self.entries()), default=0) + 1
            while True:
                numbered = [replace(e, number=number) for e in entries]
                rows = [(number, e.table, e.version, e.kind, json.dumps(e.slices), json.dumps(e.inputs), e.mark,
                         e.schema.json(), e.note, utc_now()) for e in numbered]
                path = self.path(JOURNAL, f"{number:09d}")
                try:
                    self.spark.createDataFrame(rows, JOURNAL_SCHEMA).coalesce(1).write.mode("error").parquet(path)
                    break
                except AnalysisException as error:
                    if error.getCondition() != "PATH_ALREADY_EXISTS":
                        raise
                for _ in range(WAIT_S):  # another run may be writing this entry just now
                    if read_if_written(self.spark, path) is not None:
                        self.reload()
                        raise WriteConflict(f"entry {number} of {self.root} was written by another run")
                    time.sleep(1)
                number += 1  # a run broke off while writing it
            self._entries += numbered

    # writing ---------------------------------------------------------------
    def write(self, table: str, df: DataFrame, kind: str = "append", mark: dt.datetime | None = None,
              inputs: Iterable[str] = ()) -> Entry:
        """Write rows to a new folder of the table; they count once the entry is committed."""
        version = uuid.uuid4().hex[:16]
        df.write.parquet(self.path(table, version), compression=CODEC)
        return Entry(table, version, kind, df.schema, inputs={name: self.number(name) for name in inputs}, mark=mark)

    def replace(self, table: str, df: DataFrame, mark: dt.datetime | None = None, inputs: Iterable[str] = ()) -> None:
        self.commit([self.write(table, df, "replace", mark, inputs)])

    def append(self, table: str, df: DataFrame, mark: dt.datetime | None = None) -> None:
        self.commit([self.write(table, df, "append", mark)])

    def clear(self) -> None:
        """Empty all tables."""
        tables = dict.fromkeys(e.table for e in self.entries())
        lasts = [self.last(table) for table in tables]
        self.commit([Entry(e.table, "", "replace", e.schema, note="cleared") for e in lasts])

    # reading ---------------------------------------------------------------
    def _segments(self, table: str, after: int, repeats: bool) -> list[Entry]:
        live: list[Entry] = []
        for entry in self.entries(table):
            if entry.kind == "replace":
                live = []
            if entry.version and entry.number > after and (repeats or entry.kind != "repeat"):
                live.append(entry)
        return live

    def current(self, table: str, after: int = 0, repeats: bool = False) -> DataFrame | None:
        """The table's rows, None before its first write. ``after`` leaves out what the table held in that
        state; ``repeats`` adds rows that were loaded again."""
        entries = self.entries(table)
        if not entries:
            return None
        schema = entries[-1].schema
        if any(e.kind == "slices" for e in entries):
            return self.slices(table, None)
        segments = self._segments(table, after, repeats)
        if not segments:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[self.path(table, e.version) for e in segments])

    def exists(self, table: str) -> bool:
        return self.last(table) is not None

    # facts in slices ---------------------------------------------------------
    def buckets(self, table: str, rows: DataFrame, date_col: str) -> int:
        """Key buckets within a month; ``rows`` are those of the first write."""
        first = next((e for e in self.entries(table) if e.slices), None)
        if first:
            return first.inputs["buckets"]
        if chosen := self.spark.conf.get(BUCKETS_CONF, None):
            return int(chosen)
        largest = rows.groupBy(year_month(date_col)).count().agg(F.max("count")).first()[0] or 0
        return max(1, -(-largest // BUCKET_ROWS))

    @staticmethod
    def sliced(rows: DataFrame, key: list[str], date_col: str, buckets: int) -> DataFrame:
        """The rows with the slice they belong to. The date must be part of the key."""
        bucket = F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")
        return rows.withColumn(MONTH, F.coalesce(year_month(date_col), F.lit(0))).withColumn(BUCKET, bucket)

    def dealt(self, rows: DataFrame, key: list[str], date_col: str, buckets: int) -> DataFrame:
        """``sliced`` rows with all rows of a slice in one task. What is then grouped by slice and key, and written
        by slice, needs no further shuffle."""
        tasks = [BUCKET_TASKS * buckets] if buckets > 1 else []
        return self.sliced(rows, key, date_col, buckets).repartition(*tasks, *SLICE)

    def within(self, rows: DataFrame, key: list[str], date_col: str, buckets: int, slices: list[str]) -> DataFrame:
        """The rows that fall into the given slices, ``dealt``. Slices are at most months times buckets, so their
        names go to every task and the rows are shuffled once."""
        wanted = self.spark.createDataFrame([tuple(map(int, name.split("/"))) for name in slices], f"{MONTH} int, {BUCKET} int")
        return self.dealt(self.sliced(rows, key, date_col, buckets).join(F.broadcast(wanted), SLICE, "left_semi"), key, date_col, buckets)

    def touched(self, table: str, rows: DataFrame, key: list[str], date_col: str) -> list[str]:
        """The slices that rows fall into: at most months times buckets."""
        found = self.sliced(rows, key, date_col, self.buckets(table, rows, date_col)).select(MONTH, BUCKET).distinct().collect()
        return sorted(f"{r[0]}/{r[1]}" for r in found)

    def slices(self, table: str, wanted: list[str] | None) -> DataFrame:
        """The rows of the wanted slices (all when None), each from the write that last replaced it."""
        live: dict[str, str] = {}
        for entry in self.entries(table):
            if entry.kind == "replace":
                live = {}
            for name, filled in entry.slices.items():
                live.pop(name, None)
                if filled:
                    live[name] = entry.version
        if wanted is not None:
            live = {name: live[name] for name in wanted if name in live}
        schema = self.last(table).schema
        if not live:
            return self.spark.createDataFrame([], schema)
        paths = []
        for name, version in live.items():
            month, bucket = name.split("/")
            paths.append(self.path(table, f"{VERSION}={version}", f"{MONTH}={month}", f"{BUCKET}={bucket}"))
        first = next(e for e in self.entries(table) if e.slices)
        if len(paths) == sum(first.slices.values()) and set(live.values()) == {first.version}:
            paths = [self.path(table, f"{VERSION}={first.version}")]
        written = T.StructType([f for f in schema if f.name not in SURROGATES])
        return with_surrogates(self.spark.read.schema(written).option("basePath", self.path(table)).parquet(*paths), schema.names)

    def write_slices(self, table: str, rows: DataFrame, key: list[str], date_col: str, replaced: list[str] | None,
                     inputs: dict[str, int] | None = None, mark: dt.datetime | None = None,
                     buckets: int | None = None) -> Entry:
        """Write rows as the whole content of the ``replaced`` slices (those they fall into when None). Rows that
        still have the columns of ``dealt`` are written where they are."""
        version = uuid.uuid4().hex[:16]
        path = self.path(table, f"{VERSION}={version}")
        buckets = buckets or self.buckets(table, rows, date_col)
        placed = rows if MONTH in rows.columns else self.dealt(rows, key, date_col, buckets)
        placed.drop(*SURROGATES).write.partitionBy(*SLICE).parquet(path, compression=CODEC)
        written = read_if_written(self.spark, path)  # None: there were no rows
        found = [] if written is None else written.select(MONTH, BUCKET).distinct().collect()
        slices = dict.fromkeys(replaced or [], False) | {f"{r[0]}/{r[1]}": True for r in found}
        return Entry(table, version, "slices", rows.drop(*SLICE).schema, slices, (inputs or {}) | {"buckets": buckets}, mark)

    def upsert(self, table: str, delta: Callable[[DataFrame, list[str]], DataFrame], source: DataFrame, key: list[str],
               order: list[str], date_col: str, inputs: dict[str, int] | None = None, mark: dt.datetime | None = None) -> Entry:
        """Merge what ``delta`` makes of the ``source`` rows, one row for each key, into a fact: the row greatest by
        ``order`` stays, the new one on a tie. A later batch therefore replaces an earlier one, a replayed batch
        changes nothing, and a batch recomputed from more of its files replaces its partial row. ``delta`` also gets
        the names of columns to group by and keep, by which the rows are dealt out already."""
        buckets = self.buckets(table, source, date_col)
        new = delta(self.dealt(source, key, date_col, buckets), SLICE)
        if not self.exists(table):
            return self.write_slices(table, new, key, date_col, None, inputs, mark, buckets)
        slices = self.touched(table, source, key, date_col)
        both = (self.slices(table, slices).withColumn(PRIORITY, F.lit(0))
                .unionByName(new.drop(*SLICE).withColumn(PRIORITY, F.lit(1)))).drop(*SURROGATES)
        merged = with_surrogates(latest_per_key(self.dealt(both, key, date_col, buckets), [*SLICE, *key], order + [PRIORITY]), new.columns)
        return self.write_slices(table, merged, key, date_col, slices, inputs, mark, buckets)


def lit_ts(value: dt.datetime) -> Column:
    """A wall-clock timestamp literal. Built from ISO text, so neither the
    session nor the machine time zone shifts it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
