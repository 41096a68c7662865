"""Loading jobs: full reload, nightly delta, dimension refresh, withdrawal, the nightly run.

A job works in steps, and each step publishes all that it wrote at once, its log rows included. Files that
a warehouse knows are not read again. What a step has left to do follows from the warehouse alone: new
files since the last load, landed rows and extracts that facts and history don't hold yet. So a run that
breaks off anywhere can be repeated and gives the same tables; the failure stays in the log of steps.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.keys import batch_id_of
from starmart.operators.history import scd2_extend
from starmart.plans import checks as CK
from starmart.plans import contracts as C
from starmart.plans import dimensions as D
from starmart.plans import facts as FX
from starmart.plans import staging as S
from starmart.plans.audit import load_log
from starmart.plans.mart import Mart
from starmart.plans.warehouse import SLICE, Entry, Warehouse, WriteConflict, lit_ts, utc_now
from starmart.session import stored
from starmart.sources.raw import FEED_TABLES, RawTables

FACT_FEEDS = ("sales", "returns")
DIM_FEEDS = ("customers", "products", "territories")
FEEDS = FACT_FEEDS + DIM_FEEDS
FILES, LOG, STEPS, CHECKS, WITHDRAWN = "files", "log/files", "log/steps", "checks", "withdrawn"

LOG_COLUMNS = ("log_id", "batch_id", "load_type", "table_name", "source_file", "row_count", "started_at", "finished_at",
               "status", "message")
STEP_SCHEMA = ("number long, run_time timestamp_ntz, step string, started_at timestamp_ntz, finished_at timestamp_ntz, "
               "status string, message string")

#: Key, tracked columns and columns of the dimensions with history.
HISTORIES = {"customers": ("customer_key", D.CUSTOMER_TRACKED, C.CUSTOMERS.columns),
             "products": ("product_key", D.PRODUCT_TRACKED, C.PRODUCTS.columns)}
#: Key, ordering and date of the facts.
FACTS = {"sales": (FX.SALE_KEY, FX.SALE_ORDER, "order_date"),
         "returns": (FX.RETURN_GRAIN, ["loaded_at", "batch_id"], "return_date")}
#: Stored totals of the sales fact by month, and their keys.
TOTALS = {"monthly_units": (FX.monthly_units, ["month", "territory_key", "product_key"]),
          "monthly_counts": (FX.monthly_counts, ["month"])}
#: Up to so many files are named in the filter of a scan, which then skips other files' rows.
NAMED_FILES = 1000

T = TypeVar("T")


class LoadFailed(RuntimeError):
    pass


class Arrival(NamedTuple):
    """A row of the delivery manifest."""
    file_name: str
    feed: str
    arrived_at: dt.datetime
    header: list[str]


def landing(feed: str) -> str:
    return f"landing/{feed}"


def fact(feed: str) -> str:
    return f"mart/fact_{feed}"


def together(tasks: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent writes side by side."""
    if not tasks:
        return []
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        return list(pool.map(lambda task: task(), tasks))


class Loader:
    def __init__(self, warehouse: Warehouse, raw: RawTables):
        self.wh = warehouse
        self.raw = raw
        self.spark = warehouse.spark

    # steps ------------------------------------------------------------------
    @contextmanager
    def step(self, name: str, run_time: dt.datetime) -> Iterator[list[Entry]]:
        """Publish what the step wrote, with its log row; log a step that breaks off before the error goes on."""
        self.wh.reload()
        started, entries = utc_now(), []
        try:
            yield entries
            if entries:
                self.wh.commit([*entries, self._step_row(name, run_time, started, "success", None)])
        except WriteConflict:   # another run got ahead; the step can be repeated
            raise
        except Exception as error:
            self.wh.commit([self._step_row(name, run_time, started, "failed", f"{type(error).__name__}: {error}"[:2000])])
            raise

    @staticmethod
    def _step_row(name: str, run_time: dt.datetime, started: dt.datetime, status: str, message: str | None) -> Entry:
        note = json.dumps([name, started.isoformat(), utc_now().isoformat(), status, message])
        return Entry(STEPS, "", "append", mark=run_time, note=note)

    def steps(self) -> DataFrame:
        """The log of steps, failed ones included, in the order in which they ended."""
        rows = []
        for entry in self.wh.entries(STEPS):
            if entry.note and entry.mark:
                name, started, finished, status, message = json.loads(entry.note)
                rows.append((entry.number, entry.mark, name, *map(dt.datetime.fromisoformat, (started, finished)), status, message))
        return self.spark.createDataFrame(rows, STEP_SCHEMA)

    def _log(self, rows: DataFrame) -> Entry:
        """Log rows, numbered in arrival order after the last ones. There is one for each loaded file or table."""
        logged = self.wh.current(LOG)
        last = 0 if logged is None else logged.agg(F.max("log_id")).first()[0] or 0
        order = Window.orderBy("batch_id", "table_name", "source_file")
        numbered = rows.withColumn("log_id", (F.lit(last) + F.row_number().over(order)).cast("bigint"))
        return self.wh.write(LOG, numbered.select(*LOG_COLUMNS).coalesce(1))

    # files --------------------------------------------------------------------
    def arrivals(self, upto: dt.datetime, after: dt.datetime | None = None, feeds: Sequence[str] = FEEDS) -> tuple[list, list]:
        """The delivered files of a time window: those that the warehouse doesn't know, and those that it does.
        The manifest has a row for each file."""
        files = self.raw.file_arrivals.where(F.col("feed").isin(*feeds) & (F.col("arrived_at") <= lit_ts(upto)))
        if after is not None:
            files = files.where(F.col("arrived_at") > lit_ts(after))
        rows = files.select("file_name", "feed", "arrived_at", "header").collect()
        new = self.unknown(rows)
        names = {r.file_name for r in new}
        return new, [r for r in rows if r.file_name not in names]

    def unknown(self, files: list) -> list:
        """Those of the given manifest rows that the warehouse doesn't know."""
        known = self.wh.current(FILES)
        names = set() if known is None else {r[0] for r in known.select("file_name").collect()}
        return [r for r in files if r.file_name not in names]

    def _mart_of(self, files: list, feeds: Sequence[str]) -> Mart:
        """The declarative build over the given files alone."""
        schema = "file_name string, feed string, arrived_at timestamp_ntz, header array<string>"
        tables = {"file_arrivals": self.spark.createDataFrame(files, schema)}
        for feed in feeds:
            names = [r.file_name for r in files if r.feed == feed]
            rows = self.raw.raw_for_feed(feed)
            if self.wh.exists(FILES) and len(names) <= NAMED_FILES:
                rows = rows.where(F.col("source_file").isin(*names)) if names else rows.limit(0)
            tables[FEED_TABLES[feed]] = rows
        return Mart(self.raw.with_tables(**tables))

    def land(self, files: list, feeds: Sequence[str] = FEEDS, kind: str = "append", latest_extract: bool = False) -> list[Entry]:
        """Judge and land files of the given feeds: verdicts, landed rows and log rows, still unpublished.

        ``repeat`` lands known files once more, which facts don't count. ``latest_extract`` replaces each
        dimension landing table by the latest accepted extract and passes over earlier ones. An extract not
        later than the last applied one is refused.
        """
        mart, started = self._mart_of(files, feeds), utc_now()
        if "sales" in feeds:
            mart.sales_checked = stored(mart.sales_checked, "checked_lines")   # lines are parsed once

        def judge(feed: str) -> Entry:
            report = getattr(mart, f"{feed}_report")
            report = report.withColumn("message", C.rejection_message(report)).withColumn("feed", F.lit(feed))
            applied = self.wh.last(f"snapshot/{feed}") if feed in HISTORIES else None
            if applied and applied.mark:
                late = F.col("arrived_at") <= lit_ts(applied.mark)
                report = (report.withColumn("message", F.when(late, F.lit("not later than the last applied extract")).otherwise(F.col("message")))
                          .withColumn("accepted", F.col("accepted") & ~late))
            return self.wh.write(FILES, report.coalesce(1))

        verdicts = dict(zip(feeds, together([lambda f=f: judge(f) for f in feeds])))
        reports = {f: self.spark.read.schema(e.schema).parquet(self.wh.path(FILES, e.version)) for f, e in verdicts.items()}
        if latest_extract:
            reports = {f: self._latest_accepted(r) for f, r in reports.items()}
            feeds = [f for f in feeds if not self.wh.exists(landing(f)) or not reports[f].isEmpty()]
            kind = "replace"
        for feed, report in reports.items():
            setattr(mart, f"{feed}_report", report)
        rows = together([lambda f=f: self.wh.write(landing(f), getattr(mart, f"stage_{f}"), kind) for f in feeds])
        logs = [load_log(r, f, "incremental" if f in FACT_FEEDS else "dims", started, utc_now()) for f, r in reports.items()]
        return [*rows, self._log(reduce(DataFrame.unionByName, logs)), *(verdicts.values() if kind != "repeat" else [])]

    @staticmethod
    def _latest_accepted(report: DataFrame) -> DataFrame:
        """The verdict on the latest accepted file; a report has a row for each file."""
        return report.where("accepted").orderBy(F.col("arrived_at").desc(), F.col("file_name").desc()).limit(1)

    def landed(self, feed: str, after: int = 0) -> DataFrame:
        """Landed rows of a feed, each file once, without withdrawn files."""
        rows, gone = self.wh.current(landing(feed), after), self.wh.current(WITHDRAWN)
        return rows if gone is None else rows.join(gone.select("source_file"), "source_file", "left_anti").select(*rows.columns)

    # history, facts and dimensions ------------------------------------------------
    def advance_history(self) -> list[Entry]:
        """Apply all landed extracts that history doesn't hold yet, in one write for each dimension."""
        def advance(feed: str) -> Entry:
            key, tracked, columns = HISTORIES[feed]
            table, last = f"snapshot/{feed}", self.wh.last(f"snapshot/{feed}")
            extracts = self.wh.current(landing(feed), last.inputs.get(landing(feed), 0) if last else 0)
            top = extracts.agg(F.max("loaded_at")).first()[0] or (last.mark if last else None)
            history = scd2_extend(self.wh.current(table), extracts, key, tracked, columns)
            return self.wh.write(table, history, "replace", top, [landing(feed)])

        return together([lambda f=f: advance(f) for f in HISTORIES if self.wh.is_due(f"snapshot/{f}", landing(f))])

    def build_facts(self, feeds: Sequence[str] = FACT_FEEDS) -> list[Entry]:
        """Apply landed rows above each fact's mark; only the slices that they touch are read and written."""
        def build(feed: str) -> Entry | None:
            table, (key, order, date) = fact(feed), FACTS[feed]
            last = self.wh.last(table)
            new = self.landed(feed, last.inputs.get(landing(feed), 0) if last else 0)
            top = new.agg(F.max("loaded_at")).first()[0]
            if last and top is None:
                return None
            if feed == "returns" and last:   # sum each batch from all its files, also those that came earlier
                batches = [r[0] for r in new.select("batch_id").distinct().collect()]
                new = self.landed(feed).where(F.col("batch_id").isin(*batches))
            delta = FX.sales_delta if feed == "sales" else FX.returns_delta
            return self.wh.upsert(table, delta, new, key, order, date, {landing(feed): self.wh.number(landing(feed))}, top)

        return [e for e in together([lambda f=f: build(f) for f in feeds if self.wh.is_due(fact(f), landing(f))]) if e]

    def build_totals(self) -> list[Entry]:
        """Sum up the months of the sales fact that were written since the last totals; other months are not read."""
        wh, sales = self.wh, fact("sales")

        def build(name: str) -> Entry:
            (total, key), last = TOTALS[name], wh.last(f"mart/{name}")
            state = last.inputs.get(sales, 0) if last else 0
            written = [e for e in wh.entries(sales) if e.number > state]
            months = sorted({s.split("/")[0] for e in written for s in e.slices}) if state else None
            buckets = range(wh.last(sales).inputs["buckets"])
            rows = wh.slices(sales, None if months is None else [f"{m}/{b}" for m in months for b in buckets])
            return wh.write_slices(f"mart/{name}", total(rows), key, "month", None if months is None else [f"{m}/0" for m in months],
                                   {sales: wh.number(sales)}, buckets=1)

        return together([lambda n=name: build(n) for name in TOTALS if wh.is_due(f"mart/{name}", sales)])

    def totals(self, name: str) -> DataFrame:
        """Stored totals, or those of the fact itself where it has changed since, as after a withdrawal."""
        if self.wh.is_due(f"mart/{name}", fact("sales")):
            return TOTALS[name][0](self.wh.current(fact("sales")))
        return self.wh.current(f"mart/{name}")

    def build_dimensions(self) -> list[Entry]:
        """Rebuild the dimensions whose history or landed rows have changed."""
        wh = self.wh
        builds = {
            "dim_customer": ("snapshot/customers", D.dim_customer),
            "dim_product": ("snapshot/products", D.dim_product),
            "dim_territory": (landing("territories"), lambda rows: D.dim_territory(S.latest_file(rows), self.raw.territory_geo)),
            "dim_calendar": (landing("sales"), self._calendar)}
        return together([lambda n=name, s=source, b=build: wh.write(f"mart/{n}", b(wh.current(s)), "replace", inputs=[s])
                         for name, (source, build) in builds.items() if wh.exists(source) and wh.is_due(f"mart/{name}", source)])

    def _calendar(self, sales: DataFrame) -> DataFrame:
        """Whole years from the first to the last with sales; an earlier calendar spares reading earlier rows."""
        last = self.wh.last("mart/dim_calendar")
        start, end = D.calendar_range(self.landed("sales", last.inputs.get(landing("sales"), 0)) if last else sales)
        if last:
            first, latest = self.wh.current("mart/dim_calendar").agg(F.min("date"), F.date_add(F.max("date"), 1)).first()
            if start == end:
                start, end = first or start, latest or end
            elif first:
                start, end = min(start, first), max(end, latest)
        return D.dim_calendar(self.spark, start, end)

    def seeds(self) -> list[Entry]:
        return together([
            lambda: self.wh.write("mart/product_categories", D.seed_categories(self.raw.product_categories), "replace"),
            lambda: self.wh.write("mart/product_subcategories", D.seed_subcategories(self.raw.product_subcategories), "replace")])

    # runs ---------------------------------------------------------------------------
    def refresh(self, run_time: dt.datetime) -> None:
        """Load new files, seed, advance history, rebuild dimensions, facts and monthly totals. A step without news does nothing."""
        with self.step("load", run_time) as entries:
            new, _ = self.arrivals(run_time)
            feeds = FEEDS if not self.wh.exists(FILES) else [f for f in FEEDS if any(r.feed == f for r in new)]
            if feeds:
                entries += self.land(new, feeds)
        with self.step("seed", run_time) as entries:
            entries += self.seeds()
        with self.step("snapshot", run_time) as entries:
            entries += self.advance_history()
        with self.step("build", run_time) as entries:
            entries += sum(together([self.build_dimensions, self.build_facts]), [])
        with self.step("totals", run_time) as entries:
            entries += self.build_totals()


class WarehouseMart(Mart):
    """A ``Mart`` whose tables are those that the loads maintain."""

    def __init__(self, loader: Loader):
        super().__init__(loader.raw)
        self.loader = loader

    def __getattribute__(self, name: str):
        source = _STORED.get(name)
        return source(object.__getattribute__(self, "loader")) if source else super().__getattribute__(name)


_STORED: dict[str, Callable[[Loader], DataFrame]] = {
    **{f"{f}_report": lambda loader, f=f: loader.wh.current(FILES).where(F.col("feed") == f) for f in FEEDS},
    **{f"stage_{f}": lambda loader, f=f: loader.landed(f) for f in FEEDS},
    **{f"snapshot_{f}": lambda loader, f=f: loader.wh.current(f"snapshot/{f}") for f in HISTORIES},
    **{t: lambda loader, t=t: loader.wh.current(f"mart/{t}") for t in (
        "fact_sales", "fact_returns", "dim_customer", "dim_product", "dim_territory", "dim_calendar")},
    **{t: lambda loader, t=t: loader.totals(t) for t in TOTALS},
    "seed_categories": lambda loader: loader.wh.current("mart/product_categories"),
    "seed_subcategories": lambda loader: loader.wh.current("mart/product_subcategories"),
    "run_log": lambda loader: loader.wh.current(LOG),
}


def full_load(loader: Loader, run_time: dt.datetime) -> DataFrame:
    """Replace all five landing tables from every file delivered by ``run_time``, stamped as one batch.

    Every file is judged before a table is written. Each table is replaced as a unit with its log row; a table
    that fails is logged, then the run fails. Returns the new sales landing table.
    """
    files = loader.raw.file_arrivals.where(F.col("arrived_at") <= lit_ts(run_time))
    mart = Mart(loader.raw.with_tables(file_arrivals=files))
    mart.sales_checked = stored(mart.sales_checked, "checked_lines")
    for feed in FEEDS:
        setattr(mart, f"{feed}_report", stored(getattr(mart, f"{feed}_report"), "verdicts"))
    stamp = lit_ts(run_time)

    def log_row(feed: str, rows: int, started: dt.datetime, status: str, message: str | None) -> Entry:
        return loader._log(loader.spark.range(1).select(
            batch_id_of(stamp).alias("batch_id"), F.lit("full").alias("load_type"),
            F.lit(C.CONTRACTS[feed].table_name).alias("table_name"), F.lit(landing(feed)).alias("source_file"),
            F.lit(rows).cast("bigint").alias("row_count"), lit_ts(started).alias("started_at"),
            lit_ts(utc_now()).alias("finished_at"), F.lit(status).alias("status"), F.lit(message).cast("string").alias("message")))

    for feed in FEEDS:
        started = utc_now()
        rows = getattr(mart, f"stage_{feed}")
        rows = S.latest_file(rows) if feed in DIM_FEEDS else rows
        try:
            entry = loader.wh.write(landing(feed), rows.withColumn("loaded_at", stamp).withColumn("batch_id", batch_id_of(stamp)),
                                    "replace", run_time)
        except Exception as error:
            loader.wh.commit([log_row(feed, 0, started, "failed", f"{type(error).__name__}: {error}"[:2000])])
            raise
        landed = loader.spark.read.schema(entry.schema).parquet(loader.wh.path(entry.table, entry.version)).count()
        loader.wh.commit([entry, log_row(feed, landed, started, "success", None)])
    return loader.wh.current(landing("sales")).select(*C.SALES.columns, "loaded_at", "batch_id")


def incremental_load(loader: Loader, after: dt.datetime | None, upto: dt.datetime) -> DataFrame:
    """Append the sales and returns files with after < arrived_at <= upto, then apply what is new to the facts.

    A window loaded again appends its rows again; the facts count each file once. Returns the appended sales rows.
    """
    appended = []
    with loader.step("load", upto) as entries:
        new, known = loader.arrivals(upto, after, FACT_FEEDS)
        entries += loader.land(new, FACT_FEEDS)
        if known:
            entries += loader.land(known, FACT_FEEDS, kind="repeat")
        appended = [e for e in entries if e.table == landing("sales")]
    with loader.step("build", upto) as entries:
        entries += loader.build_facts()
    paths = [loader.wh.path(e.table, e.version) for e in appended]
    return loader.spark.read.schema(appended[0].schema).parquet(*paths).select(*C.SALES.columns, *S.STAMPS)


def dims_load(loader: Loader, run_time: dt.datetime) -> DataFrame:
    """Replace each dimension landing table by the latest accepted extract by ``run_time``, advance history
    with it and rebuild the dimensions. A feed without a new extract is left as it is. Returns the customer
    landing rows."""
    with loader.step("load", run_time) as entries:
        new, _ = loader.arrivals(run_time, feeds=DIM_FEEDS)
        if new or not loader.wh.exists(FILES):
            entries += loader.land(new, DIM_FEEDS, latest_extract=True)
    with loader.step("snapshot", run_time) as entries:
        entries += loader.advance_history()
    with loader.step("build", run_time) as entries:
        entries += loader.build_dimensions()
    return loader.wh.current(landing("customers")).select(*C.CUSTOMERS.columns, "loaded_at", "batch_id")


def withdraw_files(loader: Loader, names: Sequence[str], run_time: dt.datetime) -> DataFrame:
    """Take files back out of landing tables and facts, and bring back the rows that they had replaced.

    Slices of the facts that held their rows are built anew from the files that remain. The files stay known, so
    no later load brings them back. Rejected, unknown and already withdrawn files change nothing. Returns the sales fact.
    """
    wh = loader.wh
    with loader.step("withdraw", run_time) as entries:
        gone = wh.current(WITHDRAWN)
        files = wh.current(FILES).where(F.col("accepted") & F.col("feed").isin(*FACT_FEEDS) & F.col("file_name").isin(*names))
        if gone is not None:
            files = files.join(gone, F.col("file_name") == F.col("source_file"), "left_anti")
        rows = files.collect()
        found = {feed: [r.file_name for r in rows if r.feed == feed] for feed in FACT_FEEDS}
        started = utc_now()

        def rebuild(feed: str) -> Entry:
            table, (key, _, date) = fact(feed), FACTS[feed]
            last = wh.last(table)
            landed = loader.landed(feed)
            out = F.col("source_file").isin(*found[feed])
            touched = wh.touched(table, landed.where(out), key, date)
            rest = wh.within(landed.where(~out), key, date, last.inputs["buckets"], touched)
            delta = (FX.sales_delta if feed == "sales" else FX.returns_delta)(rest, SLICE)
            return wh.write_slices(table, delta, key, date, touched, last.inputs, last.mark)

        entries += together([lambda f=f: rebuild(f) for f in FACT_FEEDS if found[f]])
        if entries:
            entries.append(wh.write(WITHDRAWN, files.select(F.col("file_name").alias("source_file")).coalesce(1)))
            logs = [load_log(files.where(F.col("feed") == f).withColumns({"rows": -F.col("rows"), "message": F.lit("withdrawn")}),
                             f, "withdraw", started, utc_now()) for f in FACT_FEEDS]
            entries.append(loader._log(reduce(DataFrame.unionByName, logs)))
    return wh.current(fact("sales"))


def nightly_refresh(loader: Loader, run_time: dt.datetime, raise_on_check_failure: bool = False) -> DataFrame:
    """The nightly job: load new files, seed, snapshot, rebuild dimensions and facts, then run every check.

    The warehouse keeps its state between runs, and running again with the same time changes nothing. A failing
    check marks the run as failed in the log of steps and takes nothing back; with ``raise_on_check_failure`` it
    also ends in an error once all checks are stored. Returns the check results.
    """
    loader.refresh(run_time)
    started = utc_now()
    with loader.step("check", run_time) as entries:
        checks = loader.wh.write(CHECKS, CK.check_suite(WarehouseMart(loader)).coalesce(1), "replace")
        failed = sorted(r[0] for r in loader.spark.read.schema(checks.schema).parquet(loader.wh.path(CHECKS, checks.version))
                        .where("status = 'fail'").select("check_name").collect())
        if not failed:
            entries.append(checks)
    if failed:
        message = f"failing checks: {', '.join(failed)}"
        loader.wh.commit([checks, loader._step_row("check", run_time, started, "failed", message)])
        if raise_on_check_failure:
            raise LoadFailed(message)
    return loader.wh.current(CHECKS)
