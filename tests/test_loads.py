"""Laws of the loads: the warehouse equals the declarative build over the same files, whatever earlier
runs did and wherever they broke off, and a run without news changes nothing."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F
from starmart.plans import contracts as C
from starmart.plans import facts as FX
from starmart.plans import loads as L
from starmart.plans.checks import check_suite
from starmart.plans.mart import Mart
from starmart.plans.warehouse import BUCKETS_CONF, Warehouse, WriteConflict
from starmart.session import new_workspace
from starmart.sources.raw import RawTables

TABLES = ("fact_sales", "fact_returns", "dim_customer", "dim_product", "dim_territory", "dim_calendar",
          "monthly_units", "monthly_counts")
LATEST = dt.datetime(2026, 6, 1)


def bag(df, cols=None):
    cols = cols or sorted(df.columns)
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def upto(raw: RawTables, t: dt.datetime, after: dt.datetime | None = None) -> RawTables:
    """The raw tables as delivered by time t."""
    files = F.col("arrived_at") <= F.lit(t)
    return raw.with_tables(file_arrivals=raw.file_arrivals.where(files if after is None else files & (F.col("arrived_at") > F.lit(after))))


def tables(loader: L.Loader) -> dict[str, list]:
    return {n: bag(loader.wh.current(f"mart/{n}")) for n in TABLES if loader.wh.exists(f"mart/{n}")}


@pytest.fixture
def loader(spark, tiny):
    return L.Loader(Warehouse(spark, new_workspace(spark, "test-loads")), RawTables(spark, tiny))


@pytest.fixture(scope="module")
def refreshed(spark, tiny):
    raw = RawTables(spark, tiny)
    spark.conf.set(BUCKETS_CONF, "3")
    loader = L.Loader(Warehouse(spark, new_workspace(spark, "test-refresh")), raw)
    L.nightly_refresh(loader, dt.datetime(2023, 6, 30))
    spark.conf.unset(BUCKETS_CONF)
    checks = L.nightly_refresh(loader, LATEST)
    return raw, loader, checks


def test_refresh_in_two_runs_equals_the_declarative_build(refreshed):
    raw, loader, checks = refreshed
    mart = Mart(raw)
    for name, rows in tables(loader).items():
        assert rows == bag(getattr(mart, name)), name
    assert bag(checks) == bag(check_suite(mart))


def test_second_run_with_same_time_changes_nothing(refreshed):
    _, loader, checks = refreshed
    before = tables(loader)
    again = L.nightly_refresh(L.Loader(Warehouse(loader.spark, loader.wh.root), loader.raw), LATEST)
    assert tables(loader) == before and bag(again) == bag(checks)


def test_hashed_keys_of_facts_are_not_stored(refreshed):
    _, loader, _ = refreshed
    for feed, key in (("sales", "order_sk"), ("returns", "return_sk")):
        written = loader.spark.read.parquet(loader.wh.path(L.fact(feed)))
        assert key not in written.columns and key in loader.wh.current(L.fact(feed)).columns


def test_logs(refreshed):
    raw, loader, checks = refreshed
    log = loader.wh.current(L.LOG)
    assert log.count() == log.select("source_file").distinct().count() == raw.file_arrivals.count()
    assert log.where("status = 'failed' and message is null or started_at > finished_at").isEmpty()
    steps = loader.steps().orderBy("number").collect()
    assert [s.step for s in steps][:6] == ["load", "seed", "snapshot", "build", "totals", "check"]
    failing = checks.where("status = 'fail'").count()
    assert failing and {s.status for s in steps if s.step == "check"} == {"failed"}
    with pytest.raises(L.LoadFailed, match="current_keys:fact_sales"):
        L.nightly_refresh(loader, LATEST, raise_on_check_failure=True)


def test_a_run_can_break_off_after_any_write_and_be_repeated(loader, monkeypatch):
    """Each run gets one write farther than the one before it, until one ends."""
    first, second = dt.datetime(2021, 2, 1), dt.datetime(2022, 2, 1)
    runs = 0
    for time in (first, second):
        reached, allowed = None, 0
        while reached != "end":
            count = iter(range(10**6))

            def write(self, *args, usual, **kwargs):
                if next(count) >= allowed:
                    raise OSError("storage lost")
                return usual(self, *args, **kwargs)

            with monkeypatch.context() as patch:
                for name in ("write", "write_slices"):
                    usual = getattr(Warehouse, name)
                    patch.setattr(Warehouse, name, lambda self, *a, usual=usual, **k: write(self, *a, usual=usual, **k))
                again = L.Loader(Warehouse(loader.spark, loader.wh.root), loader.raw)
                try:
                    L.nightly_refresh(again, time)
                    reached = "end"
                except OSError:
                    last = again.steps().orderBy("number").collect()[-1]
                    assert last.status == "failed" and "storage lost" in last.message
            allowed += 3
            runs += 1
        loader.wh.reload()
        mart = Mart(upto(loader.raw, time))
        for name, rows in tables(loader).items():
            assert rows == bag(getattr(mart, name)), name
        assert loader.wh.current(L.LOG).count() == mart.raw.file_arrivals.count()
    assert runs > 6


def test_new_files_are_read_alone(refreshed, monkeypatch):
    """A run with one new file reads neither the lines nor the landed rows of others."""
    raw, loader, _ = refreshed
    name = "sales_made_up.csv"
    line = raw.sales_rows.where(F.col("order_date").isNotNull()).limit(1).withColumn("source_file", F.lit(name))
    header = C.SALES.headers
    arrival = loader.spark.createDataFrame([(name, "sales", dt.datetime(2026, 5, 1), header)], "file_name string, feed string, arrived_at timestamp, header array<string>")
    more = raw.with_tables(sales_rows=raw.sales_rows.unionByName(line),
                           file_arrivals=raw.file_arrivals.unionByName(arrival.withColumn("arrived_at", F.col("arrived_at").cast("timestamp_ntz"))))
    wh, read = Warehouse(loader.spark, loader.wh.root), []
    usual = Mart.__init__
    monkeypatch.setattr(Mart, "__init__", lambda self, tables, *a: (usual(self, tables, *a), read.append(tables))[0])
    before = wh.last("mart/fact_sales")
    L.Loader(wh, more).refresh(LATEST)
    assert {r[0] for t in read for r in t.sales_rows.select("source_file").distinct().collect()} == {name}
    written = wh.last("mart/fact_sales")
    assert written.number > before.number and len(written.slices) == 1
    assert bag(wh.current("mart/fact_sales")) == bag(Mart(more).fact_sales)
    for name in L.TOTALS:   # only the month of the new line is summed up again
        assert [s.split("/")[0] for s in wh.last(f"mart/{name}").slices] == [s.split("/")[0] for s in written.slices]
        assert bag(wh.current(f"mart/{name}")) == bag(getattr(Mart(more), name))


def test_incremental_load_appends_each_time_and_facts_count_files_once(loader):
    middle = dt.datetime(2023, 1, 1)
    first = L.incremental_load(loader, None, middle).count()
    second = L.incremental_load(loader, middle, LATEST)
    want = Mart(loader.raw)
    assert bag(second) == bag(Mart(upto(loader.raw, LATEST, middle)).stage_sales)
    facts = tables(loader)
    assert facts == {n: bag(getattr(want, n)) for n in facts} and len(facts) == 2
    again = L.incremental_load(loader, middle, LATEST).count()
    assert again == second.count() and tables(loader) == facts
    assert loader.wh.current("landing/sales", repeats=True).count() == first + 2 * again
    assert bag(loader.landed("sales")) == bag(want.stage_sales)


def test_incremental_load_that_broke_off_doubles_nothing(loader, monkeypatch):
    time = dt.datetime(2022, 1, 1)
    with monkeypatch.context() as patch:
        patch.setattr(L.Loader, "build_facts", lambda self: (_ for _ in ()).throw(OSError("storage lost")))
        with pytest.raises(OSError):
            L.incremental_load(loader, None, time)
    L.incremental_load(loader, None, time)
    mart = Mart(upto(loader.raw, time))
    assert tables(loader) == {"fact_sales": bag(mart.fact_sales), "fact_returns": bag(mart.fact_returns)}


def test_full_load_stamps_every_row_and_logs_every_table(loader, monkeypatch):
    t = dt.datetime(2024, 1, 1)
    landed = L.full_load(loader, t)
    want = Mart(upto(loader.raw, t)).stage_sales.withColumn("loaded_at", F.lit(t).cast("timestamp_ntz")) \
        .withColumn("batch_id", F.lit("20240101_000000"))
    assert bag(landed) == bag(want.select(*landed.columns))
    usual = Warehouse.write

    def write(self, table, *args, **kwargs):
        if table == "landing/returns":
            raise OSError("storage lost")
        return usual(self, table, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "write", write)
    with pytest.raises(OSError):
        L.full_load(loader, t)
    rows = loader.wh.current(L.LOG).orderBy("log_id").collect()
    assert [r.source_file.split("/")[1] for r in rows] == [*L.FEEDS, "sales", "returns"]
    assert [r.status for r in rows] == ["success"] * 6 + ["failed"] and "storage lost" in rows[-1].message


def test_dims_load_applies_the_latest_extract_and_can_be_repeated(loader, monkeypatch):
    t = dt.datetime(2024, 6, 1)
    with monkeypatch.context() as patch:
        patch.setattr(L.Loader, "advance_history", lambda self: (_ for _ in ()).throw(OSError("storage lost")))
        with pytest.raises(OSError):
            L.dims_load(loader, t)
    landed = L.dims_load(loader, t)
    staged = Mart(upto(loader.raw, t)).stage_customers
    latest = staged.agg(F.max("loaded_at")).first()[0]
    assert bag(landed) == bag(staged.where(F.col("loaded_at") == F.lit(latest)).select(*landed.columns))
    assert {r.scd_version for r in loader.wh.current("mart/dim_customer").collect()} == {1}
    L.dims_load(loader, LATEST)
    assert {r.scd_version for r in loader.wh.current("mart/dim_customer").collect()} == {1, 2}


def test_withdrawn_files_give_way_to_the_rows_they_had_replaced(refreshed):
    raw, source, _ = refreshed
    loader = L.Loader(Warehouse(source.spark, new_workspace(source.spark, "test-withdraw")), raw)
    loader.refresh(dt.datetime(2024, 1, 1))
    known = loader.wh.current(L.FILES).where("feed in ('sales', 'returns') and accepted").orderBy("file_name")
    names = [r.file_name for r in known.collect()]
    out = [n for n in names if n.endswith("_resend.csv")] + names[:2]
    for part in (out[1:], ["no such file", *out[:1]], out):
        L.withdraw_files(loader, part, LATEST)
    withdrawn = L.WarehouseMart(loader)   # its stored totals are older than the fact
    assert bag(withdrawn.monthly_units) == bag(FX.monthly_units(withdrawn.fact_sales))
    changes = len(loader.wh.entries("mart/fact_sales"))
    L.withdraw_files(loader, out, LATEST)
    assert len(loader.wh.entries("mart/fact_sales")) == changes
    loader.refresh(LATEST)   # a later load doesn't bring them back
    rest = Mart(raw.with_tables(file_arrivals=raw.file_arrivals.where(~F.col("file_name").isin(*out))))
    for name in ("fact_sales", "fact_returns"):
        assert bag(loader.wh.current(f"mart/{name}")) == bag(getattr(rest, name)), name
    for name in L.TOTALS:
        assert bag(getattr(L.WarehouseMart(loader), name)) == bag(getattr(rest, name)), name
    log = loader.wh.current(L.LOG).where("load_type = 'withdraw'")
    assert sorted(r.source_file for r in log.collect()) == sorted(out)


def test_warehouse_tables(spark):
    wh = Warehouse(spark, new_workspace(spark, "test-versions"))
    assert wh.current("t") is None and wh.is_due("t")
    for i in range(4):
        wh.replace("t", spark.range(i, i + 1))
        assert wh.current("t").first().id == i
    state = wh.number("t")
    wh.append("t", spark.range(10, 12))
    assert bag(wh.current("t", after=state)) == [(10,), (11,)]
    other = Warehouse(spark, wh.root)
    assert bag(other.current("t")) == [(10,), (11,), (3,)]
    other.append("t", spark.range(20, 21))
    with pytest.raises(WriteConflict):
        wh.append("t", spark.range(30, 31))
    wh.append("t", spark.range(40, 41))
    assert bag(wh.current("t")) == [(10,), (11,), (20,), (3,), (40,)]
    wh.clear()
    assert wh.current("t").count() == 0
