import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators.asof import asof_versions
from starmart.operators.history import scd2_extend, scd2_replay, scd_dimension
from starmart.operators.merge import latest_per_key
from starmart.operators.numbering import dense_sequence
from starmart.operators.quality import duplicate_values, grain_violations, null_counts, orphans


def test_latest_per_key_keeps_greatest_and_collapses_repeats(spark):
    df = spark.createDataFrame(
        [("k1", 1, "a"), ("k1", 2, "b"), ("k1", 2, "b"), ("k2", 5, "x"), ("k2", 5, "y"), (None, 1, "n")],
        "k string, t int, v string")
    got = sorted(latest_per_key(df, ["k"], ["t"]).collect(), key=lambda r: (r.k is None, r.k or ""))
    assert [tuple(r) for r in got] == [("k1", 2, "b"), ("k2", 5, "y"), (None, 1, "n")]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-50, 5000)), st.integers(0, 3)), max_size=60),
       st.sampled_from([1, 3, 64, 4096]))
def test_dense_sequence_equals_global_row_number(spark, rows, width):
    df = spark.createDataFrame(rows, "k int, v int")
    ours = dense_sequence(df, "sk", ["k", "v"], "k", width)
    ref = df.withColumn("sk", F.row_number().over(Window.orderBy(F.col("k").asc_nulls_first(), "v")))
    assert sorted(map(tuple, ours.select("sk", "k", "v").collect()), key=lambda r: r[0]) == \
        sorted(map(tuple, ref.select("sk", "k", "v").collect()), key=lambda r: r[0])


def _extract_rows(extracts):
    """Made-up customer extracts: (time, [(key, income, name)])."""
    out = []
    for t, rows in extracts:
        out += [(k, inc, name, t) for k, inc, name in rows]
    return out


EXTRACTS = [
    (dt.datetime(2021, 1, 1), [(1, 100, "a"), (2, 200, "b"), (3, None, "c"), (4, 1, "d"), (4, 2, "d2")]),
    (dt.datetime(2022, 1, 1), [(1, 100, "a-renamed"), (2, 250, "b"), (3, None, "c"), (5, 50, "e"), (4, 3, "d")]),
    (dt.datetime(2023, 1, 1), [(1, 150, "a"), (3, 7, "c"), (5, 50, "e"), (5, 60, "e2")]),
    (dt.datetime(2024, 1, 1), [(1, 150, "a"), (2, 250, "b"), (3, None, "c"), (5, 60, "e")]),
]
COLS = ["k", "income", "name"]


def _plain_history(extracts):
    """Versions (key, income, name, from, to), an extract at a time."""
    done, current = [], {}
    for t, rows in extracts:
        keys = [k for k, _, _ in rows]
        for k, income, name in rows:
            if keys.count(k) > 1 or k in current and current[k][1] == income:
                continue
            if k in current:
                done.append((*current[k], t))
            current[k] = (k, income, name, t)
    return done + [(*row, None) for row in current.values()]


def test_history_equals_applying_extracts_one_by_one(spark):
    schema = "k int, income int, name string, loaded_at timestamp_ntz"
    order = lambda r: (r[0], r[3])
    want = sorted(_plain_history(EXTRACTS), key=order)
    all_rows = spark.createDataFrame(_extract_rows(EXTRACTS), schema)
    got = sorted(map(tuple, scd2_replay(all_rows, "k", ["income"], COLS).select(*COLS, "valid_from", "valid_to").collect()), key=order)
    assert got == want
    for cuts in ([1], [3], [1, 2, 3], [2, 2]):   # several extracts at a time, or none
        history = None
        for start, end in zip([0, *cuts], [*cuts, len(EXTRACTS)]):
            part = spark.createDataFrame(_extract_rows(EXTRACTS[start:end]), schema)
            history = scd2_extend(history, part, "k", ["income"], COLS)
            history = spark.createDataFrame(history.collect(), history.schema)
        assert sorted(map(tuple, history.select(*COLS, "valid_from", "valid_to").collect()), key=order) == want
    t = [e[0] for e in EXTRACTS]
    # key 1: unchanged income keeps the opening row's name; change in 2023 opens a version
    assert (1, 100, "a", t[0], t[2]) in got and (1, 150, "a", t[2], None) in got
    # key 3: NULL equals NULL, NULL against 7 differs both ways
    assert [r for r in got if r[0] == 3] == [(3, None, "c", t[0], t[2]), (3, 7, "c", t[2], t[3]),
                                           (3, None, "c", t[3], None)]
    # key 4 is left out of the first extract (twice there); key 5 of the third
    assert [r for r in got if r[0] == 4] == [(4, 3, "d", t[1], None)]
    assert [r for r in got if r[0] == 5] == [(5, 50, "e", t[1], t[3]), (5, 60, "e", t[3], None)]
    # at most one open version per key
    opens = [r[0] for r in got if r[4] is None]
    assert len(opens) == len(set(opens))


def test_reapplying_an_extract_changes_nothing(spark):
    schema = "k int, income int, name string, loaded_at timestamp_ntz"
    once = scd2_replay(spark.createDataFrame(_extract_rows(EXTRACTS), schema), "k", ["income"], COLS)
    again = EXTRACTS + [(dt.datetime(2025, 1, 1), EXTRACTS[-1][1])]
    twice = scd2_replay(spark.createDataFrame(_extract_rows(again), schema), "k", ["income"], COLS)
    order = lambda r: (r[0], r[3])
    assert sorted(map(tuple, once.collect()), key=order) == sorted(map(tuple, twice.collect()), key=order)


def test_dimension_numbering_and_versions(spark):
    schema = "k int, income int, name string, loaded_at timestamp_ntz"
    hist = scd2_replay(spark.createDataFrame(_extract_rows(EXTRACTS), schema), "k", ["income"], COLS)
    dim = scd_dimension(hist, "k", "sk", COLS, width=2).orderBy("sk").collect()
    assert [r.sk for r in dim] == list(range(1, len(dim) + 1))
    assert [(r.k, r.scd_version) for r in dim] == sorted((r.k, r.scd_version) for r in dim)
    assert all(r.scd_is_current == (r.scd_end_date is None) for r in dim)


def test_asof_picks_the_version_of_the_order_date(spark):
    versions = spark.createDataFrame([
        (7, dt.date(2022, 1, 7), dt.date(2023, 1, 6), 1, Decimal("10.00")),
        (7, dt.date(2023, 1, 6), dt.date(2023, 1, 6), 2, Decimal("11.00")),
        (7, dt.date(2023, 1, 6), None, 3, Decimal("12.00")),
    ], "product_key int, scd_start_date date, scd_end_date date, scd_version smallint, price decimal(10,2)")
    facts = spark.createDataFrame([
        ("before", 7, dt.date(2020, 5, 1)), ("first", 7, dt.date(2022, 6, 1)), ("change", 7, dt.date(2023, 1, 6)),
        ("later", 7, dt.date(2024, 1, 1)), ("unknown", 8, dt.date(2024, 1, 1)),
    ], "id string, product_key int, order_date date")
    got = {r.id: r.scd_version for r in asof_versions(facts, versions, "product_key", "order_date").collect()}
    assert got == {"before": 1, "first": 1, "change": 3, "later": 3, "unknown": None}


def test_quality_operators(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (None, "x"), (None, "y")], "k int, v string")
    assert [tuple(r) for r in duplicate_values(df, ["k"]).collect()] == [(1, 2)]
    assert sorted((tuple(r) for r in grain_violations(df, ["k"]).collect()), key=lambda r: (r[0] is not None, r[0] or 0)) == [(None, 2), (1, 2)]
    nulls = {r.column_name: r.null_rows for r in null_counts(df, "t", ["k", "v"]).collect()}
    assert nulls == {"k": 2, "v": 1}
    parent = spark.createDataFrame([(1,)], "k int")
    assert [tuple(r) for r in orphans(df, "k", parent, "k", "rel").collect()] == [("rel", "2", 1)]
