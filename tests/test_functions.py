import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.functions import (
    batch_id_of, full_name, income_level, is_missing, parse_date, parse_decimal, parse_whole, surrogate_key,
    title_case,
)


def one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_whole_numbers(spark):
    vals = ["5", " 5 ", "5.0", "5.00", "-3", "007", "5.5", "2.", "40000", "2147483648", "1e3", "#12", "", None,
            "NULL", " N/A "]
    got = one(spark, [(v,) for v in vals], "v string", parse_whole("v", "smallint"))
    assert got == [5, 5, 5, 5, -3, 7, None, None, None, None, None, None, None, None, None, None]
    ints = one(spark, [("2147483647",), ("2147483648",), ("-2147483648",)], "v string", parse_whole("v"))
    assert ints == [2147483647, None, -2147483648]


def test_day_first_and_iso_dates(spark):
    vals = ["1/02/2020", "29/01/2020", "31/02/2020", "01/05/2025", "2024-02-29", "2023-02-29", "2024-1-5",
            " 3/4/2021 ", "3/4/21", None]
    got = one(spark, [(v,) for v in vals], "v string", parse_date("v"))
    assert got == [dt.date(2020, 2, 1), dt.date(2020, 1, 29), None, dt.date(2025, 5, 1), dt.date(2024, 2, 29),
                   None, None, dt.date(2021, 4, 3), None, None]


def test_plain_decimals(spark):
    vals = ["12.3456", "12.34567", "1234567.1", "123456.1", "n/a", "80", "-1.5", ".5"]
    got = one(spark, [(v,) for v in vals], "v string", parse_decimal("v", 6, 4))
    assert got == [Decimal("12.3456"), None, None, Decimal("123456.1"), None, Decimal("80"), Decimal("-1.5"), None]


def test_missing_tokens(spark):
    vals = [None, "", "  ", "NULL", "null", "N/A", "n/a", "NA", "NaN", "nan", "None", " None ", "0", "Nil"]
    got = one(spark, [(v,) for v in vals], "v string", is_missing("v"))
    assert got == [True] * 12 + [False, False]


def test_title_case_matches_word_runs(spark):
    # Made-up names with apostrophes, hyphens, accents, digits and punctuation.
    got = one(spark, [("O'BRIEN mary-jane JOSÉ a_b 3rd j.r.",), (None,), ("",), ("ñoño DE LA cruz",)],
              "v string", title_case(F.col("v")))
    assert got == ["O'Brien Mary-Jane José A_B 3rd J.R.", None, "", "Ñoño De La Cruz"]


def test_surrogate_keys(spark):
    rows = [("SO300000", 1, dt.date(2026, 6, 13)), ("a", None, "b")]
    got = one(spark, [rows[0]], "a string, b smallint, c date", surrogate_key("a", "b", "c"))
    assert got == ["9f4699aad60787528bcf4db536b08884"]
    got = one(spark, [(dt.date(2024, 1, 24), 3, 185)], "a date, b int, c int", surrogate_key("a", "b", "c"))
    assert got == ["ba962e1d5ee1918b46220b4b21c9e2f3"]
    got = one(spark, [("a", None, "b")], "a string, b string, c string", surrogate_key("a", "b", "c"))
    assert got == [hashlib.md5(b"a--b").hexdigest()]


def test_batch_id_income_level_full_name(spark):
    got = one(spark, [(dt.datetime(2021, 1, 8, 3, 37, 22),)], "t timestamp_ntz", batch_id_of("t"))
    assert got == ["20210108_033722"]
    got = one(spark, [(49999,), (50000,), (99999,), (100000,), (None,)], "i int", income_level(F.col("i")))
    assert got == ["Low", "Average", "Average", "High", None]
    got = one(spark, [(None, "Ann", "Lee"), ("MR.", "Bo", "Li")], "p string, f string, l string",
              full_name(F.col("p"), F.col("f"), F.col("l")))
    assert got == ["Ann Lee", "MR. Bo Li"]


def test_numbers_and_dates_ending_in_a_line_break_are_refused(spark):
    from starmart.functions.parsing import parse_date, parse_decimal, parse_whole
    rows = spark.createDataFrame([("5\n", "1/2/2024\n", "1.5\n"), ("5\r", "2024-02-01\r", "1.5\r")], "w string, d string, n string")
    assert {tuple(r) for r in rows.select(parse_whole("w"), parse_date("d"), parse_decimal("n", 5, 2)).collect()} == {
        (None, None, None)}
