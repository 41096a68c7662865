"""Files that break the contract in one way each, and what becomes of their lines."""

import datetime as dt

import pytest
from starmart.plans import contracts as C
from starmart.plans import staging as S
from starmart.plans.checks import check_grain

MONDAY = dt.datetime(2022, 5, 16, 6, 30)


def test_missing_product_attributes(spark):
    values = [None, "", "  ", "n/a", " None ", "0", " 0", "Red ", "NULL"]
    usual = {"product_key": "1", "product_subcategory_key": "2", "product_cost": "1.5", "product_price": "2"}
    rows = [("p.csv", *[usual.get(c, v if c in ("product_color", "product_size", "product_style") else "x")
                        for c in C.PRODUCTS.columns]) for v in values]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ["source_file", *C.PRODUCTS.columns]))
    report = spark.createDataFrame([("p.csv", MONDAY, True)], "file_name string, arrived_at timestamp_ntz, accepted boolean")
    staged = [(r.product_color, r.product_size, r.product_style) for r in S.stage_products(raw, None, report).collect()]
    missing = ("N/A",) * 3
    assert sorted(staged) == sorted([missing] * 6 + [("0", "N/A", "N/A"), (" 0", " 0", " 0"), ("Red ", "Red ", "Red ")])
