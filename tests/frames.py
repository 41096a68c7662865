"""Helpers to compare Spark results with reference SQL results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("sales_rows", "return_rows", "customer_extracts", "product_extracts", "territory_lookup",
          "territory_geo", "product_categories", "product_subcategories", "role_scopes", "sales_targets",
          "file_arrivals")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql: str, columns: list[str]) -> list[tuple]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in res.fetchall()), key=_key)


def diff(spark_rows: list[tuple], sql_rows: list[tuple], limit: int = 5) -> str:
    """An empty string when both bags of rows are equal, else a short report."""
    from collections import Counter
    a, b = Counter(spark_rows), Counter(sql_rows)
    only_a, only_b = a - b, b - a
    if not only_a and not only_b:
        return ""
    return (f"{sum(only_a.values())} rows only in Spark, e.g. {list(only_a)[:limit]}\n"
            f"{sum(only_b.values())} rows only in SQL, e.g. {list(only_b)[:limit]}")
