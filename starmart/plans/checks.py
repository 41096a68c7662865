"""The mart's data checks and the suite that runs them after every build."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators import quality as Q
from starmart.session import stored

NOT_NULL = [
    ("fact_sales", ["order_sk", "territory_key", "order_date"]),
    ("fact_returns", ["return_sk", "territory_key", "return_date"]),
    ("dim_customer", ["customer_sk", "customer_key"]),
    ("dim_product", ["product_sk", "product_key"]),
    ("dim_territory", ["territory_sk", "sales_territory_key"]),
    ("dim_calendar", ["date", "date_key"]),
]

UNIQUE = [
    ("fact_sales", "order_sk"), ("fact_returns", "return_sk"), ("dim_customer", "customer_sk"),
    ("dim_product", "product_sk"), ("dim_territory", "territory_sk"),
    ("dim_territory", "sales_territory_key"), ("dim_calendar", "date"), ("dim_calendar", "date_key"),
]

# (child table, child column, parent table, parent column)
RELATIONSHIPS = [
    ("fact_sales", "territory_key", "dim_territory", "sales_territory_key"),
    ("fact_sales", "order_date", "dim_calendar", "date"),
    ("fact_returns", "territory_key", "dim_territory", "sales_territory_key"),
    ("fact_returns", "return_date", "dim_calendar", "date"),
    ("fact_returns", "product_key", "dim_product", "product_key"),
    ("dim_product", "product_subcategory_key", "product_subcategories", "product_subcategory_key"),
    ("product_subcategories", "product_category_key", "product_categories", "product_category_key"),
]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def tables_of(mart) -> dict[str, DataFrame]:
    return {
        "fact_sales": mart.fact_sales, "fact_returns": mart.fact_returns,
        "dim_customer": mart.dim_customer, "dim_product": mart.dim_product,
        "dim_territory": mart.dim_territory, "dim_calendar": mart.dim_calendar,
        "product_subcategories": mart.seed_subcategories,
        "product_categories": mart.seed_categories,
    }


def check_unique_extracts(stage_customers: DataFrame, stage_products: DataFrame) -> DataFrame:
    """Keys that occur more than once within one accepted extract."""
    cust = Q.duplicate_values(stage_customers, ["source_file", "customer_key"])
    prod = Q.duplicate_values(stage_products, ["source_file", "product_key"])
    return (cust.select(F.lit("customers").alias("feed"), "source_file",
                        F.col("customer_key").alias("key_value"), "occurrences")
            .unionByName(prod.select(F.lit("products").alias("feed"), "source_file",
                                     F.col("product_key").alias("key_value"), "occurrences")))


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([Q.null_counts(tables[t], t, cols) for t, cols in NOT_NULL])


def check_relationships(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([
        Q.orphans(tables[ct], cc, tables[pt], pc, f"{ct}.{cc} -> {pt}.{pc}")
        for ct, cc, pt, pc in RELATIONSHIPS])


def check_grain(stage_sales: DataFrame) -> DataFrame:
    return Q.grain_violations(stage_sales, ["order_number", "order_line_item", "order_date"])


def check_current_keys(fact_sales: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """One row per sale and dimension whose key has no current version."""
    cust = dim_customer.where("scd_is_current").select("customer_key")
    prod = dim_product.where("scd_is_current").select("product_key")
    c = Q.missing_parents(fact_sales.select("order_sk", "customer_key"), "customer_key", cust, "customer")
    p = Q.missing_parents(fact_sales.select("order_sk", "product_key"), "product_key", prod, "product")
    return (c.select("order_sk", "dimension", F.col("customer_key").alias("key_value"))
            .unionByName(p.select("order_sk", "dimension", F.col("product_key").alias("key_value"))))


def _key_failures(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per relationship whose key has no parent, and sales without a current customer or product.

    Every table is read once: its keys are counted per relationship, and the distinct keys of all
    relationships meet the parents' keys in one join. A NULL key is a failure only for current versions.
    """
    current = [("fact_sales", "customer_key", "dim_customer"), ("fact_sales", "product_key", "dim_product")]
    rules = [(f"relationships:{ct}.{cc}", ct, cc, tables[pt].select(F.col(pc).alias("key")))
             for ct, cc, pt, pc in RELATIONSHIPS]
    rules += [(f"current_keys:{ct}.{key}", ct, key, tables[pt].where("scd_is_current").select(F.col(key).alias("key")))
              for ct, key, pt in current]
    counted = []
    for table in dict.fromkeys(ct for _, ct, _, _ in rules):
        keys = [F.struct(F.lit(name).alias("rule"), F.col(cc).cast("string").alias("key"))
                for name, ct, cc, _ in rules if ct == table]
        counted.append(tables[table].select(F.explode(F.array(*keys)).alias("k")).groupBy("k.rule", "k.key")
                       .agg(F.count(F.lit(1)).alias("n")))
    parents = _union([keys.select(F.lit(name).alias("rule"), F.col("key").cast("string").alias("key"))
                      for name, _, _, keys in rules]).distinct()
    known = parents.withColumn("known", F.lit(True))
    failed = F.col("known").isNull() & (F.col("key").isNotNull() | F.col("rule").startswith("current_keys:"))
    name = F.regexp_replace("rule", r"^(current_keys:\w+)\..*", "$1")
    return (_union(counted).join(known, ["rule", "key"], "left").groupBy(name.alias("check_name"))
            .agg(F.coalesce(F.sum(F.when(failed, F.col("n"))), F.lit(0)).cast("bigint").alias("failures")))


def _sale_key_failures(fact_sales: DataFrame) -> DataFrame:
    """Repeated surrogate keys and repeated grain values of the sales fact.

    Equal grain values share their surrogate key. So only short hashes of the keys are shuffled to find those that
    repeat, and only the rows behind them are compared in full.
    """
    repeated = lambda n: F.coalesce(F.sum(F.when(F.col(n) > 1, F.col(n))), F.lit(0)).cast("bigint")
    grain = ["order_number", "order_line_item", "order_date"]
    rows = fact_sales.select("order_sk", *grain, F.xxhash64("order_sk").alias("hash"))
    again = stored(rows.select("hash").repartition("hash").groupBy("hash").count().where("count > 1").select("hash"), "repeated-keys")
    per_grain = rows.join(again, "hash", "left_semi").groupBy("order_sk", *grain).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_grain.groupBy("order_sk").agg(
        F.when(F.col("order_sk").isNotNull(), F.sum("n")).alias("n"), repeated("n").alias("in_grain"))
    total = per_key.agg(repeated("n").alias("unique"), F.coalesce(F.sum("in_grain"), F.lit(0)).alias("grain"))
    return total.select(F.explode(F.array(
        F.struct(F.lit("unique:fact_sales.order_sk").alias("check_name"), F.col("unique").alias("failures")),
        F.struct(F.lit("grain:fact_sales").alias("check_name"), F.col("grain").alias("failures")))).alias("c")).select("c.*")


def check_suite(mart) -> DataFrame:
    """Every check with its failure count and pass/fail status; the sales fact is read three times, and once more where keys repeat."""
    t = tables_of(mart)
    names = [f"relationships:{ct}.{cc}" for ct, cc, _, _ in RELATIONSHIPS] + ["current_keys:fact_sales"]
    # Rules over empty tables count no keys, so each rule also starts with zero failures.
    none = mart.fact_sales.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, names))).alias("check_name"), F.lit(0).cast("bigint").alias("failures"))
    parts = [_key_failures(t).unionByName(none).groupBy("check_name").agg(F.sum("failures").alias("failures")),
             _sale_key_failures(t["fact_sales"]),
             check_not_null(t).select(F.concat(F.lit("not_null:"), "table_name", F.lit("."), "column_name")
                                      .alias("check_name"), F.col("null_rows").alias("failures"))]
    parts += [Q.unique_failures(t[table], col).select(F.lit(f"unique:{table}.{col}").alias("check_name"), "failures")
              for table, col in UNIQUE if table != "fact_sales"]
    return _union(parts).withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
