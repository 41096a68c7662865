"""Reports on how customers, prices and months develop, and the precomputed measure cube."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.asof import asof_versions
from starmart.operators.calendar import year_month
from starmart.plans.facts import sales_delta
from starmart.plans.model import (
    PROFIT, REVENUE, SalesModel, orders_count, priced_lines, profit_sum, ratio, revenue_sum,
)
from starmart.session import stored


def customer_cohorts(model: SalesModel) -> DataFrame:
    """Retention and value of customers by the month of their first order.

    One row per cohort and month from the cohort's own to the latest month with sales, months without
    buyers included. Lines are summed per customer and month first, so a customer has one row a month.
    """
    monthly = (model.lines.groupBy("customer_key", F.trunc("order_date", "month").alias("month"))
               .agg(revenue_sum().alias("revenue")))
    cohort = F.min("month").over(Window.partitionBy("customer_key"))
    per = (monthly.withColumn("cohort", cohort).groupBy("cohort", "month")
           .agg(F.count(F.lit(1)).alias("active"), revenue_sum().alias("revenue")))
    # From here on rows are months, not sales.
    months = per.groupBy("cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("month", F.struct("active", "revenue")))).alias("by_month"),
        F.max("month").alias("last"))
    last = F.max("last").over(Window.partitionBy(F.lit(0)))
    rows = (months.withColumn("last", last)
            .withColumn("month", F.explode(F.sequence("cohort", "last", F.expr("INTERVAL 1 MONTH"))))
            .withColumn("own", F.try_element_at("by_month", F.col("month")))
            .select("cohort", "month", F.try_element_at("by_month", F.col("cohort"))["active"].alias("customers"),
                    F.coalesce("own.active", F.lit(0)).cast("bigint").alias("active"),
                    F.coalesce("own.revenue", F.lit(0)).cast(REVENUE).alias("revenue")))
    so_far = F.sum("revenue").over(Window.partitionBy("cohort").orderBy("month"))
    return rows.select(
        year_month("cohort").alias("cohort_month"), F.months_between("month", "cohort").cast("int").alias("months_since"),
        F.col("customers").alias("cohort_customers"), F.col("active").alias("active_customers"),
        ratio(F.col("active"), F.col("customers")).alias("retention"), "revenue",
        ratio(so_far, F.col("customers")).alias("value_per_customer"))


def price_change_response(fact_sales: DataFrame, dim_product: DataFrame, days: int = 90) -> DataFrame:
    """Units and profit in the ``days`` before and from each price change of a product, and the elasticity.

    Sales are summed per product and day before they meet the versions, so a hot product has one row a day.
    The elasticity is NULL where a window reaches beyond the days with sales.
    """
    history = Window.partitionBy("product_key").orderBy("scd_version")
    changes = (dim_product.withColumn("old_price", F.lag("product_price").over(history))
               .withColumn("earlier", F.lag("scd_version").over(history))
               .where(F.col("earlier").isNotNull() & ~F.col("old_price").eqNullSafe(F.col("product_price")))
               .select("product_key", "scd_version", "scd_start_date", "old_price",
                       F.col("product_price").alias("new_price")))
    daily = fact_sales.groupBy("product_key", "order_date").agg(F.sum("order_quantity").alias("units"))
    versions = dim_product.select("product_key", "scd_start_date", "scd_end_date", "scd_version", "product_price",
                                  "product_cost")
    valued = asof_versions(daily, versions, "product_key", "order_date").select(
        F.col("product_key").alias("sold_key"), "order_date", "units",
        (F.col("units") * (F.col("product_price") - F.col("product_cost"))).cast(PROFIT).alias("profit"))
    start = F.col("scd_start_date")
    near = ((F.col("product_key") == F.col("sold_key")) & (F.col("order_date") >= F.date_sub(start, days))
            & (F.col("order_date") < F.date_add(start, days)))
    side = {"before": F.col("order_date") < start, "after": F.col("order_date") >= start}
    out = changes.join(valued, near, "left").groupBy(*changes.columns).agg(
        *[F.coalesce(F.sum(F.when(when, F.col("units"))), F.lit(0)).cast("bigint").alias(f"units_{name}")
          for name, when in side.items()],
        *[profit_sum(F.when(when, F.col("profit"))).alias(f"profit_{name}") for name, when in side.items()])
    first, last = fact_sales.agg(F.min("order_date"), F.max("order_date")).first()
    inside = (F.date_sub(start, days) >= F.lit(first)) & (F.date_add(start, days - 1) <= F.lit(last))
    change = lambda after, before: ratio(F.col(after), F.col(before)) - 1
    return out.withColumn("elasticity", F.when(inside, ratio(
        change("units_after", "units_before"), change("new_price", "old_price"))))


def restated_months(stage_sales: DataFrame, fact_sales: DataFrame, current_products: DataFrame,
                    days: int = 7) -> DataFrame:
    """Each month's orders and revenue as known ``days`` after its end, and as known now.

    The closed figures come from the batches loaded before the close, at today's prices, so that only late or
    corrected lines make a difference.
    """
    close = F.date_add(F.add_months(F.trunc("order_date", "month"), 1), days).cast("timestamp_ntz")
    closed = sales_delta(stage_sales.where(F.col("loaded_at") < close))

    def monthly(fact: DataFrame, orders: str, revenue: str) -> DataFrame:
        return priced_lines(fact, current_products).groupBy(year_month("order_date").alias("year_month")).agg(
            orders_count().alias(orders), revenue_sum().alias(revenue))

    both = monthly(fact_sales, "orders", "revenue").join(
        monthly(closed, "closed_orders", "closed_revenue"), "year_month", "left")
    closed_revenue = F.coalesce("closed_revenue", F.lit(0)).cast(REVENUE)
    return both.select("year_month", F.coalesce("closed_orders", F.lit(0)).cast("bigint").alias("closed_orders"),
                       closed_revenue.alias("closed_revenue"), "orders", "revenue",
                       (F.col("revenue") - closed_revenue).cast(REVENUE).alias("revenue_change"))


#: The levels of the cube: name of the level column, of the value column, and the attribute behind each level.
CUBE_LEVELS = (
    ("time_level", "period", {"year": "year_", "month": "month_"}),
    ("territory_level", "area", {"continent": "continent", "country": "country"}),
    ("product_level", "product_group", {"category": "category_name", "subcategory": "subcategory_name"}),
)


def _at_all_levels(rows: DataFrame, measures: list[Column]) -> DataFrame:
    """Sum up ``rows`` at every combination of levels, one dimension after another.

    Each dimension triples the rows and sums them up again at once, so the rows stay about as many as the
    finest groups.
    """
    done: list[str] = []
    for at, (level, value, attributes) in enumerate(CUBE_LEVELS):
        places = [F.struct(F.lit(name).alias(level), (F.col(c) if c else F.lit(None)).alias(value))
                  for name, c in {"all": None, **attributes}.items()]
        done += [level, value]
        rest = [c for _, _, later in CUBE_LEVELS[at + 1:] for c in later.values()]
        rows = (rows.withColumn("place_", F.explode(F.array(*places))).select("*", "place_.*")
                .groupBy(*done, *rest).agg(*measures))
    return rows


#: Bits for the number of a place within one dimension of the cube; three of them fit a long.
PLACE_BITS = 21
#: Sales lines for each task that counts distinct orders or customers; it holds each at up to 27 combinations of levels.
MEMBER_ROWS = 100_000


def _numbered_places(rows: DataFrame, key: str, level: str, value: str, attributes: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Numbers for the places of a dimension, and for each ``key`` the number of its place at each level.

    0 is the total and 1 and 2 are rows without a name at the two levels; named places follow. Both results have a row
    for each name or key. They are stored, so that the planner knows how small they are.
    """
    spark = rows.sparkSession
    names = rows.select(F.explode(F.array(*[F.struct(F.lit(n).alias(level), F.col(c).alias(value)) for n, c in attributes.items()])).alias("place_"))
    named = names.select("place_.*").where(F.col(value).isNotNull()).distinct()
    numbered = stored(named.withColumn("place_", F.row_number().over(Window.orderBy(level, value)) + 2), "cube_places")
    unnamed = spark.createDataFrame([(n, None, at) for at, n in enumerate(("all", *attributes))], f"{level} string, {value} string, place_ int")
    keys = rows
    for at, (name, column) in enumerate(attributes.items(), 1):
        own = numbered.where(F.col(level) == name).select(F.col(value).alias(column), F.col("place_").alias(f"{level}_{at}"))
        keys = keys.join(own, column, "left")
    return unnamed.unionByName(numbered), stored(keys.select(key, f"{level}_1", f"{level}_2"), "cube_keys")


def _distinct_at_all_levels(lines: DataFrame, member: str, name: str, tasks: int) -> DataFrame:
    """The number of distinct members at every combination of places.

    All lines of a member meet in one task. There each combination that the member reaches is kept once, so only counts
    go on from there, and they add up.
    """
    # Months follow the years, which have four digits.
    times = [F.lit(0), F.floor(F.col("month_") / 100), F.col("month_") + 10_000]
    places = [[F.lit(0), F.col(f"{level}_1"), F.col(f"{level}_2")] for level, _, _ in CUBE_LEVELS[1:]]
    shifted = [[F.shiftleft(c.cast("bigint"), bits) for c in at] for at, bits in zip((times, *places), (2 * PLACE_BITS, PLACE_BITS, 0))]
    reached = F.array(*[t.bitwiseOR(a).bitwiseOR(p) for t in shifted[0] for a in shifted[1] for p in shifted[2]])
    columns = [member, "month_", *[f"{level}_{at}" for level, _, _ in CUBE_LEVELS[1:] for at in (1, 2)]]
    return (lines.where(F.col(member).isNotNull()).select(*columns).repartition(tasks, member)
            .select(member, F.explode(reached).alias("places_")).distinct()
            .groupBy("places_").agg(F.count(F.lit(1)).alias(name)))


def report_cube(model: SalesModel) -> DataFrame:
    """The report measures at every combination of time, territory and product levels.

    Money comes from monthly totals. Distinct orders and customers don't add up, so they are counted from the sales
    lines, by where each order or customer occurs. Only groups of the two facts meet. Rows without a name form a group
    with a NULL name, which the level column tells from the total.
    """
    columns = [c for _, _, levels in CUBE_LEVELS for c in levels.values()]
    dimensions = {key: model.attributes(key).select(key, *level[2].values())
                  for key, level in zip(("territory_key", "product_key"), CUBE_LEVELS[1:])}

    def named(fact: DataFrame, date: str) -> DataFrame:
        rows = fact.withColumns({"year_": F.year(date), "month_": year_month(date)})
        for key, names in dimensions.items():
            rows = rows.join(names, key, "left")
        return rows

    none = lambda name, kind: F.lit(0).cast(kind).alias(name)
    money = [revenue_sum().alias("revenue"), profit_sum().alias("profit"), F.sum("returned_units").alias("returned_units")]
    returns = named(model.returns, "return_date").select(
        *columns, none("revenue", REVENUE), none("profit", PROFIT), F.col("return_quantity").cast("bigint").alias("returned_units"))
    sales = named(model.monthly_money, "month").select(*columns, "revenue", "profit", none("returned_units", "bigint"))
    sums = _at_all_levels(sales.unionByName(returns), money)

    lines = model.sales.select("order_number", "customer_key", year_month("order_date").alias("month_"), *dimensions)
    tasks = max(int(model.sales.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-lines.count() // MEMBER_ROWS))
    numbers = []
    for (key, names), level in zip(dimensions.items(), CUBE_LEVELS[1:]):
        places, keys = _numbered_places(names, key, *level)
        numbers.append(places)
        lines = lines.join(keys, key, "left").drop(key)
        lines = lines.withColumns({f"{level[0]}_{at}": F.coalesce(f"{level[0]}_{at}", F.lit(at)) for at in (1, 2)})
    counts = _distinct_at_all_levels(lines, "order_number", "orders", tasks).unionByName(
        _distinct_at_all_levels(lines, "customer_key", "unique_customers", tasks), allowMissingColumns=True)
    place = lambda bits: F.shiftright("places_", bits).bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")
    time = place(2 * PLACE_BITS)
    counts = counts.select(
        F.when(time == 0, "all").when(time < 10_000, "year").otherwise("month").alias("time_level"),
        F.when(time >= 10_000, time - 10_000).when(time > 0, time).alias("period"),
        place(PLACE_BITS).alias("area_"), place(0).alias("group_"), "orders", "unique_customers")
    for own, places in zip(("area_", "group_"), numbers):
        counts = counts.join(places.withColumnRenamed("place_", own), own).drop(own)

    keys = [name for level in CUBE_LEVELS for name in level[:2]]
    both = sums.unionByName(counts, allowMissingColumns=True).groupBy(*keys).agg(
        revenue_sum().alias("revenue"), profit_sum().alias("profit"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("orders", "unique_customers", "returned_units")])
    return both.withColumn("return_rate", ratio(F.col("returned_units"), F.col("orders")))
