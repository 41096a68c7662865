"""Learned and clustered views of the sales facts, built with Spark MLlib.

All training frames are aggregates (product x month, product x territory x
month, customer), so the models see one row per entity and period rather than
one per line, and a hot product contributes one row per month like any other.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.plans.model import orders_count, revenue_sum
from starmart.session import stored

LAGS = (0, 1, 2, 3, 5, 11)
#: Units at the overall return rate that are added to each product's and territory's own.
PRIOR_UNITS = 20
FORECAST_SCHEMA = ("product_key int, target_month date, forecast_orders double, has_planner_target boolean, "
                   "proposed_target_orders bigint")
RISK_SCHEMA = ("product_key int, territory_key int, units_sold bigint, units_returned bigint, "
               "observed_rate double, risk_score double")
CLUSTER_SCHEMA = "customer_key int, recency_days int, frequency bigint, monetary decimal(26,2), cluster int"


def _month_index(date_col: str):
    return (F.year(date_col) * 12 + F.month(date_col) - 1).cast("int")


def monthly_orders(fact_sales: DataFrame) -> DataFrame:
    """Distinct orders per product and month (month as a running index)."""
    return (fact_sales.groupBy("product_key", _month_index("order_date").alias("m"))
            .agg(orders_count().cast("double").alias("orders")))


def _orders_at(months: int) -> Column:
    """Orders of the row's product so many months later (earlier when negative), 0 when absent: one window over
    the sparse monthly table, without a product x month grid and without joins."""
    there = Window.partitionBy("product_key").orderBy("m").rangeBetween(months, months)
    return F.coalesce(F.sum("orders").over(there), F.lit(0.0))


def _month_of_year() -> Column:
    return (F.col("m") % 12).cast("double").alias("month_of_year")


def forecast_training(monthly: DataFrame, horizon: int) -> DataFrame:
    """Rows (product, origin month) with lag features and the orders
    ``horizon`` months later as label (0 when none), from ``monthly_orders``."""
    last = monthly.agg(F.max("m")).first()[0]
    return monthly.select(
        "product_key", "m", *[_orders_at(-k).alias(f"lag{k}") for k in LAGS], _month_of_year(),
        _orders_at(horizon).alias("label")).where(F.col("m") <= F.lit(last - horizon))


def forecast_origins(monthly: DataFrame, last: int) -> DataFrame:
    """The lag features of every product at the ``last`` month, also of those without orders in it."""
    lags = [F.coalesce(F.sum(F.when(F.col("m") == last - k, F.col("orders"))), F.lit(0.0)).alias(f"lag{k}") for k in LAGS]
    return monthly.groupBy("product_key").agg(F.lit(last).alias("m"), *lags).select("*", _month_of_year())


def _forecast_model(horizon_training: DataFrame):
    assembler = VectorAssembler(inputCols=[f"lag{k}" for k in LAGS] + ["month_of_year"], outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="label", regParam=0.1, elasticNetParam=0.0)
    return Pipeline(stages=[assembler, lr]).fit(horizon_training)


def order_forecast(fact_sales: DataFrame, targets: DataFrame, horizons: int = 3) -> DataFrame:
    """Forecast orders per product for the ``horizons`` months after the last
    month with sales, one linear model per horizon on lagged monthly orders.
    Where planners gave a target for that product and month it is shown; the
    proposed target is the planner's value, else the rounded forecast."""
    monthly = stored(monthly_orders(fact_sales), "monthly-orders")
    last = monthly.agg(F.max("m")).first()[0]
    if last is None:
        return fact_sales.sparkSession.createDataFrame([], FORECAST_SCHEMA)
    feats = forecast_origins(monthly, last)
    parts = []
    for h in range(1, horizons + 1):
        model = _forecast_model(forecast_training(monthly, h))
        pred = model.transform(feats).select(
            "product_key", (F.col("m") + h).alias("m"),
            F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_orders"))
        parts.append(pred)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    month = F.make_date((F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"), F.lit(1))
    out = out.withColumn("target_month", month)
    goal = targets.select(F.col("product_key").cast("int").alias("product_key"), "target_month",
                          "target_orders").distinct().hint("merge")   # as many as products and months: never broadcast
    return (out.join(goal, ["product_key", "target_month"], "left")
            .select("product_key", "target_month", "forecast_orders",
                    F.col("target_orders").isNotNull().alias("has_planner_target"),
                    F.coalesce(F.col("target_orders"), F.round("forecast_orders").cast("bigint"))
                    .alias("proposed_target_orders")))


def return_risk_frame(fact_sales: DataFrame, fact_returns: DataFrame) -> DataFrame:
    """Units sold and returned per product, territory and month."""
    none = F.lit(0).cast("bigint")
    sold = fact_sales.select("product_key", "territory_key", _month_index("order_date").alias("m"),
                             F.col("order_quantity").cast("bigint").alias("units_sold"), none.alias("units_returned"))
    back = fact_returns.select("product_key", "territory_key", _month_index("return_date").alias("m"),
                               none.alias("units_sold"), F.col("return_quantity").cast("bigint").alias("units_returned"))
    return (sold.unionByName(back).groupBy("product_key", "territory_key", "m")
            .agg(*[F.sum(c).cast("double").alias(c) for c in ("units_sold", "units_returned")])
            .where(F.col("units_sold") > 0))


def with_return_rates(rows: DataFrame, frame: DataFrame) -> DataFrame:
    """Add the log return rates of each row's product and of its territory over all months.

    Rates are drawn towards the overall rate by ``PRIOR_UNITS`` units, so that a few sales cannot make a rate
    extreme. The number of features does not depend on the number of products.
    """
    back, sold = frame.agg(F.sum("units_returned"), F.sum("units_sold")).first()
    overall = (back + 1) / (sold + 2)
    for key, name in (("product_key", "product_rate"), ("territory_key", "territory_rate")):
        rate = (F.sum("units_returned") + PRIOR_UNITS * overall) / (F.sum("units_sold") + PRIOR_UNITS)
        rows = rows.join(frame.groupBy(key).agg(F.log(rate).alias(name)), key)
    return rows


def return_risk_model(frame: DataFrame):
    """Poisson regression of returned units with log(units sold) as offset on the
    product's and the territory's rates: the fitted rate is returns per sold unit."""
    stages = [
        VectorAssembler(inputCols=["product_rate", "territory_rate"], outputCol="features"),
        GeneralizedLinearRegression(family="poisson", link="log", featuresCol="features",
                                    labelCol="units_returned", offsetCol="log_sold", regParam=0.01,
                                    maxIter=50),
    ]
    data = frame.withColumn("log_sold", F.log("units_sold"))
    return Pipeline(stages=stages).fit(data)


def return_risk_scores(fact_sales: DataFrame, fact_returns: DataFrame) -> DataFrame:
    """Per product and territory: units sold and returned and the learned
    chance that a sold unit comes back."""
    frame = stored(return_risk_frame(fact_sales, fact_returns), "return-units")
    if frame.isEmpty():
        return fact_sales.sparkSession.createDataFrame([], RISK_SCHEMA)
    # The regression reads its rows once for each iteration, so they are joined with the rates before it.
    rated = stored(with_return_rates(frame, frame), "return-rates")
    pairs = (rated.groupBy("product_key", "territory_key", "product_rate", "territory_rate")
             .agg(F.sum("units_sold").alias("units_sold"), F.sum("units_returned").alias("units_returned"))
             .withColumn("log_sold", F.lit(0.0)))
    scored = return_risk_model(rated).transform(pairs)
    return scored.select(
        "product_key", "territory_key", F.col("units_sold").cast("bigint").alias("units_sold"),
        F.col("units_returned").cast("bigint").alias("units_returned"),
        (F.col("units_returned") / F.col("units_sold")).alias("observed_rate"),
        F.col("prediction").alias("risk_score"))


def customer_rfm(lines: DataFrame) -> DataFrame:
    """Recency (days before the latest order date), frequency (distinct orders)
    and monetary value (revenue) per customer."""
    ref = lines.agg(F.max("order_date")).first()[0]
    per = (lines.where(F.col("customer_key").isNotNull()).groupBy("customer_key")
           .agg(F.max("order_date").alias("last_order"), orders_count().alias("frequency"),
                revenue_sum().alias("monetary")))
    return per.select("customer_key", F.datediff(F.lit(ref), "last_order").alias("recency_days"),
                      "frequency", "monetary")


def customer_clusters(lines: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means (iterative, k-means|| start) on log-scaled, standardised RFM."""
    rfm = customer_rfm(lines)
    if rfm.isEmpty():
        return lines.sparkSession.createDataFrame([], CLUSTER_SCHEMA)
    k = min(k, rfm.count())
    money = F.col("monetary").cast("double")  # negative where returns were booked as negative sales
    feats = rfm.select("*", F.log1p("recency_days").alias("r"), F.log1p("frequency").alias("f"),
                       (F.signum(money) * F.log1p(F.abs(money))).alias("mv"))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=["r", "f", "mv"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=50),
    ])
    model = pipe.fit(feats)
    return model.transform(feats).select("customer_key", "recency_days", "frequency", "monetary",
                                         F.col("cluster").cast("int").alias("cluster"))
