"""Queries without one exact answer: approximate counts and quantiles are
checked against brute force, learned views against held-out data."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.calendar import year_month
from starmart.plans import analytics as A
from starmart.plans.mart import Mart


@pytest.fixture(scope="module")
def mart(spark, data_dir):
    return Mart.from_folder(spark, f"{data_dir}/sf0.01")


def test_approx_customers_within_five_percent(spark, data_dir, mart):
    approx = {r.year_month: r.approx_customers for r in
              jobs.approx_monthly_customers(spark, f"{data_dir}/sf0.01").collect()}
    exact = {r.year_month: r.n for r in mart.fact_sales.groupBy(year_month("order_date").alias("year_month"))
             .agg(F.count_distinct("customer_key").alias("n")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_quantiles_are_order_values_of_the_right_rank(spark, data_dir, mart):
    q = {r.year_month: r for r in jobs.approx_order_value_quantiles(spark, f"{data_dir}/sf0.01").collect()}
    lines = mart.model().lines
    values = (lines.groupBy(year_month("order_date").alias("ym"), "order_number")
              .agg(F.sum("revenue").alias("v")).toPandas())
    for ym, group in values.groupby("ym"):
        vals = sorted(group["v"])
        n = len(vals)
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            got = getattr(q[ym], col)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, (ym, col)
            assert any(abs(r / n - p) <= 0.01 + 1.0 / n for r in ranks), (ym, col, ranks, n)


def test_forecast_beats_a_zero_forecast_on_held_out_months(spark, mart):
    horizon = 1
    train_all = A.forecast_training(A.monthly_orders(mart.fact_sales), horizon)
    last = train_all.agg(F.max("m")).first()[0]
    train, test = train_all.where(F.col("m") <= last - 6), train_all.where(F.col("m") > last - 6)
    model = A._forecast_model(train)
    pred = model.transform(test).select(F.abs(F.col("prediction") - F.col("label")).alias("e"),
                                        F.abs(F.col("lag0") - F.col("label")).alias("naive"),
                                        F.abs(F.col("label")).alias("zero"))
    m = pred.agg(F.avg("e").alias("e"), F.avg("zero").alias("zero"), F.avg("naive").alias("naive")).first()
    assert m.e < m.zero and m.e < 1.5 * m.naive


def test_forecast_features_need_no_join(spark):
    """Joins on product and month would each hold the monthly table in the memory of the driver."""
    monthly = spark.createDataFrame([(1, 10, 5.0), (1, 12, 7.0), (1, 13, 2.0), (2, 12, 3.0)], "product_key int, m int, orders double")
    training, origins = A.forecast_training(monthly, 1), A.forecast_origins(monthly, 13)
    got = sorted(tuple(r) for r in training.select("product_key", "m", "lag0", "lag1", "lag2", "lag11", "label").collect())
    assert got == [(1, 10, 5.0, 0.0, 0.0, 0.0, 0.0), (1, 12, 7.0, 0.0, 5.0, 0.0, 2.0), (2, 12, 3.0, 0.0, 0.0, 0.0, 0.0)]
    assert sorted(tuple(r) for r in origins.select("product_key", "m", "lag0", "lag1", "lag3", "month_of_year").collect()) == [
        (1, 13, 2.0, 7.0, 5.0, 1.0), (2, 13, 0.0, 3.0, 0.0, 1.0)]
    for features in (training, origins):
        assert "Join" not in features._jdf.queryExecution().optimizedPlan().toString()


def test_forecast_rows_cover_next_months(spark, data_dir):
    out = jobs.order_forecast(spark, f"{data_dir}/sf0.001").collect()
    months = {r.target_month for r in out}
    assert len(months) == 3 and all(r.forecast_orders >= 0 for r in out)
    assert all(r.proposed_target_orders is not None for r in out)


def test_return_risk_tracks_observed_rates(spark, mart):
    scores = A.return_risk_scores(mart.fact_sales, mart.fact_returns).toPandas()
    assert (scores["risk_score"] >= 0).all()
    big = scores[scores["units_sold"] >= 50]
    assert big["risk_score"].corr(big["observed_rate"]) > 0.3
    pred_total = (scores["risk_score"] * scores["units_sold"]).sum()
    assert abs(pred_total - scores["units_returned"].sum()) <= 0.2 * scores["units_returned"].sum()


def test_return_risk_joins_its_rows_before_the_regression(spark, monkeypatch):
    """Each iteration of the regression would repeat the joins. The sales and returns are made up."""
    day, fitted, fit = dt.date(2023, 1, 10), [], A.return_risk_model
    sales = spark.createDataFrame([(p, t, day, 30 + p) for p in range(8) for t in (1, 2)],
                                  "product_key int, territory_key int, order_date date, order_quantity int")
    returns = spark.createDataFrame([(p, 1, day, p) for p in range(8)],
                                    "product_key int, territory_key int, return_date date, return_quantity int")
    monkeypatch.setattr(A, "return_risk_model", lambda rows: fitted.append(rows) or fit(rows))
    scores = A.return_risk_scores(sales, returns)
    assert sorted(tuple(r)[:4] for r in scores.collect()) == [(p, t, 30 + p, p if t == 1 else 0) for p in range(8) for t in (1, 2)]
    assert "Join" not in fitted[0]._jdf.queryExecution().optimizedPlan().toString()


def test_customer_clusters_separate_better_than_chance(spark, mart):
    out = A.customer_clusters(mart.model().lines, k=4).toPandas()
    assert out["cluster"].nunique() == 4
    feats = out[["recency_days", "frequency"]].astype(float)
    z = (feats - feats.mean()) / feats.std()
    within = sum(((g - g.mean()) ** 2).to_numpy().sum() for _, g in z.groupby(out["cluster"]))
    total = ((z - z.mean()) ** 2).to_numpy().sum()
    assert within < 0.7 * total
