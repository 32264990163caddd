"""Forecasts, recommendations, segments and the report against direct computations."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.operators import analyses as A
from shoplens.operators import metrics as M
from shoplens.operators import ml
from shoplens.operators.prepare import dated_current_orders, lines_once
from shoplens.plans import report
from shoplens.sources.tables import Tables

AS_OF = dt.date(2025, 11, 13)


@pytest.fixture(scope="module")
def tables(spark, sf_small):
    return Tables.load(spark, sf_small)


def test_forecast_is_the_least_squares_trend(spark, tables):
    got = {(r.category, r.month): float(r.forecast_revenue)
           for r in ml.category_revenue_forecast(tables.order_items, tables.products, tables.orders, AS_OF).collect()}
    months = dated_current_orders(tables.orders).select("order_id", F.date_format("day", "yyyy-MM").alias("m"))
    lines = (lines_once(tables.order_items, "order_id", "product_id", "subtotal").join(months, "order_id")
             .join(tables.products.select("product_id", "category"), "product_id"))
    history = [f"{y}-{m:02d}" for y, m in [(2024 + (10 + k) // 12, (10 + k) % 12 + 1) for k in range(12)]]
    sums = {}
    for r in lines.where(F.col("m").isin(history)).groupBy("category", "m").agg(
            F.sum(F.col("subtotal").cast("decimal(18,2)")).alias("s")).collect():
        sums[(r.category, r.m)] = float(r.s)
    categories = {c for c, _ in sums}
    for category in categories:
        y = np.array([sums.get((category, m), 0.0) for m in history])
        slope, intercept = np.polyfit(np.arange(12), y, 1)
        for h, month in enumerate(["2025-11", "2025-12", "2026-01"], start=1):
            expected = max(0.0, intercept + slope * (11 + h))
            assert got[(category, month)] == pytest.approx(expected, abs=0.01)


def test_recommendations_are_unreviewed_catalogue_products(spark, tables):
    recs = ml.product_recommendations(tables.reviews, tables.products, n=10)
    reviewed = tables.reviews.select("customer_id", "product_id").distinct()
    assert recs.join(reviewed, ["customer_id", "product_id"]).count() == 0
    assert recs.join(tables.products.select("product_id"), "product_id", "left_anti").count() == 0
    per = recs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("r")).collect()
    assert per and all(r.n == r.r <= 10 for r in per)
    scores = {}
    for r in recs.orderBy("customer_id", "rank").collect():
        scores.setdefault(r.customer_id, []).append(r.score)
    assert all(own == sorted(own, reverse=True) for own in scores.values())


def test_large_ids_get_recommendations(spark, tables):
    far = 2**40
    moved = tables.reviews.withColumn("customer_id", F.col("customer_id") + far).withColumn("product_id", F.col("product_id") + far)
    catalogue = tables.products.withColumn("product_id", F.col("product_id") + far)
    recs = ml.product_recommendations(moved, catalogue, n=5)
    reviewers = (moved.where("rating between 1 and 5").join(catalogue.select("product_id"), "product_id", "left_semi")
                 .select("customer_id").distinct().count())
    assert recs.select("customer_id").distinct().count() == reviewers
    assert recs.groupBy("customer_id").count().where("count <> 5").isEmpty()


def test_segments_cover_every_ordering_customer_once(spark, tables):
    seg = ml.customer_segments(tables.customers, tables.orders, AS_OF, k=4)
    base = ml.rfm_features(tables.customers, tables.orders, AS_OF)
    assert seg.count() == seg.select("customer_id").distinct().count() == base.count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}


def test_report_sections_match_their_queries(spark, tables):
    long = report.build_report(tables, AS_OF)
    kpis = {r.field: r.value for r in long.where("section = 'kpis'").collect()}
    own = M.executive_kpis(A.monthly_sales(tables.orders, AS_OF), A.top_customers(tables.customers, tables.orders),
                           A.product_performance(tables.products, tables.order_items, tables.reviews),
                           tables.customers).first().asDict()
    assert kpis == {k: str(v) for k, v in own.items()}
    bars = long.where("section = 'monthly_trend' AND field = 'bar_length'").count()
    assert bars == A.monthly_sales(tables.orders, AS_OF).count()
    assert long.where("section = 'top_customers' AND field = 'customer_id'").count() == 5


def test_return_scores_are_calibrated_and_see_no_later_rows(spark, sf_small):
    orders = Tables.load(spark, sf_small).orders
    rows = ml.customer_return_prediction(orders, AS_OF).collect()
    cutoff = AS_OF - dt.timedelta(days=90)
    dated = dated_current_orders(orders, "customer_id").collect()
    assert {r.customer_id for r in rows} == {r.customer_id for r in dated if r.day < cutoff}
    assert {r.customer_id for r in rows if r.returned} == {r.customer_id for r in dated if cutoff <= r.day < AS_OF} & {r.customer_id for r in rows}
    score, returned = np.array([r.score for r in rows]), np.array([r.returned for r in rows])
    pairs = score[returned][:, None] - score[~returned]
    assert ((pairs > 0) + 0.5 * (pairs == 0)).mean() >= 0.55 and abs(score.mean() - returned.mean()) <= 0.05
    known = orders.where(F.col("loaded_at") < F.lit(f"{cutoff}T00:00:00Z").cast("timestamp"))
    before = {r.customer_id: r.score for r in ml.customer_return_prediction(known, AS_OF).collect()}
    assert all(abs(before[r.customer_id] - r.score) < 1e-9 for r in rows if r.customer_id in before)
    assert ml.customer_return_prediction(orders.limit(0), AS_OF).count() == 0
