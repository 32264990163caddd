"""Sketch estimates, identity groups and the review classifier against brute force."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from shoplens.plans import catalog
from tests.compare import duck, run_duck

CUR_VALID = """
WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1)
SELECT CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18,2))::DOUBLE AS v FROM cur WHERE total_amount IS NOT NULL ORDER BY v
"""


@pytest.fixture(scope="module")
def con(sf_small):
    return duck(sf_small)


def test_distinct_customers_per_month_within_five_percent(spark, sf_small, con):
    _, exact = run_duck(con, """
        SELECT strftime(CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE), '%Y-%m') AS m, count(DISTINCT customer_id)
        FROM shop_orders WHERE regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL GROUP BY 1""")
    got = {r.month: r.customers_estimate for r in catalog.approx_distinct_customers_per_month(spark, sf_small).collect()}
    assert set(got) == {m for m, _ in exact}
    for month, n in exact:
        assert abs(got[month] - n) <= 0.05 * n


def test_distinct_reviewers_exact_when_small(spark, sf_small, con):
    _, exact = run_duck(con, "SELECT product_id, count(DISTINCT customer_id) FROM reviews GROUP BY 1")
    got = {r.product_id: r.reviewers_estimate
           for r in catalog.approx_distinct_reviewers_per_product(spark, sf_small).collect()}
    assert set(got) == {p for p, _ in exact}
    for product, n in exact:
        if n < 100:
            assert got[product] == n
        else:
            assert abs(got[product] - n) <= 0.05 * n


def test_order_value_quantiles_within_rank_error(spark, sf_small, con):
    _, rows = run_duck(con, CUR_VALID)
    values = [r[0] for r in rows]
    n = len(values)
    for r in catalog.approx_order_value_quantiles(spark, sf_small).collect():
        exact_rank = math.ceil(r.quantile * n)
        exact = values[exact_rank - 1]
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n
        assert abs(r.value - exact) <= 0.05 * exact


def test_top_products_are_the_exact_heavy_hitters(spark, sf_small, con):
    _, rows = run_duck(con, """
        SELECT product_id, count(*) FROM order_items WHERE product_id IS NOT NULL GROUP BY 1
        HAVING count(*) >= 0.01 * (SELECT count(*) FROM order_items)""")
    got = {r.product_id: r.lines_estimate for r in catalog.approx_top_products(spark, sf_small).collect()}
    assert got == {p: float(n) for p, n in rows}


def _union_find(pairs, ids):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {i: find(i) for i in ids}


def test_identity_groups_match_union_find(spark, odd_dir):
    customers = spark.read.parquet(f"{odd_dir}/customers.parquet").select("customer_id", "email", "phone").distinct()
    rows = customers.collect()
    ids = {r.customer_id for r in rows}
    by_contact = {}
    for r in rows:
        if r.email is not None:
            by_contact.setdefault(("e", r.email.strip().lower()), []).append(r.customer_id)
        if r.phone is not None:
            by_contact.setdefault(("p", r.phone), []).append(r.customer_id)
    pairs = [(members[0], m) for members in by_contact.values() for m in members[1:]]
    expected = _union_find(pairs, ids)
    got = {r.customer_id: r.group_id for r in catalog.customer_identity_resolution(spark, odd_dir).collect()}
    assert got == expected


def test_classifier_accuracy_and_case_invariance(spark, sf_small):
    from shoplens.operators import ml
    reviews = spark.read.parquet(f"{sf_small}/reviews.parquet")
    plain = ml.review_rating_classifier(reviews)
    accuracy = plain.agg(F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()[0]
    assert accuracy >= 0.8
    shouted = reviews.withColumn("review_text", F.when(F.pmod("review_id", F.lit(5)) == 0, F.upper("review_text"))
                                 .otherwise(F.col("review_text")))
    a = {r.review_id: r.predicted for r in plain.collect()}
    b = {r.review_id: r.predicted for r in ml.review_rating_classifier(shouted).collect()}
    assert a == b
