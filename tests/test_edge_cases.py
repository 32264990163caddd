"""Analyses, report figures and checks on the hand-made edge-case export."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from shoplens.operators import analyses as A
from shoplens.operators import checks as K
from shoplens.operators import metrics as M
from tests import fixture
from tests.fixture import AS_OF


@pytest.fixture(scope="module")
def t(spark):
    return fixture.tables(spark)


def test_top_customers_tie_and_cancelled_order(t):
    got = [(r.customer_id, r.orders_count, r.total_spent) for r in A.top_customers(t.customers, t.orders).collect()]
    assert got == [(1, 2, D("62.50")), (2, 2, D("62.50"))]


def test_product_performance_inflated_and_true(t):
    perf = A.product_performance(t.products, t.order_items, t.reviews).collect()
    assert [(r.product_id, r.total_revenue, r.units_sold, r.average_rating) for r in perf] == [
        (1, D("90.00"), 9, D("3.67")), (3, D("80.00"), 2, None), (2, D("15.00"), 6, None), (4, D("0.00"), 0, D("3.00"))]
    true = A.product_performance_corrected(t.products, t.order_items, t.reviews).collect()
    assert [(r.product_id, r.total_revenue, r.units_sold) for r in true] == [
        (3, D("80.00"), 2), (1, D("30.00"), 3), (2, D("15.00"), 6), (4, D("0.00"), 0)]


def test_monthly_sales_cutoff_day_gaps_and_future(t):
    got = [tuple(r) for r in A.monthly_sales(t.orders, AS_OF).collect()]
    assert got == [("2024-03", D("40.00"), 1), ("2025-03", D("50.00"), 1), ("2025-04", D("12.50"), 1)]


def test_month_cutoff_rolls_forward_from_leap_day():
    from shoplens.functions.dates import months_before
    import datetime as dt
    assert months_before(dt.date(2024, 2, 29), 12) == dt.date(2023, 3, 1)
    assert months_before(dt.date(2025, 3, 31), 1) == dt.date(2025, 3, 3)
    assert months_before(AS_OF, 12) == dt.date(2024, 3, 15)


def test_category_analysis_null_category(t):
    got = [tuple(r) for r in A.category_analysis(t.order_items, t.products, t.orders).collect()]
    assert got == [(None, D("80.00"), 2, D("40.00")), ("Home", D("30.00"), 2, D("15.00")),
                   ("Office", D("15.00"), 2, D("7.50"))]


def test_customer_reviews_repeat_and_second_key(t):
    got = [(r.customer_id, r.reviews_count, r.products_reviewed, r.average_rating)
           for r in A.customer_reviews(t.customers, t.reviews).collect()]
    assert got == [(1, 2, 1, D("4.50")), (2, 2, 2, D("2.50"))]


def test_total_revenue_all_time(t):
    assert A.total_revenue(t.orders).first().total_revenue == D("125.00")


def test_report_figures(t):
    monthly = A.monthly_sales(t.orders, AS_OF)
    top = A.top_customers(t.customers, t.orders)
    perf = A.product_performance(t.products, t.order_items, t.reviews)
    kpis = M.executive_kpis(monthly, top, perf, t.customers).first()
    assert tuple(kpis) == (D("102.50"), 3, D("34.17"), 3, "Ann Ash", "Lamp")
    sat = M.customer_satisfaction(A.customer_reviews(t.customers, t.reviews)).first()
    assert tuple(sat) == (4, D("3.50"), "Ann Ash", 2)
    assert [r.bar_length for r in M.monthly_trend(monthly).collect()] == [32, 40, 10]
    labels = [r.revenue_label for r in M.monthly_trend(monthly).collect()]
    assert labels == ["$40.00", "$50.00", "$12.50"]


def test_empty_tables(spark):
    empty = fixture.tables(spark, {name: [] for name in fixture.SCHEMAS})
    monthly = A.monthly_sales(empty.orders, AS_OF)
    top = A.top_customers(empty.customers, empty.orders)
    perf = A.product_performance(empty.products, empty.order_items, empty.reviews)
    reviewers = A.customer_reviews(empty.customers, empty.reviews)
    for df in (monthly, top, perf, reviewers, A.category_analysis(empty.order_items, empty.products, empty.orders),
               M.customer_satisfaction(reviewers), M.monthly_trend(monthly)):
        assert df.count() == 0
    assert A.total_revenue(empty.orders).first().total_revenue is None
    assert tuple(M.executive_kpis(monthly, top, perf, empty.customers).first()) == (
        D("0.00"), 0, D("0.00"), 0, "N/A", "N/A")


def _violations(spark, change):
    data = fixture.rows()
    change(data)
    t = fixture.tables(spark, data)
    return {(r.table_name, r.rule, r.column_name, r.value) for r in K.all_violations(t.by_name()).collect()}


def test_clean_fixture_has_no_violations(spark):
    assert _violations(spark, lambda d: None) == set()


def test_planted_faults_are_found(spark):
    def customers_twice(d):
        d["customers"] = d["customers"] * 2
    found = _violations(spark, customers_twice)
    assert ("customers", "primary_key", "customer_id", "1") in found
    assert ("customers", "unique", "email", "ann@example.test") in found

    def null_price(d):
        d["products"][0] = (1, "Lamp", "Home", None, 5, "S1", None)
    assert ("products", "not_null", "price", None) in _violations(spark, null_price)

    def bad_ratings(d):
        d["reviews"] += [(5, 1, 1, 0, None, None), (6, 1, 1, 6, None, None)]
    found = _violations(spark, bad_ratings)
    assert {("reviews", "range", "rating", "0"), ("reviews", "range", "rating", "6")} <= found

    def unknown_customer(d):
        d["shop_orders"].append((5, 99, "2025-01-01", 1.0, "Pending", None, fixture._loaded("2025-01-01")))
    assert ("shop_orders", "foreign_key", "customer_id", "99") in _violations(spark, unknown_customer)

    def impossible_date(d):
        d["shop_orders"][0] = (1, 1, "2025-13-40", 22.50, "Delivered", "1 A St", fixture._loaded("2024-03-14"))
    assert ("shop_orders", "cast", "order_date", "2025-13-40") in _violations(spark, impossible_date)
