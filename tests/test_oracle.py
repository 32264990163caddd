"""Every query with expected SQL agrees with DuckDB, at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from shoplens.plans import catalog
from shoplens.plans.expected import expected_sql, expected_sql_names
from tests.compare import assert_same, duck

# Queries whose definition fixes the row order of the whole result.
ORDERED = {"top_customers", "ingest_tables", "sql_over_tables", "monthly_cancellation_rate", "supplier_rating_summary", "daily_sales", "repeat_purchase_rate", "category_state_revenue", "leaderboard_products", "monthly_trend", "monthly_sales", "category_analysis", "customer_reviews",
           "monthly_sales_all_time", "running_monthly_revenue", "month_over_month_growth",
           "rolling_three_month_revenue", "monthly_sales_net", "monthly_sales_by_status",
           "leaderboard_customers", "leaderboard_categories", "leaderboard_reviewers",
           "top_customers_net", "revenue_by_state", "supplier_revenue", "price_band_revenue",
           "order_size_distribution", "orders_per_customer_distribution", "cohort_retention",
           "new_vs_returning_customers", "category_monthly_revenue", "category_rating_summary",
           "status_normalization_report"}

NAMES = expected_sql_names()


@pytest.fixture(scope="module")
def duck_small(sf_small):
    return duck(sf_small)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql(spark, sf_small, duck_small, name):
    job = getattr(catalog, name)
    assert_same(job(spark, sf_small), duck_small, expected_sql(name), ordered=name in ORDERED)


@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    job = getattr(catalog, name)
    assert_same(job(spark, odd_dir), duck_odd, expected_sql(name), ordered=name in ORDERED)
