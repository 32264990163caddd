"""Physical and logical plans keep the properties large tables depend on."""

from __future__ import annotations

import re

import pytest

from shoplens.operators.profile import profile_table
from shoplens.plans import catalog
from tests import fixture

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "AggregateInPandas", "WindowInPandas", "PythonUDF")

ANALYSES = ["top_customers", "product_performance", "monthly_sales", "category_analysis",
            "customer_reviews", "total_revenue", "executive_kpis", "customer_spend_deciles",
            "customer_order_intervals", "verified_purchase_reviews", "review_word_frequencies",
            "all_violations", "category_state_revenue", "cohort_retention", "rfm_segments"]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("name", ANALYSES)
def test_no_python_in_analyses(spark, sf_tiny, name):
    plan = physical(getattr(catalog, name)(spark, sf_tiny))
    assert not any(node in plan for node in PYTHON_NODES)


def test_top_customers_is_a_top_k(spark, sf_tiny):
    assert "TakeOrderedAndProject" in physical(catalog.top_customers(spark, sf_tiny))


def test_scans_read_only_needed_columns(spark, sf_tiny):
    plan = physical(catalog.monthly_sales(spark, sf_tiny))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<order_id:bigint,order_date:string,total_amount:double,loaded_at:timestamp>"]
    plan = physical(catalog.product_performance(spark, sf_tiny))
    assert "description" not in plan and "review_text" not in plan


def test_violations_read_each_table_once_for_row_rules(spark, sf_tiny):
    """Other scans read a single key, email or relationship column."""
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", physical(catalog.all_violations(spark, sf_tiny)))
    assert sum("," in columns for columns in schemas) == 5


def _tree(plan: str) -> list[tuple[int, str]]:
    nodes = []
    for line in plan.splitlines():
        m = re.match(r"^([\s:|+-]*)(\w+)", line)
        if m and m.group(2):
            nodes.append((len(m.group(1)), m.group(2) + line[m.end():]))
    return nodes


def test_product_performance_joins_only_aggregated_sides(spark, sf_tiny):
    """Between every join and a line or review scan there is an aggregate."""
    nodes = _tree(optimized(catalog.product_performance(spark, sf_tiny)))
    checked = 0
    for i, (depth, text) in enumerate(nodes):
        if text.startswith("Relation") and ("order_item_id#" in text or "review_id#" in text):
            checked += 1
            path = []
            for d, t in reversed(nodes[:i]):
                if d < depth:
                    path.append(t)
                    depth = d
            first_join = next(k for k, t in enumerate(path) if t.startswith("Join"))
            assert any(t.startswith("Aggregate") for t in path[:first_join]), path
    assert checked == 2


def test_profiles_join_no_values(spark):
    """A join by column name would send all values of a column to one task."""
    assert "Join" not in physical(profile_table("t", spark.range(9)))


def test_cube_copies_no_rows_of_single_orders(spark, sf_tiny):
    expanded = [line for line in optimized(catalog.sales_cube(spark, sf_tiny)).splitlines() if "Expand" in line]
    assert expanded and not any("order_id#" in line or "customer_id#" in line for line in expanded)


def test_words_are_not_grouped_by_review(spark, sf_tiny):
    assert not re.search(r"Aggregate \[review_id#[^]]*word#", optimized(catalog.review_word_frequencies(spark, sf_tiny)))


def test_monthly_category_orders_are_counted_by_rows(spark, sf_tiny):
    assert "count(distinct" not in optimized(catalog.category_monthly_revenue(spark, sf_tiny))
