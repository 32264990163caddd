"""Generated tables: exact allocation, reproducible draws and sound related tables."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from shoplens.operators import generate as G
from shoplens.plans import generation


def test_allocation_is_exact_and_even(spark):
    rows = G.allocate_lines(spark, 7, 23).orderBy("order_number").collect()
    assert sum(r.n_lines for r in rows) == 23
    assert max(r.n_lines for r in rows) - min(r.n_lines for r in rows) <= 1
    ids = [i for r in rows for i in range(r.first_line_id, r.last_line_id + 1)]
    assert ids == list(range(1, 24))


@pytest.mark.parametrize("lines", [9, 51])
def test_allocation_rejects_impossible_sizes(spark, lines):
    with pytest.raises(ValueError):
        G.allocate_lines(spark, 10, lines)


def test_draws_match_an_independent_hash(spark):
    """The category of product 5 equals the pick computed with hashlib."""
    digest = hashlib.md5(b"42|products|category|5").hexdigest()
    expected = G.CATEGORIES[int(digest[:15], 16) % len(G.CATEGORIES)]
    row = G.generate_products(spark, 10, seed=42).where("product_id = 5").first()
    assert row.category == expected


def test_same_seed_same_rows_whatever_the_split(spark):
    a = G.generate_reviews(spark, 50, 20, 10, seed=7).collect()
    b = G.generate_reviews(spark, 50, 20, 10, seed=7).repartition(5).collect()
    c = G.generate_reviews(spark, 50, 20, 10, seed=8).collect()
    assert sorted(a) == sorted(b)
    assert sorted(a) != sorted(c)


def test_generated_dataset_breaks_no_rule(spark):
    out = generation.generate_dataset(spark, 40, 12, 60, 150, 30, seed=3, as_of=dt.date(2025, 3, 15))
    rows = {r.table_name: (r.row_count, r.rule_breaks) for r in out.collect()}
    assert rows == {"customers": (40, 0), "products": (12, 0), "orders": (60, 0),
                    "order_items": (150, 0), "reviews": (30, 0)}


def test_no_product_repeats_within_an_order(spark):
    products = G.generate_products(spark, 6, seed=1)
    lines = G.generate_order_lines(G.allocate_lines(spark, 20, 100), products, seed=1)
    per_order = lines.groupBy("order_id").agg({"product_id": "count"}).collect()
    distinct = lines.select("order_id", "product_id").distinct().count()
    assert distinct == sum(r[1] for r in per_order) == 100
