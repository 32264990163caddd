"""Expected results, written as SQL, for the queries whose results SQL can state.

Each ``sql/<name>.sql`` file computes query ``<name>`` over views named after the
raw tables (customers, products, shop_orders, order_items, reviews) in DuckDB's
dialect. The tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    return resources.files("shoplens.plans").joinpath("sql", f"{name}.sql").read_text()


def expected_sql_names() -> list[str]:
    folder = resources.files("shoplens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
