"""Profiles, the report refresh and the tables that rewriting jobs leave behind."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shoplens.operators.profile import profile_table
from shoplens.plans import catalog, warehouse
from shoplens.session import new_work_dir
from shoplens.sources.tables import Tables


def test_profile_of_odd_values(spark):
    load = dt.datetime(2025, 1, 2, 3, 4, 5, 6)
    rows = [(2**53 + 1, " a", load), (2**53, "", load), (2**53, "  ", None), (None, None, None), (7, "b", None)]
    table = spark.createDataFrame(rows, "id long, name string, loaded_at timestamp")
    found = {r.column_name: r for r in profile_table("t", table).collect()}
    assert tuple(found["id"])[2:7] == (5, 1, 3, None, None) and found["id"].min_number == 7
    assert tuple(found["name"])[2:9] == (5, 1, 4, 2, 1, "", "b")
    assert tuple(found["loaded_at"])[2:5] == (5, 3, 1) and found["loaded_at"].min_time == found["loaded_at"].max_time
    empty = profile_table("t", table.limit(0)).collect()
    assert len(empty) == 3 and all(r.row_count == r.null_count == r.distinct_count == 0 for r in empty)


def test_refresh_twice_gives_the_same(spark, sf_tiny):
    tables, out = Tables.load(spark, sf_tiny), new_work_dir(spark, "test-refresh")
    first = warehouse.refresh_sales_report(spark, tables, catalog.REPORT_DATE, out).collect()
    again = warehouse.refresh_sales_report(spark, tables, catalog.REPORT_DATE, out).collect()
    assert len(first) == 1 and first == again
    assert first[0].accepted_rows == sum(spark.read.parquet(f"{out}/accepted/{n}").count() for n in tables.by_name())


def test_erased_customers_keep_only_their_figures(spark, sf_tiny):
    tables, out = Tables.load(spark, sf_tiny), new_work_dir(spark, "test-erased")
    erased = warehouse.erase_inactive_customers(spark, tables, catalog.REPORT_DATE, 12, out).select("customer_id")
    people, orders = (spark.read.parquet(f"{out}/{n}") for n in ("customers", "shop_orders"))
    assert people.count() == tables.customers.count() and not erased.isEmpty()
    gone = people.join(erased, "customer_id")
    assert gone.where("coalesce(phone, address, city, cast(zip_code as string)) is not null or email not like 'erased-%'").isEmpty()
    assert orders.join(erased, "customer_id").where("shipping_address is not null").isEmpty()
    assert people.join(erased, "customer_id", "left_anti").exceptAll(tables.customers).isEmpty()
    assert orders.drop("shipping_address").exceptAll(tables.orders.drop("shipping_address")).isEmpty()


def test_merged_customers_take_their_orders_along(spark, sf_tiny):
    merged = catalog.merge_duplicate_customers(spark, sf_tiny)
    tables = Tables.load(spark, sf_tiny)
    known = catalog.order_current_state(spark, sf_tiny).join(tables.customers.select("customer_id").distinct(), "customer_id")
    assert merged.agg(F.sum("orders_count")).first()[0] == known.count()


def test_only_spaces_and_empty_text_are_blank(spark):
    # Made-up values.
    table = spark.createDataFrame([("",), ("  ",), ("\n",), (" \n",), (" a",), (None,)], "x string")
    row = profile_table("t", table).first()
    assert (row.row_count, row.null_count, row.blank_count, row.padded_count) == (6, 1, 2, 2)
