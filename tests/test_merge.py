"""Merged histories equal plain merges of one day after another."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shoplens.operators import orders as O
from shoplens.operators import timeseries as TS
from shoplens.plans import merge
from shoplens.session import new_work_dir
from tests import fixture


def _orders(spark):
    # Made-up order rows: re-sent versions on later days, a repeat, a month move and a bad date.
    t0 = dt.datetime(2025, 1, 1, 10)
    rows = [
        (1, 1, "2025-01-01", 10.0, "Pending", None, t0),
        (1, 1, "2025-01-01", 10.0, "Pending", None, t0),
        (2, 2, "2025-01-01", 5.0, "Pending", None, t0 + dt.timedelta(hours=3)),
        (1, 1, "2025-01-01", 10.0, "Shipped", None, t0 + dt.timedelta(days=1)),
        (2, 2, "2025-02-03", 7.5, "Shipped", None, t0 + dt.timedelta(days=1, hours=2)),
        (3, 1, "2025-02-10", None, "Pending", None, t0 + dt.timedelta(days=1, hours=5)),
        (2, 2, "2025-13-40", 7.5, "Delivered", None, t0 + dt.timedelta(days=3)),
        (4, 3, "2025-03-01", 1.25, "Pending", None, t0 + dt.timedelta(days=3, hours=1)),
    ]
    return spark.createDataFrame(rows, fixture.ORDERS)


def test_daily_upserts_match_sequential_merges(spark):
    orders = _orders(spark)
    stored, expected = {}, []
    for day in sorted({r.loaded_at.date() for r in orders.collect()}):
        rows = [r for r in orders.collect() if r.loaded_at.date() == day]
        newest = {r.order_id: r for r in sorted(rows, key=lambda r: r.loaded_at)}
        inserted = sum(key not in stored for key in newest)
        updated = sum(key in stored and row.loaded_at > stored[key].loaded_at for key, row in newest.items())
        expected.append((day, inserted, updated, len(rows) - inserted - updated))
        stored |= newest
    store = new_work_dir(spark, "test-upserts")
    assert [tuple(r) for r in merge.upsert_order_batches(spark, orders, store).collect()] == expected
    current = merge.order_store(spark, store).rows().select(orders.columns)
    assert sorted(current.collect()) == sorted(O.order_current_state(orders).collect()) == sorted(stored.values())


def test_monthly_changes_applied_per_batch_equal_all_time_sales(spark):
    orders = _orders(spark)
    days = sorted(r.d for r in orders.select(O.load_day().alias("d")).distinct().collect())
    folder = new_work_dir(spark, "test-monthly-merge")
    store = merge.order_store(spark, folder)
    for number, day in enumerate(days, start=1):
        changes = merge.monthly_effects(store.merge(orders.where(O.load_day() == F.lit(day)), number))
        for _ in range(2):  # the second time as after a restart
            merge.apply_monthly_changes(spark, folder, changes, number)
    expected = [tuple(r) for r in TS.monthly_sales_all_time(orders).collect()]
    assert [tuple(r) for r in merge.read_monthly(spark, folder).collect()] == expected
    assert [tuple(r) for r in merge.incremental_monthly_sales(spark, orders).collect()] == expected
