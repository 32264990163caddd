"""Cleaning steps every analysis shares: repeats, order versions and dates.

The exports promise that rows sharing a table's key are exact copies
(``customer_id``, ``order_item_id``, ``review_id``, and ``order_id`` with
``loaded_at`` for orders). Removing repeats by key therefore equals removing
exact repeated rows, and lets Catalyst prune every column a query does not use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import strict_date


def unique_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per key; rows sharing the key are copies, so this drops exact repeats."""
    return df.dropDuplicates(list(key))


def customers_once(customers: DataFrame, *columns: str) -> DataFrame:
    """Customers with repeated rows removed, keeping ``customer_id`` and ``columns``."""
    return unique_rows(customers.select("customer_id", *columns), ["customer_id"])


def lines_once(order_items: DataFrame, *columns: str) -> DataFrame:
    """Order lines with repeated rows removed, keeping ``order_item_id`` and ``columns``."""
    return unique_rows(order_items.select("order_item_id", *columns), ["order_item_id"])


def reviews_once(reviews: DataFrame, *columns: str) -> DataFrame:
    """Reviews with repeated rows removed, keeping ``review_id`` and ``columns``."""
    return unique_rows(reviews.select("review_id", *columns), ["review_id"])


def current_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """The latest loaded version of every order: ``order_id`` plus ``columns``.

    One aggregation per ``order_id`` takes each column from the row with the
    greatest ``loaded_at``; rows equal in ``order_id`` and ``loaded_at`` are
    copies, so the columns come from one row. Fixed-width columns are taken with
    one ``max_by`` each, which Spark runs as a hash aggregate with partial
    aggregation before the shuffle; text columns travel together in one struct.
    """
    cols = [c for c in columns if c != "order_id"]
    if not cols:
        return orders.select("order_id").distinct()
    types = dict(orders.dtypes)
    text = [c for c in cols if types.get(c) == "string"]
    fixed = [c for c in cols if c not in text]
    ts = F.col("loaded_at")
    aggs = [F.max_by(c, ts).alias(c) for c in fixed]
    if text:
        aggs.append(F.max_by(F.struct(*text), ts).alias("_text"))
    cur = orders.groupBy("order_id").agg(*aggs)
    if text:
        cur = cur.select("order_id", *fixed, *[F.col("_text")[c].alias(c) for c in text])
    return cur.select("order_id", *cols)


def dated_current_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Current orders whose ``order_date`` is a real ``YYYY-MM-DD`` day, with ``day`` as a date.

    The date is parsed before the aggregation, so the version pick runs on
    fixed-width columns only.
    """
    cols = [c for c in columns if c not in ("order_id", "order_date")]
    parsed = orders.select("order_id", "loaded_at", strict_date("order_date").alias("day"), *cols)
    return (current_orders(parsed, "day", *cols)
            .where(F.col("day").isNotNull())
            .select("order_id", "day", *cols))
