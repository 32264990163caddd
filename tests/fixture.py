"""A small hand-made shop export covering edge cases the generated tables may not reach.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from shoplens.sources.tables import Tables

AS_OF = dt.date(2025, 3, 15)

CUSTOMERS = "customer_id bigint, first_name string, last_name string, email string, phone string, " \
            "address string, city string, state string, zip_code string, registration_date string"
PRODUCTS = "product_id bigint, product_name string, category string, price double, stock_quantity int, " \
           "supplier string, description string"
ORDERS = "order_id bigint, customer_id bigint, order_date string, total_amount double, status string, " \
         "shipping_address string, loaded_at timestamp"
LINES = "order_item_id bigint, order_id bigint, product_id bigint, quantity int, unit_price double, subtotal double"
REVIEWS = "review_id bigint, product_id bigint, customer_id bigint, rating int, review_text string, review_date string"


def _loaded(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day) + dt.timedelta(days=1, hours=3)


def rows() -> dict[str, list[tuple]]:
    return {
        "customers": [
            (1, "Ann", "Ash", "ann@example.test", None, None, None, None, "00123", "2024-01-02"),
            (2, "Bo", "Birch", "bo@example.test", None, None, None, None, None, "2024-02-03"),
            (3, "Cy", "Cedar", "cy@example.test", None, None, None, None, None, None),
        ],
        "products": [
            (1, "Lamp", "Home", 10.00, 5, "S1", None), (2, "Pen", "Office", 2.50, 100, "S2", None),
            (3, "Rug", None, 40.00, 1, "S1", None), (4, "Vase", "Home", 15.00, 0, None, None),
        ],
        "shop_orders": [
            (1, 1, "2024-03-14", 22.50, "Delivered", "1 A St", _loaded("2024-03-14")),
            (2, 1, "2024-03-15", 40.00, "Cancelled", "1 A St", _loaded("2024-03-15")),
            (3, 2, "2025-03-01", 50.00, "Shipped", "2 B St", _loaded("2025-03-01")),
            (4, 2, "2025-04-02", 12.50, "Pending", "2 B St", _loaded("2025-04-02")),
        ],
        "order_items": [
            (1, 1, 1, 2, 10.00, 20.00), (2, 1, 2, 1, 2.50, 2.50), (3, 2, 3, 1, 40.00, 40.00),
            (4, 3, 1, 1, 10.00, 10.00), (5, 3, 3, 1, 40.00, 40.00), (6, 4, 2, 5, 2.50, 12.50),
        ],
        "reviews": [
            (1, 1, 1, 5, "great", "2024-05-01"), (2, 1, 1, 4, "good", "2024-06-01"),
            (3, 1, 2, 2, "meh", "2024-07-01"), (4, 4, 2, 3, "ok", "2024-08-01"),
        ],
    }


SCHEMAS = {"customers": CUSTOMERS, "products": PRODUCTS, "shop_orders": ORDERS,
           "order_items": LINES, "reviews": REVIEWS}


def tables(spark: SparkSession, data: dict[str, list[tuple]] | None = None) -> Tables:
    data = rows() if data is None else data
    frames = {name: spark.createDataFrame(data[name], SCHEMAS[name]) for name in SCHEMAS}
    return Tables(customers=frames["customers"], products=frames["products"], orders=frames["shop_orders"],
                  order_items=frames["order_items"], reviews=frames["reviews"])
