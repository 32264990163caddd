"""The five named sales analyses and the all-time revenue.

* ``top_customers``        highest lifetime spenders.
* ``product_performance``  revenue, units and rating per catalogue product.
* ``monthly_sales``        revenue and orders per month over a trailing window.
* ``category_analysis``    line revenue, orders and revenue per order by category.
* ``customer_reviews``     review activity per reviewing customer.
* ``total_revenue``        all-time revenue over every current order.

Aggregations run before joins, so a hot customer or product is reduced to one
row by partial aggregation before any shuffle or join sees it. Sorts end with
the entity key so ties come out in a fixed order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import as_date, month_text, months_before
from shoplens.functions.money import (MONEY_SUM, count_decimal, mean_half_up, money_sum,
                                      ratio_half_up)
from shoplens.functions.text import full_name
from shoplens.operators.prepare import (current_orders, customers_once, dated_current_orders,
                                        lines_once, reviews_once)

RATING = "decimal(4,2)"


def customer_spend(customers: DataFrame, orders: DataFrame, current: bool = False) -> DataFrame:
    """Lifetime orders and spend per known customer: customer_id, orders_count, total_spent.

    The latest version of each order counts once (``current=True`` when
    ``orders`` already holds one version per order); status is ignored; orders
    naming a customer without a customers row drop out. Only numeric columns
    are touched.
    """
    cur = orders if current else current_orders(orders, "customer_id", "total_amount")
    per_customer = (cur.groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("orders_count"),
                         money_sum("total_amount").alias("total_spent")))
    return per_customer.join(customers.select("customer_id"), "customer_id", "left_semi")


def with_names(ranked: DataFrame, customers: DataFrame, *columns: str) -> DataFrame:
    """Attach customer_name (and ``columns``) to rows keyed by customer_id.

    The ranked rows meet the raw customers rows first and only the joined rows
    are de-duplicated, so wide text columns are handled only for the customers
    being reported and ``ranked`` is evaluated once.
    """
    people = customers.select("customer_id", "first_name", "last_name", *columns)
    return (ranked.join(people, "customer_id")
            .dropDuplicates(["customer_id"])
            .withColumn("customer_name", full_name())
            .drop("first_name", "last_name"))


def customer_totals(customers: DataFrame, orders: DataFrame, current: bool = False) -> DataFrame:
    """customer_spend with customer_name and email:
    customer_id, customer_name, email, orders_count, total_spent."""
    return (with_names(customer_spend(customers, orders, current), customers, "email")
            .select("customer_id", "customer_name", "email", "orders_count", "total_spent"))


def top_customers(customers: DataFrame, orders: DataFrame, n: int = 10, current: bool = False) -> DataFrame:
    """The ``n`` customers with the highest lifetime spend, null spend lowest, ties by id.

    The ranking runs on numbers only; names and emails are looked up for the
    ``n`` winners.
    """
    order = [F.col("total_spent").desc_nulls_last(), F.col("customer_id").asc()]
    top = customer_spend(customers, orders, current).orderBy(*order).limit(n)
    return (with_names(top, customers, "email")
            .select("customer_id", "customer_name", "email", "orders_count", "total_spent")
            .orderBy(*order))


def product_sales(order_items: DataFrame) -> DataFrame:
    """True revenue and units per product_id over unique order lines (order known or not)."""
    return (lines_once(order_items, "product_id", "quantity", "subtotal")
            .where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(money_sum("subtotal").alias("revenue"),
                 F.sum("quantity").cast("bigint").alias("units")))


def product_ratings(reviews: DataFrame) -> DataFrame:
    """Review count and mean stored rating (out-of-range values included) per product_id."""
    return (reviews_once(reviews, "product_id", "rating")
            .groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 mean_half_up(F.col("rating"), 2, RATING).alias("average_rating")))


def product_performance(products: DataFrame, order_items: DataFrame, reviews: DataFrame,
                        inflate: bool = True) -> DataFrame:
    """Revenue, units and mean rating for every catalogue product, best revenue first.

    With ``inflate`` (the reported figures) revenue and units are multiplied by
    ``max(1, review rows of the product)``: the original report joined lines and
    reviews to products before summing, which repeats every line once per review.
    The multiplier reproduces those numbers without building that product.
    ``inflate=False`` gives the true sales.
    """
    sales = product_sales(order_items)
    ratings = product_ratings(reviews)
    base = (products.select("product_id", "product_name", "category")
            .join(sales, "product_id", "left")
            .join(ratings, "product_id", "left"))
    revenue = F.coalesce(F.col("revenue"), F.lit(0).cast(MONEY_SUM))
    units = F.coalesce(F.col("units"), F.lit(0).cast("bigint"))
    if inflate:
        times = F.greatest(F.coalesce(F.col("n_reviews"), F.lit(0)), F.lit(1)).cast("bigint")
        revenue = revenue * times
        units = units * times
    return (base.select("product_id", "product_name", "category",
                        revenue.cast(MONEY_SUM).alias("total_revenue"),
                        units.cast("bigint").alias("units_sold"),
                        "average_rating")
            .orderBy(F.col("total_revenue").desc(), F.col("product_id").asc()))


def product_performance_corrected(products: DataFrame, order_items: DataFrame,
                                  reviews: DataFrame) -> DataFrame:
    """True revenue, units and mean rating per catalogue product (no review multiplier)."""
    return product_performance(products, order_items, reviews, inflate=False)


def monthly_sales(orders: DataFrame, as_of: dt.date | str, months: int = 12) -> DataFrame:
    """Revenue and orders per calendar month for orders dated on or after the cutoff.

    The cutoff is ``as_of`` moved back ``months`` calendar months (rolling
    forward when the day does not exist). Orders after ``as_of`` still count;
    orders without a valid date drop out. Status is ignored.
    """
    cutoff = months_before(as_date(as_of), months)
    return monthly_totals(dated_current_orders(orders, "total_amount")
                          .where(F.col("day") >= F.lit(cutoff)))


def monthly_totals(dated: DataFrame, *keys: str) -> DataFrame:
    """Group dated current orders by month (and ``keys``): revenue and order count."""
    return (dated.groupBy(month_text("day").alias("month"), *keys)
            .agg(money_sum("total_amount").alias("total_revenue"),
                 F.count(F.lit(1)).alias("orders_count"))
            .orderBy("month", *[F.col(k).asc_nulls_first() for k in keys]))


def category_lines(order_items: DataFrame, products: DataFrame, orders: DataFrame,
                   *product_columns: str) -> DataFrame:
    """Unique order lines of known orders and products, with product columns (default category)."""
    known_orders = orders.select("order_id").distinct()
    return (lines_once(order_items, "order_id", "product_id", "quantity", "subtotal")
            .join(known_orders, "order_id", "left_semi")
            .join(products.select("product_id", *(product_columns or ("category",))), "product_id"))


def category_analysis(order_items: DataFrame, products: DataFrame,
                      orders: DataFrame) -> DataFrame:
    """Line revenue, distinct orders and revenue per order for each selling category.

    The category is taken as stored; null is its own group. An order counts once
    in every category it touches, so orders_count is not additive.
    """
    return (category_lines(order_items, products, orders)
            .groupBy("category")
            .agg(money_sum("subtotal").alias("total_revenue"),
                 F.countDistinct("order_id").alias("orders_count"))
            .withColumn("average_order_value",
                        ratio_half_up(F.col("total_revenue"), count_decimal(F.col("orders_count")),
                                      2, MONEY_SUM))
            .orderBy(F.col("total_revenue").desc(), F.col("category").asc_nulls_first()))


def customer_reviews(customers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews, distinct products and mean rating of every known customer with a review."""
    per_customer = (reviews_once(reviews, "customer_id", "product_id", "rating")
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("reviews_count"),
                         F.countDistinct("product_id").alias("products_reviewed"),
                         mean_half_up(F.col("rating"), 2, RATING).alias("average_rating")))
    people = customers_once(customers, "first_name", "last_name")
    return (per_customer.join(people, "customer_id")
            .select("customer_id", full_name().alias("customer_name"), "reviews_count",
                    "products_reviewed", "average_rating")
            .orderBy(F.col("reviews_count").desc(), F.col("average_rating").desc_nulls_last(),
                     F.col("customer_id").asc()))


def total_revenue(orders: DataFrame) -> DataFrame:
    """One row: all-time revenue over the current version of every order."""
    return current_orders(orders, "total_amount").agg(
        money_sum("total_amount").alias("total_revenue"))
