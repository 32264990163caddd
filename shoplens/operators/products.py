"""Product and review analytics.

Line-level joins to the catalogue go through Catalyst's join selection: with
adaptive execution the catalogue side is broadcast only after its measured size
is under the broadcast threshold, and otherwise a sort-merge join has its skewed
partitions (the best seller holds about a tenth of all lines) split by the
adaptive skew-join rule. Where only per-product figures are needed the lines are
aggregated by product first, so the hot product becomes one row before the join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import as_date
from shoplens.functions.money import MONEY_SUM, count_decimal, mean_half_up, money_sum, ratio_half_up
from shoplens.functions.text import normalized_key
from shoplens.operators.analyses import category_lines, product_performance
from shoplens.operators.prepare import (current_orders, customers_once, dated_current_orders,
                                        lines_once, reviews_once)


def product_rating_histogram(reviews: DataFrame) -> DataFrame:
    """Per reviewed product: reviews at each rating 1-5, out-of-range, missing, and mean."""
    r = F.col("rating")
    in_range = r.between(1, 5)
    return (reviews_once(reviews, "product_id", "rating")
            .groupBy("product_id")
            .agg(*[F.count_if(r == k).alias(f"n{k}") for k in range(1, 6)],
                 F.count_if(r.isNotNull() & ~in_range).alias("out_of_range"),
                 F.count_if(r.isNull()).alias("missing"),
                 F.count(F.lit(1)).alias("reviews_count"),
                 mean_half_up(F.when(in_range, r), 2, IN_RANGE_RATING).alias("average_rating")))


def repeat_reviews(reviews: DataFrame) -> DataFrame:
    """Customer and product pairs with two or more distinct reviews, ids and ratings in id order."""
    pairs = (reviews_once(reviews, "customer_id", "product_id", "rating")
             .groupBy("customer_id", "product_id")
             .agg(F.count(F.lit(1)).alias("n_reviews"),
                  F.sort_array(F.collect_list(F.struct("review_id", "rating"))).alias("_r"))
             .where(F.col("n_reviews") >= 2))
    return pairs.select("customer_id", "product_id", "n_reviews",
                        F.col("_r.review_id").alias("review_ids"), F.col("_r.rating").alias("ratings"))


def verified_purchase_reviews(reviews: DataFrame, orders: DataFrame,
                              order_items: DataFrame) -> DataFrame:
    """Each review marked by whether its author ever ordered the reviewed product.

    Purchases are distinct (customer, product) pairs from lines joined to every
    version of their order by order id (an even key); reviews then meet them on
    the pair.
    """
    buyers = orders.select("order_id", "customer_id").distinct()
    bought = (order_items.select("order_id", "product_id").distinct()
              .join(buyers, "order_id")
              .select("customer_id", "product_id").distinct()
              .withColumn("verified", F.lit(True)))
    return (reviews_once(reviews, "customer_id", "product_id")
            .join(bought, ["customer_id", "product_id"], "left")
            .select("review_id", "customer_id", "product_id",
                    F.coalesce("verified", F.lit(False)).alias("verified")))


def order_size_distribution(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """How many orders have each number of unique lines, orders without lines included."""
    ids = orders.select("order_id").distinct()
    counts = lines_once(order_items, "order_id").groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    sizes = ids.join(counts, "order_id", "left").select(F.coalesce("n", F.lit(0)).cast("bigint").alias("n_lines"))
    total = ids.agg(F.count(F.lit(1))).scalar()
    return (sizes.groupBy("n_lines").agg(F.count(F.lit(1)).alias("orders"))
            .withColumn("share", (F.col("orders") / total).cast("double"))
            .orderBy("n_lines"))


def top_products_per_category(performance: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best products by revenue within each stored category.

    ``row_number() <= k`` lets Spark keep only the top ``k`` per category in each
    task before the shuffle.
    """
    w = Window.partitionBy("category").orderBy(F.col("total_revenue").desc(), F.col("product_id"))
    return (performance.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("category", "rank", "product_id", "product_name", "total_revenue", "units_sold"))


def _product_sales(order_items: DataFrame) -> DataFrame:
    """Revenue, units and lines per product, summed before any join with the catalogue."""
    return (lines_once(order_items, "product_id", "quantity", "subtotal").groupBy("product_id")
            .agg(money_sum("subtotal").alias("revenue"), F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("lines")))


def supplier_revenue(products: DataFrame, order_items: DataFrame) -> DataFrame:
    """True line revenue, units, products sold and orders per supplier (null is a group)."""
    suppliers = products.select("product_id", "supplier")
    sales = (_product_sales(order_items).join(suppliers, "product_id").groupBy("supplier")
             .agg(F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"), F.sum("units").cast("bigint").alias("units"),
                  F.count(F.lit(1)).alias("products_sold")))
    ordered = (order_items.select("order_id", "product_id").distinct().join(suppliers, "product_id")
               .groupBy(F.col("supplier").alias("_supplier")).agg(F.countDistinct("order_id").alias("orders_count")))
    return (sales.join(ordered, F.col("supplier").eqNullSafe(F.col("_supplier"))).drop("_supplier")
            .orderBy(F.col("total_revenue").desc(), F.col("supplier").asc_nulls_first()))


def products_never_sold(products: DataFrame, order_items: DataFrame) -> DataFrame:
    """Catalogue products on no order line, with their stock."""
    return (products.select("product_id", "product_name", "category", "stock_quantity")
            .join(order_items.select("product_id").distinct(), "product_id", "left_anti"))


def products_without_reviews(products: DataFrame, order_items: DataFrame,
                             reviews: DataFrame) -> DataFrame:
    """Catalogue products without any review, with their true sales."""
    return (product_performance(products, order_items, reviews, inflate=False)
            .join(reviews.select("product_id").distinct(), "product_id", "left_anti")
            .select("product_id", "product_name", "total_revenue", "units_sold")
            .orderBy(F.col("total_revenue").desc(), F.col("product_id")))


# Means of ratings within 1..5 never exceed 5.00.
IN_RANGE_RATING = "decimal(3,2)"

# Catalogue price bands: upper bounds (exclusive) and labels, lowest first.
PRICE_BANDS = ((25, "under 25"), (100, "25-100"), (250, "100-250"), (None, "250 and over"))


def price_band_revenue(products: DataFrame, order_items: DataFrame) -> DataFrame:
    """True line revenue, units, products and lines by catalogue price band."""
    price = F.col("price").cast("decimal(18,2)")
    band = None
    order = None
    for i, (bound, label) in enumerate(PRICE_BANDS):
        cond = price < bound if bound is not None else price.isNotNull()
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
        order = F.when(cond, F.lit(i)) if order is None else order.when(cond, F.lit(i))
    banded = products.select("product_id", band.alias("price_band"), order.alias("_band_order"))
    return (_product_sales(order_items).join(banded, "product_id")
            .groupBy("price_band", "_band_order")
            .agg(F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"),
                 F.sum("units").cast("bigint").alias("units"),
                 F.count(F.lit(1)).alias("products_sold"),
                 F.sum("lines").alias("lines"))
            .orderBy(F.col("_band_order").asc_nulls_last())
            .drop("_band_order"))


def low_stock_best_sellers(products: DataFrame, order_items: DataFrame, orders: DataFrame,
                           as_of: dt.date | str, days: int = 90) -> DataFrame:
    """Products whose stock is below their units sold in the ``days`` days up to ``as_of``."""
    end = as_date(as_of)
    start = end - dt.timedelta(days=days - 1)
    recent = (dated_current_orders(orders)
              .where(F.col("day").between(F.lit(start), F.lit(end))).select("order_id"))
    units = (lines_once(order_items, "order_id", "product_id", "quantity")
             .join(recent, "order_id", "left_semi")
             .groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("recent_units")))
    return (products.select("product_id", "product_name", "stock_quantity")
            .where(F.col("stock_quantity").isNotNull())
            .join(units, "product_id")
            .where((F.col("recent_units") > 0) & (F.col("stock_quantity") < F.col("recent_units")))
            .orderBy((F.col("recent_units") - F.col("stock_quantity")).desc(), F.col("product_id")))


def category_rating_summary(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Review volume, products reviewed, mean in-range rating and low-rating share per category."""
    r = F.col("rating")
    in_range = r.between(1, 5)
    per_product = (reviews_once(reviews, "product_id", "rating")
                   .groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.sum(F.when(in_range, r)).alias("s"),
                        F.count_if(in_range).alias("rated"),
                        F.count_if(r.between(1, 2)).alias("low")))
    return (per_product.join(products.select("product_id", "category"), "product_id")
            .groupBy("category")
            .agg(F.sum("n").cast("bigint").alias("reviews_count"),
                 F.count(F.lit(1)).alias("products_reviewed"),
                 ratio_half_up(F.sum("s").cast("decimal(20,0)"),
                               F.sum("rated").cast("decimal(20,0)"), 2, IN_RANGE_RATING).alias("average_rating"),
                 F.when(F.sum("rated") > 0, (F.sum("low") / F.sum("rated")).cast("double"))
                 .alias("low_share"))
            .orderBy(F.col("category").asc_nulls_first()))


def category_analysis_normalized(order_items: DataFrame, products: DataFrame,
                                 orders: DataFrame) -> DataFrame:
    """Category revenue and orders with case and surrounding-space variants merged.

    spellings lists the stored category texts merged into each key (empty for null).
    """
    keyed = products.select("product_id", "category", normalized_key("category").alias("category_key"))
    return (category_lines(order_items, keyed, orders, "category", "category_key")
            .groupBy("category_key")
            .agg(money_sum("subtotal").alias("total_revenue"),
                 F.countDistinct("order_id").alias("orders_count"),
                 F.sort_array(F.collect_set("category")).alias("spellings"))
            .select("category_key", "total_revenue", "orders_count",
                    ratio_half_up(F.col("total_revenue"), count_decimal(F.col("orders_count")), 2,
                                  MONEY_SUM).alias("average_order_value"),
                    "spellings")
            .orderBy(F.col("total_revenue").desc(), F.col("category_key").asc_nulls_first()))


def category_state_revenue(order_items: DataFrame, products: DataFrame, orders: DataFrame,
                           customers: DataFrame) -> DataFrame:
    """Line revenue, units and distinct buying customers per product category and customer state.

    Lines of current orders are summed per (customer, category) first, so a
    customer with a large share of orders is one row per task before the join to
    customer states.
    """
    buyers = current_orders(orders, "customer_id")
    per_customer = (lines_once(order_items, "order_id", "product_id", "quantity", "subtotal")
                    .join(buyers, "order_id")
                    .join(products.select("product_id", "category"), "product_id")
                    .groupBy("customer_id", "category")
                    .agg(money_sum("subtotal").alias("revenue"), F.sum("quantity").alias("units")))
    return (per_customer.join(customers_once(customers, "state"), "customer_id")
            .groupBy("category", "state")
            .agg(F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"),
                 F.sum("units").cast("bigint").alias("units"),
                 F.count(F.lit(1)).alias("customers"))
            .orderBy(F.col("category").asc_nulls_first(), F.col("total_revenue").desc(),
                     F.col("state").asc_nulls_first()))


def supplier_rating_summary(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews, products reviewed and mean in-range rating per supplier (null is a group)."""
    r = F.col("rating")
    in_range = r.between(1, 5)
    per_product = (reviews_once(reviews, "product_id", "rating")
                   .groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum(F.when(in_range, r)).alias("s"),
                        F.count_if(in_range).alias("rated")))
    return (per_product.join(products.select("product_id", "supplier"), "product_id")
            .groupBy("supplier")
            .agg(F.sum("n").cast("bigint").alias("reviews_count"),
                 F.count(F.lit(1)).alias("products_reviewed"),
                 ratio_half_up(F.sum("s").cast("decimal(20,0)"), F.sum("rated").cast("decimal(20,0)"),
                               2, IN_RANGE_RATING).alias("average_rating"))
            .orderBy(F.col("supplier").asc_nulls_first()))
