"""Report figures composed on the analyses: KPIs, headlines, trend and leaderboards.

Single figures are taken from one-row aggregates through scalar subqueries, so
no result is collected and no join multiplies rows. Leaderboards number rows
that are already limited (at most ``n``) or grouped by category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.money import MONEY_SUM, count_decimal, currency_text, ratio_half_up


def _first_row(df: DataFrame, order: list[Column]) -> Column:
    """Scalar: the first row of ``df`` in ``order`` as a struct (null when ``df`` is empty).

    One subquery per source, whatever number of its fields the caller reads.
    """
    return df.orderBy(*order).limit(1).select(F.struct(*df.columns)).scalar()


def top_customer_order() -> list[Column]:
    return [F.col("total_spent").desc_nulls_last(), F.col("customer_id").asc()]


def product_order() -> list[Column]:
    return [F.col("total_revenue").desc(), F.col("product_id").asc()]


def reviewer_order() -> list[Column]:
    return [F.col("reviews_count").desc(), F.col("average_rating").desc_nulls_last(),
            F.col("customer_id").asc()]


def executive_kpis(monthly: DataFrame, top: DataFrame, performance: DataFrame,
                   customers: DataFrame) -> DataFrame:
    """One row: trailing-window revenue and orders, their ratio, customers and leaders.

    ``monthly`` is a trailing-window monthly_sales, so this revenue is not the
    all-time total. total_customers counts customers rows as exported, repeats
    included. A missing leader gives ``'N/A'``.
    """
    spark = monthly.sparkSession
    sums = monthly.agg(F.struct(F.sum("total_revenue").alias("r"), F.sum("orders_count").alias("n"))).scalar()
    revenue = F.coalesce(sums.getField("r"), F.lit(0)).cast(MONEY_SUM)
    orders = F.coalesce(sums.getField("n"), F.lit(0)).cast("bigint")
    aov = F.when(orders == 0, F.lit(0).cast(MONEY_SUM)).otherwise(
        ratio_half_up(revenue, count_decimal(orders), 2, MONEY_SUM))
    n_customers = customers.agg(F.count(F.lit(1))).scalar()
    top1 = _first_row(top, top_customer_order())
    best = _first_row(performance, product_order())
    return spark.range(1).select(
        revenue.alias("total_revenue"), orders.alias("total_orders"),
        aov.alias("average_order_value"), n_customers.cast("bigint").alias("total_customers"),
        F.when(top1.isNull(), F.lit("N/A")).otherwise(top1.getField("customer_name")).alias("top_customer_name"),
        F.when(best.isNull(), F.lit("N/A")).otherwise(best.getField("product_name")).alias("best_product_name"))


def headline_insights(total: DataFrame, top: DataFrame, performance: DataFrame,
                      monthly: DataFrame) -> DataFrame:
    """One row of headline facts; a part whose result is empty is null.

    All-time revenue, the top customer's name, spend and orders, the best
    product's name, revenue and units (as reported), and the latest month of the
    trailing window with its revenue and orders.
    """
    spark = total.sparkSession
    top1 = _first_row(top, top_customer_order())
    best = _first_row(performance, product_order())
    last = _first_row(monthly, [F.col("month").desc()])
    return spark.range(1).select(
        total.select("total_revenue").scalar().alias("total_revenue"),
        top1.getField("customer_name").alias("top_customer_name"),
        top1.getField("total_spent").alias("top_customer_spent"),
        top1.getField("orders_count").alias("top_customer_orders"),
        best.getField("product_name").alias("best_product_name"),
        best.getField("total_revenue").alias("best_product_revenue"),
        best.getField("units_sold").alias("best_product_units"),
        last.getField("month").alias("latest_month"),
        last.getField("total_revenue").alias("latest_month_revenue"),
        last.getField("orders_count").alias("latest_month_orders"))


def customer_satisfaction(reviewers: DataFrame) -> DataFrame:
    """One row of review totals from customer_reviews, or none when it is empty.

    average_rating is the review-weighted mean of the reviewers' rounded means,
    rounded half-up to two places, as the report has always shown it.
    """
    spark = reviewers.sparkSession
    totals = reviewers.agg(F.struct(
        F.sum("reviews_count").alias("total"),
        F.sum(F.when(F.col("average_rating").isNotNull(),
                     F.col("average_rating") * F.col("reviews_count"))).alias("weighted"))).scalar()
    total = totals.getField("total")
    mean = ratio_half_up(totals.getField("weighted"), count_decimal(total), 2, "decimal(4,2)")
    first = _first_row(reviewers, reviewer_order())
    return (spark.range(1).select(
        total.cast("bigint").alias("total_reviews"), mean.alias("average_rating"),
        first.getField("customer_name").alias("top_reviewer_name"),
        first.getField("reviews_count").alias("top_reviewer_reviews"))
        .where(F.col("total_reviews").isNotNull()))


def monthly_trend(monthly: DataFrame, width: int = 40) -> DataFrame:
    """Monthly revenue as a text bar scaled to the peak month, with a currency label.

    bar_length = max(1, floor(revenue / peak * width)); no rows when there is no
    month or the peak is not positive.
    """
    peak = monthly.agg(F.max("total_revenue")).scalar()
    length = F.greatest(F.lit(1), F.floor(F.col("total_revenue") / peak * width)).cast("int")
    length = F.when(F.col("total_revenue").isNotNull(), length)
    return (monthly.where(peak > 0)
            .select("month", "total_revenue", "orders_count", length.alias("bar_length"))
            .withColumn("bar", F.repeat(F.lit("#"), F.col("bar_length")))
            .withColumn("revenue_label", currency_text("total_revenue"))
            .orderBy("month"))


def _numbered(df: DataFrame, order: list[Column], n: int | None) -> DataFrame:
    """Rows of ``df`` in ``order``, at most ``n``, with a 1-based ``position``.

    The window runs over the limited (or grouped) rows only.
    """
    rows = df.orderBy(*order).limit(n) if n is not None else df
    return rows.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def leaderboard_customers(top: DataFrame, n: int = 5) -> DataFrame:
    """Report table of the ``n`` highest spenders, spend as currency text."""
    return (_numbered(top, top_customer_order(), n)
            .select("position", "customer_id", F.col("customer_name").alias("customer"), "email",
                    F.col("orders_count").alias("orders"),
                    currency_text("total_spent").alias("total_spent"))
            .orderBy("position"))


def leaderboard_products(performance: DataFrame, n: int = 5) -> DataFrame:
    """Report table of the ``n`` best products by reported revenue, revenue as currency text."""
    return (_numbered(performance, product_order(), n)
            .select("position", "product_id", F.col("product_name").alias("product"), "category",
                    currency_text("total_revenue").alias("total_revenue"), "units_sold",
                    "average_rating")
            .orderBy("position"))


def leaderboard_categories(categories: DataFrame) -> DataFrame:
    """Report table of every selling category, money as currency text."""
    order = [F.col("total_revenue").desc(), F.col("category").asc_nulls_first()]
    return (_numbered(categories, order, None)
            .select("position", "category", currency_text("total_revenue").alias("total_revenue"),
                    F.col("orders_count").alias("orders"),
                    currency_text("average_order_value").alias("average_order_value"))
            .orderBy("position"))


def leaderboard_reviewers(reviewers: DataFrame, n: int = 10) -> DataFrame:
    """Report table of the ``n`` most active reviewers."""
    return (_numbered(reviewers, reviewer_order(), n)
            .select("position", "customer_id", "customer_name", "reviews_count",
                    "products_reviewed", "average_rating")
            .orderBy("position"))
