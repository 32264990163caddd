"""Monthly series over current, validly dated orders.

A month is the ``YYYY-MM`` text of the order day. Monthly results have one row
per month, so windows over a whole monthly series touch a few hundred rows at
most; neighbouring months are matched by key joins, not by row order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import as_date, month_text, months_before, strict_date
from shoplens.functions.money import MONEY_SUM, cents, money_sum
from shoplens.functions.status import canonical_status, is_cancelled
from shoplens.operators.analyses import monthly_totals
from shoplens.operators.prepare import customers_once, dated_current_orders, lines_once


def monthly_sales_all_time(orders: DataFrame) -> DataFrame:
    """Revenue and orders for every month with validly dated orders, future ones included."""
    return monthly_totals(dated_current_orders(orders, "total_amount"))


def _trailing(orders: DataFrame, as_of: dt.date | str, months: int, *columns: str) -> DataFrame:
    cutoff = months_before(as_date(as_of), months)
    return (dated_current_orders(orders, "total_amount", *columns)
            .where(F.col("day") >= F.lit(cutoff)))


def monthly_sales_by_status(orders: DataFrame, as_of: dt.date | str, months: int = 12) -> DataFrame:
    """Trailing-window revenue and orders per month and canonical status (null if unmatched)."""
    dated = _trailing(orders, as_of, months, "status").withColumn("status", canonical_status("status"))
    return monthly_totals(dated, "status")


def monthly_sales_net(orders: DataFrame, as_of: dt.date | str, months: int = 12) -> DataFrame:
    """Trailing-window monthly revenue and orders without cancelled orders (any spelling)."""
    return monthly_totals(_trailing(orders, as_of, months, "status").where(~is_cancelled("status")))


def _month_start(month: Column) -> Column:
    return F.to_date(F.concat(month, F.lit("-01")), "yyyy-MM-dd")


def _shift_month(month: Column, n: int) -> Column:
    return month_text(F.add_months(_month_start(month), n))


def running_monthly_revenue(monthly: DataFrame) -> DataFrame:
    """Cumulative revenue (null counted as 0) and orders, month by month."""
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    revenue = F.coalesce(F.col("total_revenue"), F.lit(0).cast(MONEY_SUM))
    return (monthly.select("month", "total_revenue", "orders_count",
                           F.sum(revenue).over(w).cast(MONEY_SUM).alias("cumulative_revenue"),
                           F.sum("orders_count").over(w).cast("bigint").alias("cumulative_orders"))
            .orderBy("month"))


def month_over_month_growth(monthly: DataFrame) -> DataFrame:
    """Each month against the calendar month just before it (null when that month is absent)."""
    prev = monthly.select(F.col("month").alias("prev_month"),
                          F.col("total_revenue").alias("previous_revenue"))
    joined = (monthly.withColumn("prev_month", _shift_month(F.col("month"), -1))
              .join(prev, "prev_month", "left"))
    change = (F.col("total_revenue") - F.col("previous_revenue")).cast(MONEY_SUM)
    growth = F.when(F.col("previous_revenue") != 0,
                    F.round(change / F.col("previous_revenue"), 4)).cast("decimal(18,4)")
    return (joined.select("month", "total_revenue", "previous_revenue",
                          change.alias("change"), growth.alias("growth"))
            .orderBy("month"))


def rolling_three_month_revenue(monthly: DataFrame) -> DataFrame:
    """Revenue and orders over each month and the two calendar months before it.

    Every monthly row is sent to the three months it contributes to, summed per
    target month and kept for the months that have a row themselves.
    """
    spread = (monthly.select("month", "total_revenue", "orders_count",
                             F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))).alias("k"))
              .select(month_text(F.add_months(_month_start(F.col("month")), F.col("k")))
                      .alias("month"), "total_revenue", "orders_count"))
    sums = (spread.groupBy("month")
            .agg(F.sum(F.coalesce(F.col("total_revenue"), F.lit(0).cast(MONEY_SUM)))
                 .cast(MONEY_SUM).alias("revenue_3m"),
                 F.sum("orders_count").cast("bigint").alias("orders_3m"),
                 F.count(F.lit(1)).cast("int").alias("months_present")))
    return sums.join(monthly.select("month"), "month", "left_semi").orderBy("month")


def category_monthly_revenue(order_items: DataFrame, products: DataFrame,
                             orders: DataFrame) -> DataFrame:
    """Line revenue, distinct orders and units per stored category and order month."""
    months = dated_current_orders(orders).select("order_id", month_text("day").alias("month"))
    # One row per order and category first: then orders are counted by rows.
    of_order = (lines_once(order_items, "order_id", "product_id", "quantity", "subtotal")
                .join(products.select("product_id", "category"), "product_id")
                .groupBy("order_id", "category")
                .agg(F.sum(cents("subtotal")).alias("revenue"), F.sum("quantity").alias("units")))
    return (of_order.join(months, "order_id")
            .groupBy("category", "month")
            .agg(F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"),
                 F.count(F.lit(1)).alias("orders_count"),
                 F.sum("units").cast("bigint").alias("units"))
            .select("category", "month", "total_revenue", "orders_count", "units")
            .orderBy("month", F.col("category").asc_nulls_first()))


def new_vs_returning_customers(orders: DataFrame) -> DataFrame:
    """Per month: customers ordering for the first time, returning customers, and orders."""
    dated = dated_current_orders(orders, "customer_id").withColumn("month", month_text("day"))
    active = dated.select("customer_id", "month").distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("first_month"))
    people = (active.join(first, "customer_id")
              .groupBy("month")
              .agg(F.count_if(F.col("month") == F.col("first_month")).alias("new_customers"),
                   F.count_if(F.col("month") > F.col("first_month")).alias("returning_customers")))
    counts = dated.groupBy("month").agg(F.count(F.lit(1)).alias("orders_count"))
    return (people.join(counts, "month")
            .select("month", "new_customers", "returning_customers", "orders_count")
            .orderBy("month"))


def cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers of each registration-month cohort ordering at each month offset."""
    people = (customers_once(customers, "registration_date")
              .withColumn("reg", strict_date("registration_date"))
              .where(F.col("reg").isNotNull())
              .select("customer_id", F.trunc("reg", "month").alias("cohort_start")))
    sizes = people.groupBy("cohort_start").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (dated_current_orders(orders, "customer_id")
              .select("customer_id", F.trunc("day", "month").alias("order_month")).distinct())
    offset = F.months_between("order_month", "cohort_start").cast("int")
    counts = (active.join(people, "customer_id")
              .groupBy("cohort_start", offset.alias("offset"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    return (counts.join(sizes, "cohort_start")
            .select(month_text("cohort_start").alias("cohort"), "offset", "cohort_size",
                    "active_customers",
                    (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"))
            .orderBy("cohort", "offset"))


def daily_sales(orders: DataFrame) -> DataFrame:
    """Revenue and orders per order day over validly dated current orders, the grain the
    monthly series roll up from."""
    return (dated_current_orders(orders, "total_amount")
            .groupBy(F.col("day"))
            .agg(money_sum("total_amount").alias("total_revenue"), F.count(F.lit(1)).alias("orders_count"))
            .orderBy("day"))


def repeat_purchase_rate(intervals: DataFrame, orders: DataFrame, days: int = 90) -> DataFrame:
    """Per month: ordering customers, and those ordering again within ``days`` days after an
    order of that month (their next order), with the rate.

    ``intervals`` is customer_order_intervals: each order with its predecessor, so
    a short interval marks the predecessor's month as repeated.
    """
    active = (dated_current_orders(orders, "customer_id")
              .select("customer_id", month_text("day").alias("month")).distinct())
    repeated = (intervals.where(F.col("days_since_previous") <= days)
                .select("customer_id", month_text(F.date_sub("order_date", F.col("days_since_previous")))
                        .alias("month"))
                .distinct().withColumn("_repeat", F.lit(1)))
    return (active.join(repeated, ["customer_id", "month"], "left")
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count("_repeat").alias("repeat_customers"))
            .withColumn("repeat_rate", (F.col("repeat_customers") / F.col("customers")).cast("double"))
            .orderBy("month"))


def monthly_cancellation_rate(orders: DataFrame) -> DataFrame:
    """Per month of validly dated current orders: orders, cancelled orders (any spelling)
    and their share, with the revenue the cancellations represent."""
    dated = dated_current_orders(orders, "total_amount", "status")
    cancelled = is_cancelled("status")
    return (dated.groupBy(month_text("day").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders_count"),
                 F.count_if(cancelled).alias("cancelled_orders"),
                 F.sum(F.when(cancelled, F.col("total_amount").cast("decimal(18,2)")))
                 .cast(MONEY_SUM).alias("cancelled_revenue"))
            .withColumn("cancellation_rate",
                        (F.col("cancelled_orders") / F.col("orders_count")).cast("double"))
            .orderBy("month"))
