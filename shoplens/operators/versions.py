"""Order history: versions of an order, restated months, and what was known at a moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import month_text, strict_date
from shoplens.functions.money import MONEY_SUM, cents
from shoplens.functions.status import canonical_status
from shoplens.operators.orders import DAY_MICROS, load_day
from shoplens.operators.prepare import reviews_once, unique_rows

VERSIONED = ("customer_id", "order_date", "total_amount", "status", "shipping_address")


def order_version_history(orders: DataFrame) -> DataFrame:
    """Every version of every order with the span in which it was valid and what it changed.

    A version holds from its load up to the next one's; the last has no end. An order
    sent again without a change is a version too, with no changed columns.
    """
    of_order = Window.partitionBy("order_id").orderBy("loaded_at")
    rows = unique_rows(orders.select("order_id", "loaded_at", *VERSIONED), ["order_id", "loaded_at"])
    spans = (rows.withColumn("version", F.row_number().over(of_order))
             .withColumn("valid_to", F.lead("loaded_at").over(of_order))
             .withColumn("before", F.lag(F.struct(*VERSIONED)).over(of_order)))
    changed = F.array_compact(F.array(*[
        F.when(F.col("before").isNotNull() & ~F.col(c).eqNullSafe(F.col("before")[c]), F.lit(c)) for c in VERSIONED]))
    return spans.select("order_id", "version", F.col("loaded_at").alias("valid_from"), "valid_to", *VERSIONED,
                        changed.alias("changed_columns"))


def revenue_restatements(orders: DataFrame) -> DataFrame:
    """How each sales month's figures stood and changed at the end of later load months.

    Each load month keeps an order's newest row, which adds to its sales month and takes
    back what the row known before had added. Only the sums per pair of months, a table
    of calendar size, are added up over time.
    """
    known = (orders.groupBy("order_id", month_text(load_day()).alias("known_at"))
             .agg(F.max_by(F.struct("order_date", "total_amount"), "loaded_at").alias("row"))
             .select("order_id", "known_at", F.struct(
                 month_text(strict_date("row.order_date")).alias("month"),
                 F.coalesce(cents("row.total_amount"), F.lit(0)).alias("amount")).alias("now")))
    before = F.lag("now").over(Window.partitionBy("order_id").orderBy("known_at"))
    signed = F.array(F.struct("now.month", "now.amount", F.lit(1).alias("orders")),
                     F.struct("before.month", (-F.col("before.amount")).alias("amount"), F.lit(-1).alias("orders")))
    changes = (known.withColumn("before", before).select("known_at", F.inline(signed)).where("month is not null")
               .groupBy("month", "known_at")
               .agg(F.sum("amount").cast(MONEY_SUM).alias("revenue_change"), F.sum("orders").alias("orders_change"))
               .where("revenue_change <> 0 or orders_change <> 0"))
    so_far = Window.partitionBy("month").orderBy("known_at")
    return changes.select("month", "known_at", F.sum("revenue_change").over(so_far).cast(MONEY_SUM).alias("total_revenue"),
                          F.sum("orders_change").over(so_far).alias("orders_count"), "revenue_change", "orders_change")


def last_order_at_review(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Each review with the order row of its author that was loaded last by the end of its day.

    Reviews and order rows are lined up in time and the last order is carried forward, so
    nothing is compared pair by pair. It is carried within a month first and from month to
    month after that, so a customer with very many orders is spread over several tasks.
    """
    dated = reviews_once(reviews, "customer_id", "rating", "review_date").withColumn("day", strict_date("review_date"))
    last_micro = (F.unix_date("day").cast("long") + 1) * DAY_MICROS - 1
    heard = F.struct(F.col("loaded_at").alias("loaded_at"), F.col("order_id").alias("order_id"), canonical_status("status").alias("status"))
    asked = dated.where("day is not null").select("customer_id", last_micro.alias("at"), F.lit(None).cast("struct<loaded_at: timestamp, order_id: long, status: string>").alias("heard"), "review_id")
    known = orders.select("customer_id", F.unix_micros("loaded_at").alias("at"), heard.alias("heard"), F.lit(None).cast("long").alias("review_id"))
    rows = asked.unionByName(known).withColumn("month", F.date_trunc("month", F.timestamp_micros("at")))

    order = Window.partitionBy("customer_id", "month").orderBy("at", F.col("heard").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    within = rows.withColumn("heard", F.last("heard", ignorenulls=True).over(order)).where("review_id is not null")
    months = rows.groupBy("customer_id", "month").agg(F.max("heard").alias("heard"))
    before = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = months.withColumn("carried", F.last("heard", ignorenulls=True).over(before)).drop("heard")
    found = within.join(carried, ["customer_id", "month"]).select("review_id", F.coalesce("heard", "carried").alias("heard"))
    return dated.join(found, "review_id", "left").select(
        "review_id", "customer_id", "rating", "heard.order_id", "heard.loaded_at", "heard.status")
