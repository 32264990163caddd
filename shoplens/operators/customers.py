"""Customer analytics: profiles, segments, distributions and identities.

Per-customer figures come from partial aggregation by ``customer_id``, so one
reseller holding a large share of orders stays one row per task before the
shuffle. Orderings over all customers use ``ranking.with_position`` (range
partitioned), never a single-partition window. Per-customer sequences are
numbered the same way and matched to their predecessor by a key join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import as_date, strict_date
from shoplens.functions.money import MONEY_SUM, mean_half_up, money_sum
from shoplens.functions.status import is_cancelled
from shoplens.functions.text import full_name, normalized_key
from shoplens.operators.analyses import RATING, customer_spend, top_customers
from shoplens.operators.prepare import (current_orders, customers_once, dated_current_orders,
                                        reviews_once)
from shoplens.operators.ranking import with_even_groups, with_position
from shoplens.session import checkpoint_root


def customer_lifetime_summary(customers: DataFrame, orders: DataFrame,
                              reviews: DataFrame) -> DataFrame:
    """One profile row per customer: orders, spend, first/last order day, reviews, rating."""
    cur = current_orders(orders, "customer_id", "order_date", "total_amount") \
        .withColumn("day", strict_date("order_date"))
    bought = cur.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders_count"),
        money_sum("total_amount").alias("total_spent"),
        F.min("day").alias("first_order_date"), F.max("day").alias("last_order_date"))
    reviewed = reviews_once(reviews, "customer_id", "rating").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("reviews_count"),
        mean_half_up(F.col("rating"), 2, RATING).alias("average_rating"))
    return (customers.select("customer_id").distinct()
            .join(bought, "customer_id", "left")
            .join(reviewed, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("orders_count", F.lit(0)).cast("bigint").alias("orders_count"),
                    F.coalesce("total_spent", F.lit(0).cast(MONEY_SUM)).alias("total_spent"),
                    "first_order_date", "last_order_date",
                    F.coalesce("reviews_count", F.lit(0)).cast("bigint").alias("reviews_count"),
                    "average_rating"))


def revenue_by_state(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """All-time revenue, orders and buying customers per customer state (null is a group)."""
    per_customer = current_orders(orders, "customer_id", "total_amount").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), money_sum("total_amount").alias("spent"))
    return (per_customer.join(customers_once(customers, "state"), "customer_id")
            .groupBy("state")
            .agg(F.sum("n").cast("bigint").alias("orders_count"),
                 F.count(F.lit(1)).alias("customers_count"),
                 F.sum("spent").cast(MONEY_SUM).alias("total_revenue"))
            .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("state").asc_nulls_first()))


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Registered customers that no order row names, whatever its version or status."""
    return (customers_once(customers, "first_name", "last_name", "email", "registration_date")
            .join(orders.select("customer_id").distinct(), "customer_id", "left_anti")
            .select("customer_id", full_name().alias("customer_name"), "email",
                    "registration_date"))


def orders_per_customer_distribution(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """How many registered customers placed each number of distinct orders (0 included)."""
    counts = (orders.select("customer_id", "order_id").distinct()
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")))
    return (customers.select("customer_id").distinct()
            .join(counts, "customer_id", "left")
            .groupBy(F.coalesce("n", F.lit(0)).cast("bigint").alias("n_orders"))
            .agg(F.count(F.lit(1)).alias("customers"))
            .orderBy("n_orders"))


def top_customers_net(customers: DataFrame, orders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest lifetime spenders over orders that are not cancelled."""
    kept = (current_orders(orders, "customer_id", "total_amount", "status")
            .where(~is_cancelled("status")))
    return top_customers(customers, kept, n, current=True)


def customer_spend_deciles(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Ten near-equal groups of ordering customers by lifetime spend, decile 1 highest."""
    order = [F.col("total_spent").desc_nulls_last(), F.col("customer_id").asc()]
    return (with_even_groups(customer_spend(customers, orders), order, 10, "decile")
            .select("customer_id", "total_spent", "orders_count", "decile"))


def revenue_concentration(customers: DataFrame, orders: DataFrame,
                          percents: tuple[int, ...] = (1, 10, 20)) -> DataFrame:
    """Share of lifetime revenue earned by the top 1, 10 and 20 percent of customers.

    Customers are numbered by spend (range partitioned); one aggregate then sums
    the leading ``ceil(N * p / 100)`` positions for every ``p`` at once.
    """
    totals = customer_spend(customers, orders).withColumn(
        "total_spent", F.coalesce("total_spent", F.lit(0).cast(MONEY_SUM)))
    ranked = with_position(totals, [F.col("total_spent").desc(), F.col("customer_id").asc()],
                           "position")
    n = totals.agg(F.count(F.lit(1))).scalar()

    def top_size(p: int):
        return F.ceil(n * p / 100).cast("bigint")

    sums = ranked.agg(
        F.sum("total_spent").alias("_grand"),
        *[F.sum(F.when(F.col("position") < top_size(p), F.col("total_spent"))).alias(f"_top{p}")
          for p in percents])
    rows = []
    for p in percents:
        revenue = F.coalesce(F.col(f"_top{p}"), F.lit(0)).cast(MONEY_SUM)
        share = F.when(F.coalesce(F.col("_grand"), F.lit(0)) != 0,
                       revenue.cast("double") / F.col("_grand").cast("double"))
        rows.append(F.struct(F.lit(p).alias("top_percent"), top_size(p).alias("customers_in_top"),
                             revenue.alias("revenue_in_top"), share.alias("revenue_share")))
    return sums.select(F.inline(F.array(*rows))).orderBy("top_percent")


def rfm_segments(customers: DataFrame, orders: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Recency, frequency and spend of each ordering customer, each scored 1-5 by quintile."""
    day = as_date(as_of)
    dated = (dated_current_orders(orders, "customer_id", "total_amount")
             .where(F.col("day") <= F.lit(day))
             .join(customers.select("customer_id"), "customer_id", "left_semi"))
    base = dated.groupBy("customer_id").agg(
        F.datediff(F.lit(day), F.max("day")).cast("int").alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(money_sum("total_amount"), F.lit(0).cast(MONEY_SUM)).alias("monetary"))
    # Three orderings read the same per-customer table: store it once in the
    # shared checkpoint folder instead of recomputing it from the orders.
    checkpoint_root(customers.sparkSession)
    base = base.checkpoint()
    scored = with_even_groups(base, [F.col("recency_days").desc(), F.col("customer_id")], 5, "r_score")
    scored = with_even_groups(scored, [F.col("frequency").asc(), F.col("customer_id")], 5, "f_score")
    scored = with_even_groups(scored, [F.col("monetary").asc(), F.col("customer_id")], 5, "m_score")
    return scored.select("customer_id", "recency_days", "frequency", "monetary",
                         "r_score", "f_score", "m_score")


def days_to_first_order(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Days from registration to the first validly dated order (negative if it came first)."""
    people = (customers_once(customers, "registration_date")
              .withColumn("registration_date", strict_date("registration_date"))
              .where(F.col("registration_date").isNotNull()))
    first = (dated_current_orders(orders, "customer_id")
             .groupBy("customer_id").agg(F.min("day").alias("first_order_date")))
    return (people.join(first, "customer_id")
            .select("customer_id", "registration_date", "first_order_date",
                    F.datediff("first_order_date", "registration_date").cast("int").alias("days")))


def customer_order_intervals(orders: DataFrame) -> DataFrame:
    """Days between each order and the same customer's previous order.

    Orders are numbered in (customer, day, order id) order over range partitions,
    so a customer with a large share of orders is split across tasks; each order
    then meets its predecessor by joining on position - 1.
    """
    dated = dated_current_orders(orders, "customer_id")
    seq = with_position(dated, [F.col("customer_id").asc_nulls_first(), F.col("day"),
                                F.col("order_id")], "pos")
    prev = seq.select((F.col("pos") + 1).alias("pos"), F.col("customer_id").alias("prev_customer"),
                      F.col("order_id").alias("previous_order_id"), F.col("day").alias("prev_day"))
    return (seq.join(prev, "pos")
            .where(F.col("customer_id").eqNullSafe(F.col("prev_customer")))
            .select("customer_id", "order_id", F.col("day").alias("order_date"),
                    "previous_order_id",
                    F.datediff("day", "prev_day").cast("int").alias("days_since_previous")))


def email_duplicates_normalized(customers: DataFrame) -> DataFrame:
    """Groups of customers whose emails match after trimming and lower-casing."""
    keyed = (customers.select("customer_id", normalized_key("email").alias("email_key"))
             .where(F.col("email_key").isNotNull()).distinct())
    return (keyed.groupBy("email_key")
            .agg(F.count(F.lit(1)).alias("n_customers"),
                 F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
            .where(F.col("n_customers") >= 2))
