"""Jobs that rewrite the shop's tables: a fact table, merged customers, erased personal data, the refresh.

Each writes to a folder the caller names, by default a fresh one under the shared
checkpoint folder, and returns its result from what it stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import month_text, months_before, strict_date
from shoplens.functions.money import MONEY_SUM, cents, money_sum
from shoplens.functions.status import canonical_status
from shoplens.functions.text import normalized_key
from shoplens.operators import analyses as A
from shoplens.operators import metrics as M
from shoplens.operators.orders import order_current_state
from shoplens.operators.prepare import current_orders, customers_once, dated_current_orders, lines_once, unique_rows
from shoplens.plans.export import analyze_and_export
from shoplens.plans.load import quarantine_bad_rows
from shoplens.schemas import LOAD_ORDER
from shoplens.session import new_work_dir
from shoplens.sources.tables import Tables


def _write(table: DataFrame, path: str) -> DataFrame:
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def sales_fact_table(spark: SparkSession, tables: Tables, out_dir: str | None = None) -> DataFrame:
    """Every order line with cleaned attributes of its order, product and customer, stored by order month.

    Lines of unknown orders, products or customers stay, with nulls. Rows are rebalanced
    by month before the write, which splits large months over several files.
    """
    path = f"{out_dir or new_work_dir(spark, 'sales-facts')}/sales_facts"
    orders = current_orders(tables.orders, "customer_id", "order_date", "status").select(
        "order_id", "customer_id", strict_date("order_date").alias("order_date"), canonical_status("status").alias("status"))
    products = tables.products.select("product_id", normalized_key("category").alias("category"), "supplier")
    states = customers_once(tables.customers, "state").withColumnRenamed("state", "customer_state")
    facts = (lines_once(tables.order_items, "order_id", "product_id", "quantity", "unit_price", "subtotal")
             .join(orders, "order_id", "left").join(products, "product_id", "left").join(states, "customer_id", "left")
             .select("order_item_id", "order_id", "product_id", "customer_id", "order_date", "status", "category", "supplier",
                     "customer_state", F.col("quantity").cast("int").alias("quantity"), cents("unit_price").alias("unit_price"),
                     cents("subtotal").alias("revenue")))
    by_month = facts.withColumn("order_month", month_text("order_date"))
    by_month.hint("rebalance", "order_month").write.mode("overwrite").partitionBy("order_month").parquet(path)
    return spark.read.schema(by_month.schema).parquet(path).select(*facts.columns)


def merge_duplicate_customers(spark: SparkSession, tables: Tables, out_dir: str | None = None) -> DataFrame:
    """One record per person registered under one email, with the orders and reviews of all their records.

    Emails match without surrounding space and case. The lowest id stays; a missing phone
    or address is filled from the next record that has one, an address always whole.
    """
    out = out_dir or new_work_dir(spark, "merged-customers")
    own = ("first_name", "last_name", "email", "registration_date")
    place = ("address", "city", "state", "zip_code")
    people = customers_once(tables.customers, *own, "phone", *place).withColumn("email_key", normalized_key("email"))
    lowest = people.where("email_key <> ''").groupBy("email_key").agg(F.min("customer_id").alias("kept"))
    people = people.join(lowest, "email_key", "left").withColumn("kept", F.coalesce("kept", "customer_id"))
    moved = _write(people.where("kept <> customer_id").select("customer_id", "kept"), f"{out}/moved_ids")

    def renamed(rows: DataFrame) -> DataFrame:
        return (rows.join(moved, "customer_id", "left").withColumn("customer_id", F.coalesce("kept", "customer_id"))
                .select(*rows.columns))

    orders = _write(renamed(order_current_state(tables.orders)), f"{out}/shop_orders")
    reviews = _write(renamed(unique_rows(tables.reviews, ["review_id"])), f"{out}/reviews")
    first_with = lambda present, *columns: F.min(F.when(present, F.struct("customer_id", *columns)))
    has_place = F.coalesce(*[F.col(c).cast("string") for c in place]).isNotNull()
    merged = people.groupBy(F.col("kept")).agg(
        F.sort_array(F.collect_list(F.when(F.col("customer_id") != F.col("kept"), F.col("customer_id")))).alias("merged_ids"),
        first_with(F.lit(True), *own).alias("own"), first_with(F.col("phone").isNotNull(), "phone").alias("call"),
        first_with(has_place, *place).alias("place"))
    spent = orders.groupBy("customer_id").agg(F.count("*").alias("orders_count"), money_sum("total_amount").alias("total_spent"))
    written = reviews.groupBy("customer_id").agg(F.count("*").alias("reviews_count"))
    zero = lambda c, kind="bigint": F.coalesce(c, F.lit(0)).cast(kind).alias(c)
    result = (merged.withColumnRenamed("kept", "customer_id").join(spent, "customer_id", "left").join(written, "customer_id", "left")
              .select("customer_id", "merged_ids", "own.first_name", "own.last_name", "own.email", "call.phone",
                      *[f"place.{c}" for c in place], "own.registration_date", zero("orders_count"),
                      zero("total_spent", MONEY_SUM), zero("reviews_count")))
    return _write(result, f"{out}/customers")


def erase_inactive_customers(spark: SparkSession, tables: Tables, as_of: dt.date, months: int = 12,
                             out_dir: str | None = None) -> DataFrame:
    """Write customers and orders without the personal data of customers inactive for ``months`` months.

    Registration, orders and reviews count as activity if validly dated; customers without
    any valid date are kept. Rows, ids and amounts stay, so every sales figure does too.
    Returns the erased customers with their last active day and number of erased addresses.
    """
    out = out_dir or new_work_dir(spark, "erased-customers")
    latest = lambda rows, column: rows.groupBy("customer_id").agg(F.max(strict_date(column)).alias(column))
    active = (latest(tables.customers, "registration_date").join(latest(tables.orders, "order_date"), "customer_id", "left")
              .join(latest(tables.reviews, "review_date"), "customer_id", "left")
              .select("customer_id", F.greatest("registration_date", "order_date", "review_date").alias("last_active")))
    erased = _write(active.where(F.col("last_active") < F.lit(months_before(as_of, months))), f"{out}/erased_ids")
    marks = erased.select("customer_id", F.lit(True).alias("erased"))

    def without(rows: DataFrame, new_values: dict[str, Column]) -> DataFrame:
        return (rows.join(marks, "customer_id", "left")
                .withColumns({c: F.when(F.col("erased"), value).otherwise(F.col(c)) for c, value in new_values.items()})
                .select(*rows.columns))

    nothing = F.lit(None)
    _write(without(tables.customers, {
        "first_name": F.lit("-"), "last_name": F.lit("-"), "email": F.concat(F.lit("erased-"), "customer_id", F.lit("@invalid")),
        "phone": nothing, "address": nothing, "city": nothing, "zip_code": nothing}), f"{out}/customers")
    _write(without(tables.orders, {"shipping_address": nothing}), f"{out}/shop_orders")
    addresses = tables.orders.groupBy("customer_id").agg(F.count("shipping_address").alias("addresses_erased"))
    return (erased.join(addresses, "customer_id", "left")
            .select("customer_id", "last_active", F.coalesce("addresses_erased", F.lit(0)).alias("addresses_erased")))


def refresh_sales_report(spark: SparkSession, tables: Tables, as_of: dt.date, out_dir: str | None = None) -> DataFrame:
    """Raw tables to published figures: quarantine bad rows, export the analyses of the rest, return the header.

    Every output replaces what a run before left in the same folder.
    """
    out = out_dir or new_work_dir(spark, "refresh")
    quarantine_bad_rows(spark, tables, out)
    good = Tables(*(spark.read.parquet(f"{out}/accepted/{name}") for name in LOAD_ORDER))
    analyze_and_export(spark, good, as_of, f"{out}/results")
    header = M.executive_kpis(A.monthly_sales(good.orders, as_of, 12), A.top_customers(good.customers, good.orders),
                              A.product_performance(good.products, good.order_items, good.reviews), good.customers)
    counts = spark.read.parquet(f"{out}/counts")
    total = lambda column: counts.agg(F.sum(column)).scalar().alias(f"{column}_rows")
    return header.select(total("accepted"), total("quarantined"), "*")


#: Levels at which ``sales_cube`` adds up.
CUBE_LEVELS = ("month", "category", "customer_state")


def sales_cube(spark: SparkSession, tables: Tables) -> DataFrame:
    """Revenue, units, orders and buyers for every combination of month, category and customer state.

    Subtotals over any of the three are rows of their own; ``grouped_by`` names the levels
    that a row keeps apart. An order has one month and one customer, a customer one state, so
    their distinct counts add up over these levels. Only over the others are ids counted anew.
    """
    facts = sales_fact_table(spark, tables).withColumn("month", month_text("order_date"))
    sums = facts.groupBy(*CUBE_LEVELS).agg(F.sum("revenue").alias("revenue"), F.sum("quantity").alias("units"))
    parts = [_subtotals(sums, CUBE_LEVELS, ())]
    for column, count, own in (("order_id", "orders_count", ("month", "customer_state")), ("customer_id", "buyers", ("customer_state",))):
        for others in _subsets([level for level in CUBE_LEVELS if level not in own]):
            ids = facts.where(F.col(column).isNotNull()).select(column, *own, *others).distinct()
            parts.append(_subtotals(ids.groupBy(*own, *others).agg(F.count("*").alias(count)), own, others))
    cube = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("without", *CUBE_LEVELS).agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.sum("units").cast("bigint").alias("units"),
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("orders_count", "buyers")))
    kept = [F.when(F.col("without").bitwiseAND(4 >> place) == 0, F.lit(level)) for place, level in enumerate(CUBE_LEVELS)]
    named = F.when(F.col("without") == 7, "all").otherwise(F.concat_ws(",", *kept))
    return cube.select(named.alias("grouped_by"), *CUBE_LEVELS, "revenue", "units", "orders_count", "buyers")


def _subsets(levels: Sequence[str]) -> list[tuple[str, ...]]:
    return [subset for size in range(len(levels) + 1) for subset in combinations(levels, size)]


def _subtotals(sums: DataFrame, over: Sequence[str], kept: Sequence[str]) -> DataFrame:
    """``sums`` added up over every subset of the levels ``over``, always apart by the levels ``kept``."""
    measures = [c for c in sums.columns if c not in CUBE_LEVELS]
    missing = {level: F.lit(None).cast("string") for level in CUBE_LEVELS if level not in sums.columns}
    groups = [[F.col(level) for level in (*subset, *kept)] for subset in _subsets(over)]
    return (sums.withColumns(missing).groupingSets(groups, *CUBE_LEVELS)
            .agg(F.grouping_id().alias("without"), *(F.sum(c).alias(c) for c in measures)))


def active_customers(spark: SparkSession, tables: Tables, out_dir: str | None = None,
                     windows: tuple[int, ...] = (1, 7, 30, 365)) -> DataFrame:
    """Distinct buyers of every order day and of the ``windows`` of days that end with it.

    The distinct buyers of each day are stored. A buyer counts from an order day until the
    window has passed or their next order day takes over, so exact counts are running sums
    of arrivals and departures, and no window is ever recounted.
    """
    path = f"{out_dir or new_work_dir(spark, 'daily-buyers')}/daily_buyers"
    dated_current_orders(tables.orders, "customer_id").select("day", "customer_id").distinct().write.mode("overwrite").parquet(path)
    buyers = spark.read.parquet(path)
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    spans = buyers.withColumn("following", following)
    changes = [spans.select("day", *(F.lit(1).alias(f"buyers_{w}") for w in windows))]
    for window in windows:
        leaves = F.least(F.date_add("day", window), "following")
        changes.append(spans.select(leaves.alias("day"), *(F.lit(-int(w == window)).alias(f"buyers_{w}") for w in windows)))
    daily = reduce(DataFrame.unionAll, changes).groupBy("day").agg(*(F.sum(f"buyers_{w}").alias(f"buyers_{w}") for w in windows))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per day
    counts = daily.select("day", *(F.sum(f"buyers_{w}").over(so_far).alias(f"buyers_{w}") for w in windows))
    return counts.join(buyers.select("day").distinct(), "day", "left_semi").orderBy("day")
