"""Order batches merged into stored tables.

A batch is the set of order rows loaded on one UTC day. A daily job merges one; the jobs
below replay a whole history, a quarter at a time, each with its days in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.dates import month_text, strict_date
from shoplens.functions.money import MONEY_SUM, cents
from shoplens.operators import orders as O
from shoplens.sources.keyed_store import KeyedStore
from shoplens.session import MISSING, new_work_dir


def order_store(spark: SparkSession, store_dir: str) -> KeyedStore:
    """The stored current orders of a folder."""
    return KeyedStore(spark, f"{store_dir}/orders", "order_id", "loaded_at")


def quarterly_batches(spark: SparkSession, orders: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Every load day's newest row per order, in batches of one quarter of load days each.

    The history is written once, divided by quarter, so that no merge reads all of it.
    """
    path = new_work_dir(spark, "order-batches")
    versions = O.batch_versions(orders, *O.ORDER_COLUMNS).select(*O.ORDER_COLUMNS, "load_day")
    quarter = F.year("load_day") * 4 + F.quarter("load_day")
    versions.withColumn("quarter", quarter).write.partitionBy("quarter").parquet(f"{path}/rows")
    batches = spark.read.parquet(f"{path}/rows")
    for row in batches.select("quarter").distinct().orderBy("quarter").collect():
        yield row.quarter, batches.filter(F.col("quarter") == row.quarter).drop("quarter")


def upsert_order_batches(spark: SparkSession, orders: DataFrame, store_dir: str | None = None) -> DataFrame:
    """Merge all batches into the stored orders; per load day, orders inserted, updated and ignored.

    The store is kept under ``<store_dir>/orders``, the counts under ``<store_dir>/upsert_log``.
    """
    store_dir = store_dir or new_work_dir(spark, "upserts")
    store, merged = order_store(spark, store_dir), []
    for quarter, batch in quarterly_batches(spark, orders):
        changes = store.merge(batch, quarter)
        counts = changes.groupBy("load_day").agg(F.count_if(F.col("previous").isNull()).alias("inserted"),
                                                 F.count_if(F.col("previous").isNotNull()).alias("updated"))
        merged.append(f"{store_dir}/merged/quarter={quarter}")
        counts.write.parquet(merged[-1])
    rows = orders.groupBy(O.load_day().alias("load_day")).agg(F.count(F.lit(1)).alias("n_rows"))
    if merged:
        rows = rows.join(spark.read.parquet(*merged), "load_day", "left")
    else:
        rows = rows.withColumns({"inserted": F.lit(0), "updated": F.lit(0)})
    inserted, updated = (F.coalesce(c, F.lit(0)).cast("long") for c in ("inserted", "updated"))
    (rows.select("load_day", inserted.alias("inserted"), updated.alias("updated"), (F.col("n_rows") - inserted - updated).alias("ignored"))
     .write.mode("overwrite").parquet(f"{store_dir}/upsert_log"))
    return spark.read.parquet(f"{store_dir}/upsert_log").orderBy("load_day")


def monthly_effects(changes: DataFrame) -> DataFrame:
    """What changed orders take from and add to the months of their old and new versions.

    Versions without a valid order date count in no month.
    """
    def effect(row: str, sign: int) -> DataFrame:
        amount = cents(f"{row}total_amount")
        return changes.select(month_text(strict_date(f"{row}order_date")).alias("month"), (sign * amount).alias("revenue_change"),
                              F.when(amount.isNotNull(), sign).otherwise(0).alias("amount_orders_change"), F.lit(sign).alias("orders_change"))
    return reduce(DataFrame.unionAll, [effect("", 1), effect("previous.", -1)]).filter("month is not null")


def apply_monthly_changes(spark: SparkSession, store_dir: str, changes: DataFrame, batch_id: int = 0) -> None:
    """Merge signed monthly changes into the stored monthly table, rewriting touched months only.

    The store is partitioned by month; dynamic partition overwrite replaces just
    the months present in ``changes``. A month left without orders keeps a row
    with zero orders, which ``read_monthly`` leaves out. With a ``batch_id``, which must
    grow from batch to batch, months that already hold the batch are left as they are, so
    a merge that was cut short can be repeated.
    """
    path = f"{store_dir}/monthly"
    touched = changes.groupBy("month").agg(
        F.sum("revenue_change").alias("d_revenue"),
        F.sum("amount_orders_change").alias("d_amounts"),
        F.sum("orders_change").alias("d_orders"))
    try:
        current = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in MISSING:
            raise
        current = spark.createDataFrame(
            [], "revenue decimal(28,2), amounts bigint, orders_count bigint, last_batch bigint, month string")
    merged = (touched.join(current, "month", "left")
              .filter(F.lit(batch_id == 0) | F.col("last_batch").isNull() | (F.col("last_batch") < batch_id))
              .select((F.coalesce("revenue", F.lit(0)) + F.coalesce("d_revenue", F.lit(0)))
                      .cast(MONEY_SUM).alias("revenue"),
                      (F.coalesce("amounts", F.lit(0)) + F.col("d_amounts")).cast("bigint").alias("amounts"),
                      (F.coalesce("orders_count", F.lit(0)) + F.col("d_orders")).cast("bigint")
                      .alias("orders_count"),
                      F.lit(batch_id).cast("bigint").alias("last_batch"), "month"))
    staged = new_work_dir(spark, "monthly-staged")
    merged.write.mode("overwrite").parquet(staged)
    (spark.read.parquet(staged).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path))


def read_monthly(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored monthly sales table: month, total_revenue, orders_count."""
    return (spark.read.parquet(f"{store_dir}/monthly")
            .where(F.col("orders_count") > 0)
            .select("month",
                    F.when(F.col("amounts") > 0, F.col("revenue")).cast(MONEY_SUM).alias("total_revenue"),
                    "orders_count")
            .orderBy("month"))


def incremental_monthly_sales(spark: SparkSession, orders: DataFrame, store_dir: str | None = None) -> DataFrame:
    """Monthly sales kept by merging each batch's changes; returns the stored table.

    Each merge into the stored orders tells which versions it replaced; only the months
    of these and of the new versions are rewritten.
    """
    store_dir = store_dir or new_work_dir(spark, "monthly-merge")
    store = order_store(spark, store_dir)
    for quarter, batch in quarterly_batches(spark, orders):
        apply_monthly_changes(spark, store_dir, monthly_effects(store.merge(batch, quarter)), quarter)
    return read_monthly(spark, store_dir)
