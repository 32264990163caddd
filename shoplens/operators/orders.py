"""Order versions: current state, late arrivals, status spellings and daily batches.

The export re-sends an order when its status changes; ``loaded_at`` says when a
row reached the warehouse. Batches are the rows loaded on one UTC day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import month_text, strict_date
from shoplens.functions.money import MONEY_SUM, cents
from shoplens.functions.status import canonical_status
from shoplens.operators.prepare import current_orders

ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "total_amount", "status",
                 "shipping_address", "loaded_at")
DAY_MICROS = 86_400_000_000


def order_current_state(orders: DataFrame) -> DataFrame:
    """Every order as its most recently loaded row, all columns as stored."""
    return current_orders(orders, *ORDER_COLUMNS[1:]).select(*ORDER_COLUMNS)


def late_order_arrivals(orders: DataFrame, max_days: int = 7) -> DataFrame:
    """Orders whose first row arrived more than ``max_days`` whole days after the order day."""
    first = (orders.groupBy("order_id")
             .agg(F.min_by(F.struct("loaded_at", "order_date"), F.col("loaded_at")).alias("_f"))
             .select("order_id", F.col("_f.loaded_at").alias("first_loaded_at"),
                     strict_date(F.col("_f.order_date")).alias("order_date")))
    late = F.floor((F.unix_micros("first_loaded_at")
                    - F.unix_date("order_date").cast("bigint") * DAY_MICROS) / DAY_MICROS).cast("int")
    return (first.where(F.col("order_date").isNotNull())
            .select("order_id", "order_date", "first_loaded_at", late.alias("days_late"))
            .where(F.col("days_late") > max_days))


def status_normalization_report(orders: DataFrame) -> DataFrame:
    """Each stored status spelling with its canonical status and row count (repeats counted)."""
    return (orders.groupBy(F.col("status").alias("stored_status"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("canonical_status", canonical_status("stored_status"))
            .withColumn("is_canonical",
                        F.coalesce(F.col("stored_status") == F.col("canonical_status"), F.lit(False)))
            .select("stored_status", "canonical_status", "n_rows", "is_canonical")
            .orderBy(F.col("canonical_status").asc_nulls_first(),
                     F.col("stored_status").asc_nulls_first()))


def load_day(col: str = "loaded_at"):
    """UTC calendar day of a load timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / DAY_MICROS).cast("int"))


def batch_versions(orders: DataFrame, *columns: str) -> DataFrame:
    """Per load day and order id, the batch's newest row: the version that batch applies."""
    cols = [c for c in columns if c not in ("order_id", "loaded_at")]
    return (orders.withColumn("load_day", load_day())
            .groupBy("load_day", "order_id")
            .agg(F.max_by(F.struct("loaded_at", *cols), F.col("loaded_at")).alias("_v"))
            .select("load_day", "order_id", "_v.*"))
