"""The five raw tables of a shop export, one Parquet file or folder each."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Raw table names in load order, parents first.
RAW_TABLES = ("customers", "products", "shop_orders", "order_items", "reviews")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; columns are pruned by the consumer."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@dataclass
class Tables:
    """The raw tables as DataFrames. ``orders`` is the ``shop_orders`` export."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame
    reviews: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "Tables":
        return cls(
            customers=read_table(spark, tables_dir, "customers"),
            products=read_table(spark, tables_dir, "products"),
            orders=read_table(spark, tables_dir, "shop_orders"),
            order_items=read_table(spark, tables_dir, "order_items"),
            reviews=read_table(spark, tables_dir, "reviews"),
        )

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "customers": self.customers,
            "products": self.products,
            "shop_orders": self.orders,
            "order_items": self.order_items,
            "reviews": self.reviews,
        }
