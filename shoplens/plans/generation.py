"""Generating a related synthetic dataset and checking it against the load rules.

Sizes are parameters; the query entry points take them from a set of real
tables so the generated data grows with them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.status import CANONICAL_STATUSES
from shoplens.operators import generate as G
from shoplens.session import new_work_dir

TABLE_NAMES = ("customers", "products", "orders", "order_items", "reviews")


def generate_dataset(spark: SparkSession, n_customers: int, n_products: int, n_orders: int,
                     n_lines: int, n_reviews: int, seed: int = 42,
                     as_of: dt.date = dt.date(2025, 11, 13), out_dir: str | None = None) -> DataFrame:
    """Write five related generated tables and count the rows breaking any stated law.

    Returns one row per table: table_name, row_count, rule_breaks (0 when sound).
    """
    out = out_dir or new_work_dir(spark, "generated")
    G.generate_customers(spark, n_customers, seed, as_of).write.mode("overwrite").parquet(f"{out}/customers")
    G.generate_products(spark, n_products, seed).write.mode("overwrite").parquet(f"{out}/products")
    products = spark.read.parquet(f"{out}/products")
    allocation = G.allocate_lines(spark, n_orders, n_lines)
    G.generate_order_lines(allocation, products, seed).write.mode("overwrite").parquet(f"{out}/order_items")
    lines = spark.read.parquet(f"{out}/order_items")
    G.generate_orders(lines, n_customers, seed, as_of).write.mode("overwrite").parquet(f"{out}/orders")
    (G.generate_reviews(spark, n_reviews, n_customers, n_products, seed, as_of)
     .write.mode("overwrite").parquet(f"{out}/reviews"))
    tables = {name: spark.read.parquet(f"{out}/{name}") for name in TABLE_NAMES}
    return rule_breaks(tables, as_of)


def _breaks(df: DataFrame, name: str, bad) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count"), F.count_if(bad).alias("rule_breaks")) \
        .select(F.lit(name).alias("table_name"), "row_count", "rule_breaks")


def rule_breaks(tables: dict[str, DataFrame], as_of: dt.date) -> DataFrame:
    """Rows of each generated table breaking a key, required value, range, relationship or identity."""
    c, p, o, li, r = (tables[n] for n in TABLE_NAMES)
    low = F.lit(as_of - dt.timedelta(days=730))
    high = F.lit(as_of)

    def dup(df, key):
        counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        return df.join(counts, key).withColumn("_dup", (F.col("_n") > 1) | F.col(key).isNull())

    emails = c.groupBy("email").agg(F.count(F.lit(1)).alias("_emails"))
    cust = dup(c, "customer_id").join(emails, "email", "left")
    cust_bad = (F.col("_dup") | (F.col("_emails") > 1) | F.col("email").isNull()
                | (F.coalesce(F.length("first_name"), F.lit(0)) == 0)
                | (F.coalesce(F.length("last_name"), F.lit(0)) == 0)
                | (F.length("state") != 2) | ~F.col("zip_code").rlike("^[0-9]{5}$")
                | ~F.col("registration_date").between(low, high))
    prod_bad = (F.col("_dup") | F.col("product_name").isNull() | ~F.col("price").between(5, 500)
                | ~F.col("stock_quantity").between(0, 500) | F.col("category").isNull()
                | F.col("supplier").isNull())
    ids_c = c.select(F.col("customer_id").alias("_cid"), F.lit(True).alias("_c_ok"))
    ids_p = p.select(F.col("product_id").alias("_pid"), F.col("price").alias("_price"))
    sums = li.groupBy("order_id").agg(F.sum("subtotal").alias("_lines_total"),
                                      F.count(F.lit(1)).alias("_n_lines"))
    n_lines = sums.agg(F.min("_n_lines").alias("lo"), F.max("_n_lines").alias("hi"))
    spread = n_lines.select((F.col("hi") - F.col("lo")).alias("d")).scalar()
    orders = (dup(o, "order_id").join(ids_c, F.col("customer_id") == F.col("_cid"), "left")
              .join(sums, "order_id", "left"))
    order_bad = (F.col("_dup") | F.col("_c_ok").isNull() | ~F.col("order_date").between(low, high)
                 | ~F.col("status").isin(*CANONICAL_STATUSES) | (F.col("_lines_total") != F.col("total_amount"))
                 | ~F.coalesce(F.col("_n_lines"), F.lit(0)).between(1, 5) | (spread > 1))
    order_ids = o.select(F.col("order_id").alias("_oid"), F.lit(True).alias("_o_ok"))
    lines = (dup(li, "order_item_id").join(ids_p, F.col("product_id") == F.col("_pid"), "left")
             .join(order_ids, F.col("order_id") == F.col("_oid"), "left"))
    line_bad = (F.col("_dup") | F.col("_price").isNull() | F.col("_o_ok").isNull()
                | (F.col("unit_price") != F.col("_price")) | ~F.col("quantity").between(1, 4)
                | (F.col("subtotal") != F.col("unit_price") * F.col("quantity")))
    reviews = (dup(r, "review_id").join(ids_p, F.col("product_id") == F.col("_pid"), "left")
               .join(ids_c, F.col("customer_id") == F.col("_cid"), "left"))
    review_bad = (F.col("_dup") | F.col("_price").isNull() | F.col("_c_ok").isNull()
                  | ~F.col("rating").between(1, 5) | ~F.col("review_date").between(low, high)
                  | ~F.size(F.split("review_text", " ")).between(12, 25))
    parts = [_breaks(cust, "customers", cust_bad), _breaks(dup(p, "product_id"), "products", prod_bad),
             _breaks(orders, "orders", order_bad), _breaks(lines, "order_items", line_bad),
             _breaks(reviews, "reviews", review_bad)]
    return reduce(DataFrame.unionByName, [x.select("table_name", "row_count",
                                                   F.coalesce("rule_breaks", F.lit(0)).cast("bigint")
                                                   .alias("rule_breaks")) for x in parts])
