"""Review feed stream: each product's review count and mean rating kept current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.sources.keyed_store import KeyedStore


def _store(spark: SparkSession, store_dir: str) -> KeyedStore:
    return KeyedStore(spark, f"{store_dir}/ratings", "product_id", "batch")


def start_product_ratings(stream: DataFrame, store_dir: str, checkpoint_dir: str,
                          available_now: bool = True) -> StreamingQuery:
    """Per product: distinct reviews, sum and count of ratings within 1..5.

    Each micro-batch is merged into the stored reviews by review id, which tells the new
    ones from those seen before. What they add is merged into the stored ratings of their
    products. A micro-batch repeated after a restart changes nothing more.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = KeyedStore(spark, f"{store_dir}/reviews", "review_id", "version")
        new = seen.merge(batch.select("review_id", "product_id", "rating", F.lit(0).alias("version")), batch_id)
        rating = F.when(F.col("rating").between(1, 5), F.col("rating"))
        added = new.groupBy("product_id").agg(
            F.count(F.lit(1)).alias("reviews_count"), F.sum(rating).alias("rating_sum"), F.count(rating).alias("rated_count"))
        added = added.withColumn("batch", F.lit(batch_id))
        ratings = _store(spark, store_dir)
        rows = added if ratings.is_new() else added.unionByName(ratings.rows())
        totals = rows.groupBy("product_id").agg(*(F.sum(c).alias(c) for c in ("reviews_count", "rating_sum", "rated_count")),
                                                F.max("batch").alias("batch"))
        ratings.merge(totals.filter(F.col("batch") == batch_id), batch_id)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def product_ratings_table(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored ratings, one row per product."""
    return _store(spark, store_dir).rows().select(
        "product_id", F.col("reviews_count").cast("bigint"),
        F.coalesce("rating_sum", F.lit(0)).cast("bigint").alias("rating_sum"),
        F.col("rated_count").cast("bigint"),
        F.when(F.col("rated_count") > 0,
               F.round(F.col("rating_sum").cast("decimal(20,0)") / F.col("rated_count").cast("decimal(20,0)"), 2))
        .cast("decimal(3,2)").alias("average_rating"))
