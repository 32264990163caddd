"""Positions and even groups stay right when partitions outgrow the range sampler."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplens.operators.ranking import with_even_groups, with_position


def test_positions_and_deciles_of_many_rows(spark):
    rows = 400_000
    made = spark.range(rows).select("id", F.pmod(F.xxhash64("id"), F.lit(1000)).alias("spend"), F.lit("x").alias("more"))
    order = [F.col("spend").desc(), F.col("id").asc()]
    placed = with_position(made, order, "place").toPandas().sort_values(["spend", "id"], ascending=[False, True])
    assert (placed["place"].to_numpy() == range(rows)).all()
    sizes = with_even_groups(made.limit(rows - 3), order, 10, "decile").groupBy("decile").count().orderBy("decile").collect()
    assert [(r.decile, r["count"]) for r in sizes] == [(d, 40_000 if d <= 7 else 39_999) for d in range(1, 11)]
