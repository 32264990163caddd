"""Positions in a total order without funnelling rows through one task.

``Window.orderBy`` without a partition sorts every row in a single task. Here the
rows are range-partitioned on the sort keys (the bounds are sampled, so one hot
key is split over several partitions by the later keys), sorted within each
partition and numbered locally; per-partition counts, at most one row per
partition, give each partition its offset.

Two range partitionings of the same rows may sample different bounds, so the
numbered rows are written once to the shared checkpoint folder; positions and
offsets both come from there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import stored

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key), so that positions
    are the same in every run.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    tagged = stored(ranged.withColumn("_mid", F.monotonically_increasing_id())
                    .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
                    .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1))
                    .drop("_mid"), "positions")
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so this window and the broadcast stay small.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0))
         - F.col("_n")).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_part", "_local", "_offset"))


def with_even_groups(df: DataFrame, order: Sequence[Column], groups: int, name: str,
                     num_partitions: int | None = None) -> DataFrame:
    """Split rows into ``groups`` groups as evenly as possible in ``order``.

    With N rows, q = N div groups and m = N mod groups, groups 1..m hold q + 1
    rows and the rest q; group 1 takes the first rows.
    """
    ranked = with_position(df, order, "_pos", num_partitions)
    total = df.agg(F.count(F.lit(1))).scalar()
    q = F.floor(total / groups)
    m = total % groups
    cut = m * (q + 1)  # rows in the larger groups
    group = F.when(F.col("_pos") < cut, F.floor(F.col("_pos") / (q + 1)) + 1) \
        .otherwise(m + F.floor((F.col("_pos") - cut) / q) + 1)
    return ranked.withColumn(name, group.cast("int")).drop("_pos")
