"""Column profiles of raw tables, to read before a load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _kind(data_type: T.DataType) -> str:
    if isinstance(data_type, T.NumericType):
        return "number"
    return "time" if isinstance(data_type, T.TimestampType) else "text"


def profile_table(name: str, table: DataFrame) -> DataFrame:
    """Rows, nulls, distinct values and range of each column; for text also blank and padded values.

    Each column is read on its own and its equal values are counted first, so a frequent
    value is one row per task, no task holds more than one column's values of its part of
    the table, and all measures are plain sums and ranges over distinct values.
    """
    return reduce(DataFrame.unionByName, [_profile_column(name, table, f.name, _kind(f.dataType)) for f in table.schema.fields])


def _profile_column(name: str, table: DataFrame, column: str, kind: str) -> DataFrame:
    exact = F.unix_micros(column) if kind == "time" else F.col(column)
    counted = table.select(exact.cast("string").alias("value")).groupBy("value").agg(F.count("*").alias("n"))
    value, blank = F.col("value"), F.col("value").rlike(r"\A *\z")
    padded = ~blank & (value.startswith(" ") | value.endswith(" "))
    count_of = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("n"))), F.lit(0))
    measured = lambda of_kind, measure, data_type: (measure if kind == of_kind else F.lit(None)).cast(data_type)
    number, time = value.try_cast("double"), F.timestamp_micros(value.try_cast("bigint"))
    return counted.agg(
        count_of(F.lit(True)).alias("row_count"), count_of(value.isNull()).alias("null_count"), F.count("value").alias("distinct_count"),
        measured("text", count_of(blank), "bigint").alias("blank_count"), measured("text", count_of(padded), "bigint").alias("padded_count"),
        measured("text", F.min(value), "string").alias("min_text"), measured("text", F.max(value), "string").alias("max_text"),
        measured("number", F.min(number), "double").alias("min_number"), measured("number", F.max(number), "double").alias("max_number"),
        measured("time", F.min(time), "timestamp").alias("min_time"), measured("time", F.max(time), "timestamp").alias("max_time"),
    ).select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "*")


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [profile_table(name, table) for name, table in tables.items()])
