"""Integrity checks: keys, unique emails, required values, ranges, relationships, casts.

Parquet enforces none of the declared rules, so each rule is a Spark job that
returns its violations as rows ``(table_name, rule, column_name, value, n_rows)``.
Every check aggregates before it joins: foreign-key values are counted per value
(partial aggregation absorbs a hot key) before the anti join with the parent.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.dates import bad_date_text, strict_date
from shoplens.functions.money import cents
from shoplens.operators.prepare import current_orders, lines_once
from shoplens.schemas import DECLARED, FOREIGN_KEYS, PRIMARY_KEYS, RATING_RANGE, REQUIRED

VIOLATION_COLUMNS = ("table_name", "rule", "column_name", "value", "n_rows")


def _violations(df: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    """Shape ``(value, n_rows)`` rows as violations of ``rule`` on ``table.column``."""
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     F.lit(column).alias("column_name"), F.col("value").cast("string").alias("value"),
                     F.col("n_rows").cast("bigint").alias("n_rows"))


class RowRule(NamedTuple):
    """A rule that one row breaks by itself. ``value`` is the text reported for it."""

    rule: str
    column: str
    broken: Column
    value: Column


def row_rules(table: str, df: DataFrame) -> list[RowRule]:
    """Required values, ranges and casts of one table."""
    rules = [RowRule("not_null", c, F.col(c).isNull(), F.lit(None).cast("string"))
             for c in (PRIMARY_KEYS[table], *REQUIRED[table])]
    if table == "reviews":
        rating = F.col("rating")
        rules.append(RowRule("range", "rating", rating.isNotNull() & ~rating.between(*RATING_RANGE), rating.cast("string")))
    return rules + cast_rules(table, df)


def broken_rules(df: DataFrame, rules: Sequence[RowRule], *keep: Column) -> DataFrame:
    """One row per broken rule (rule, column_name, value), after the columns ``keep``.

    The table is read once for all rules. Only rows that break one are expanded.
    """
    found = [F.when(r.broken, F.struct(F.lit(r.rule).alias("rule"), F.lit(r.column).alias("column_name"), r.value.alias("value")))
             for r in rules]
    return (df.where(reduce(Column.__or__, (r.broken for r in rules)))
            .select(*keep, F.inline(F.array_compact(F.array(*found)))))


def check_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Broken required values, ranges and casts of all tables, with their row counts."""
    return reduce(DataFrame.unionByName, [
        broken_rules(tables[table], row_rules(table, tables[table]))
        .groupBy(F.lit(table).alias("table_name"), "rule", "column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
        for table in PRIMARY_KEYS])


def check_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values that are null or held by two or more rows, repeats included."""
    parts = []
    for table, key in PRIMARY_KEYS.items():
        counts = (tables[table].groupBy(F.col(key).alias("value"))
                  .agg(F.count(F.lit(1)).alias("n_rows"))
                  .where(F.col("value").isNull() | (F.col("n_rows") > 1)))
        parts.append(_violations(counts, table, "primary_key", key))
    return reduce(DataFrame.unionByName, parts)


def check_unique_email(customers: DataFrame) -> DataFrame:
    """Email texts, compared exactly, held by two or more customers rows."""
    counts = (customers.where(F.col("email").isNotNull())
              .groupBy(F.col("email").alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
              .where(F.col("n_rows") > 1))
    return _violations(counts, "customers", "unique", "email")


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Null counts of every required column (and key), one aggregate pass per table."""
    parts = []
    for table, required in REQUIRED.items():
        columns = (PRIMARY_KEYS[table], *required)
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        stacked = counts.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_rows")) for c in columns])))
        parts.append(stacked.where(F.col("n_rows") > 0).select(
            F.lit(table).alias("table_name"), F.lit("not_null").alias("rule"), "column_name",
            F.lit(None).cast("string").alias("value"), F.col("n_rows").cast("bigint").alias("n_rows")))
    return reduce(DataFrame.unionByName, parts)


def check_rating_range(reviews: DataFrame) -> DataFrame:
    """Non-null ratings outside 1..5, with their row counts."""
    low, high = RATING_RANGE
    counts = (reviews.where(F.col("rating").isNotNull() & ~F.col("rating").between(low, high))
              .groupBy(F.col("rating").alias("value")).agg(F.count(F.lit(1)).alias("n_rows")))
    return _violations(counts, "reviews", "range", "rating")


def orphan_keys(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """``(value, n_rows)`` of non-null child keys absent from the parent key column."""
    counts = (child.where(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n_rows")))
    return counts.join(parent.select(F.col(key).alias("value")).distinct(), "value", "left_anti")


def check_foreign_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose foreign key names no parent row, over the five relationships."""
    parts = [_violations(orphan_keys(tables[child], column, tables[parent], key),
                         child, "foreign_key", column)
             for child, column, parent, key in FOREIGN_KEYS]
    return reduce(DataFrame.unionByName, parts)


def conform(table: str, df: DataFrame) -> DataFrame:
    """The table cast to its declared types; a value failing its cast becomes null.

    Dates must be real days written ``YYYY-MM-DD`` (empty text is null); money is
    rounded half-up to cents; other columns are cast with ``try_cast``.
    """
    cols = []
    source_types = dict(df.dtypes)
    for field in DECLARED[table].fields:
        c = F.col(field.name)
        if source_types.get(field.name) == field.dataType.simpleString():
            cols.append(c)
        elif isinstance(field.dataType, T.DateType):
            cols.append(strict_date(c).alias(field.name))
        else:
            cols.append(c.try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def cast_rules(table: str, df: DataFrame) -> list[RowRule]:
    """A rule per declared column whose raw values can fail their cast."""
    raw_types = dict(df.dtypes)
    rules = []
    for field in DECLARED[table].fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.DateType):
            bad = bad_date_text(c)
        elif raw_types.get(field.name) == field.dataType.simpleString():
            continue
        else:
            bad = c.isNotNull() & c.try_cast(field.dataType).isNull()
        rules.append(RowRule("cast", field.name, bad, c.cast("string")))
    return rules


def cast_failures(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table, row key, column and raw text of a value failing its cast."""
    parts = []
    for table, key in PRIMARY_KEYS.items():
        if rules := cast_rules(table, tables[table]):
            failed = broken_rules(tables[table], rules, F.col(key).cast("bigint").alias("row_key"))
            parts.append(failed.select(F.lit(table).alias("table_name"), "row_key", "column_name", "value").distinct())
    if not parts:
        spark = next(iter(tables.values())).sparkSession
        return spark.createDataFrame([], "table_name string, row_key bigint, column_name string, value string")
    return reduce(DataFrame.unionByName, parts)


def all_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every integrity violation of the five tables in one result."""
    return reduce(DataFrame.unionByName, [
        check_primary_key(tables), check_unique_email(tables["customers"]),
        check_foreign_key(tables), check_rows(tables)])


def check_line_subtotals(order_items: DataFrame) -> DataFrame:
    """Order lines whose subtotal (in cents) is not unit price times quantity."""
    lines = lines_once(order_items, "order_id", "quantity", "unit_price", "subtotal").select(
        "order_item_id", "order_id", "quantity", cents("unit_price").alias("unit_price"),
        cents("subtotal").alias("subtotal"))
    expected = (F.col("unit_price") * F.col("quantity")).cast("decimal(28,2)")
    return (lines.withColumn("expected_subtotal", expected)
            .where(~F.col("subtotal").eqNullSafe(F.col("expected_subtotal")))
            .select("order_item_id", "order_id", "quantity", "unit_price", "subtotal",
                    "expected_subtotal"))


def check_order_totals(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Current orders whose total differs from the sum of their line subtotals."""
    totals = (lines_once(order_items, "order_id", "subtotal")
              .groupBy("order_id")
              .agg(F.sum(cents("subtotal")).cast("decimal(28,2)").alias("lines_total"),
                   F.count(F.lit(1)).alias("n_lines")))
    cur = current_orders(orders, "total_amount").select("order_id", cents("total_amount").alias("total_amount"))
    diff = (F.col("total_amount") - F.col("lines_total")).cast("decimal(28,2)")
    return (cur.join(totals, "order_id", "left")
            .where(~F.col("total_amount").cast("decimal(28,2)").eqNullSafe(F.col("lines_total"))
                   | F.col("total_amount").isNull() | F.col("lines_total").isNull())
            .select("order_id", "total_amount", "lines_total",
                    F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
                    diff.alias("difference")))


def check_unit_price_catalog(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines sold at a unit price other than the product's catalogue price."""
    catalogue = (products.where(F.col("price").isNotNull())
                 .select("product_id", cents("price").alias("catalog_price")))
    lines = lines_once(order_items, "product_id", "unit_price").select(
        "order_item_id", "product_id", cents("unit_price").alias("unit_price"))
    return (lines.join(catalogue, "product_id")
            .where(F.col("unit_price") != F.col("catalog_price"))
            .select("order_item_id", "product_id", "unit_price", "catalog_price",
                    F.round(F.col("unit_price") / F.nullif(F.col("catalog_price"), F.lit(0)), 4)
                    .cast("decimal(10,4)").alias("ratio")))
