"""Caller-written SQL over the shop tables, with positional parameters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.tables import Tables


def register_tables(spark: SparkSession, tables: Tables) -> None:
    """Register the raw tables as temporary views under their export names."""
    for name, df in tables.by_name().items():
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, tables: Tables, query: str, params: Sequence | None = None) -> DataFrame:
    """Run ``query`` (Spark SQL, ``?`` markers bound in order to ``params``) over the tables."""
    register_tables(spark, tables)
    return spark.sql(query, args=list(params)) if params else spark.sql(query)


# An example of caller SQL: current orders per canonical status at or above a minimum total.
ORDERS_BY_STATUS_SQL = """
WITH current AS (
  SELECT order_id, max_by(struct(status, total_amount), loaded_at) AS v
  FROM shop_orders GROUP BY order_id
)
SELECT initcap(trim(v.status)) AS status, count(*) AS orders,
       CAST(sum(CAST(v.total_amount AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS revenue
FROM current
WHERE v.total_amount >= ?
GROUP BY initcap(trim(v.status))
ORDER BY status NULLS FIRST
"""
