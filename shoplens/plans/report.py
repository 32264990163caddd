"""The sales report's figures, computed as DataFrames (the page itself is not rendered).

``report_sections`` gives each section as its own DataFrame; ``build_report``
stacks them into one long table (section, item, field, value) with every value
as text, ready for any renderer.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators import analyses as A
from shoplens.operators import metrics as M
from shoplens.sources.tables import Tables


def report_sections(tables: Tables, as_of: dt.date) -> dict[str, DataFrame]:
    t = tables
    monthly = A.monthly_sales(t.orders, as_of, 12)
    top = A.top_customers(t.customers, t.orders)
    performance = A.product_performance(t.products, t.order_items, t.reviews)
    reviewers = A.customer_reviews(t.customers, t.reviews)
    return {
        "kpis": M.executive_kpis(monthly, top, performance, t.customers),
        "monthly_trend": M.monthly_trend(monthly),
        "top_customers": M.leaderboard_customers(top),
        "top_products": M.leaderboard_products(performance),
        "categories": M.leaderboard_categories(A.category_analysis(t.order_items, t.products, t.orders)),
        "top_reviewers": M.leaderboard_reviewers(reviewers),
        "satisfaction": M.customer_satisfaction(reviewers),
    }


def _long(section: str, df: DataFrame) -> DataFrame:
    if "position" in df.columns:
        item = F.col("position")
    elif "month" in df.columns:
        # One row per month: a few hundred rows at most.
        item = F.row_number().over(Window.orderBy("month"))
    else:
        item = F.lit(1)
    fields = [c for c in df.columns if c != "position"]
    pairs = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value")) for c in fields])
    numbered = df.withColumn("_item", item.cast("int")).withColumn("_pairs", pairs)
    return numbered.select(F.lit(section).alias("section"), F.col("_item").alias("item"),
                           F.inline("_pairs"))


def build_report(tables: Tables, as_of: dt.date) -> DataFrame:
    """Every report figure as (section, item, field, value) rows."""
    return reduce(DataFrame.unionByName, [_long(s, df) for s, df in report_sections(tables, as_of).items()])
