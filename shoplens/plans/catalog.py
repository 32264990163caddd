"""One job per named query: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the raw tables from ``tables_dir`` (``<name>.parquet`` each) and
returns its lazy result. Jobs that store tables write under the session's shared
checkpoint folder. ``REPORT_DATE`` is the reporting date of the shop export;
every job that looks back from "today" takes it as ``as_of``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import analyses as A
from shoplens.operators import approx as X
from shoplens.operators import checks as K
from shoplens.operators import generate as G
from shoplens.operators import customers as C
from shoplens.operators import metrics as M
from shoplens.operators import orders as O
from shoplens.operators import products as P
from shoplens.operators import text as W
from shoplens.operators import timeseries as TS
from shoplens.operators import versions as V
from shoplens.sources.tables import Tables

# The natural reporting date of the shop export: the day after its last order day.
REPORT_DATE = dt.date(2025, 11, 13)


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables.load(spark, tables_dir)


# --- the five named analyses and the all-time revenue -------------------------

def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return A.top_customers(t.customers, t.orders, n=10)


def product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return A.product_performance(t.products, t.order_items, t.reviews)


def product_performance_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return A.product_performance_corrected(t.products, t.order_items, t.reviews)


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.monthly_sales(_t(spark, tables_dir).orders, REPORT_DATE, 12)


def category_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return A.category_analysis(t.order_items, t.products, t.orders)


def customer_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return A.customer_reviews(t.customers, t.reviews)


def total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.total_revenue(_t(spark, tables_dir).orders)


# --- report figures -----------------------------------------------------------

def executive_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return M.executive_kpis(A.monthly_sales(t.orders, REPORT_DATE, 12),
                            A.top_customers(t.customers, t.orders),
                            A.product_performance(t.products, t.order_items, t.reviews),
                            t.customers)


def headline_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return M.headline_insights(A.total_revenue(t.orders),
                               A.top_customers(t.customers, t.orders),
                               A.product_performance(t.products, t.order_items, t.reviews),
                               A.monthly_sales(t.orders, REPORT_DATE, 12))


def customer_satisfaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return M.customer_satisfaction(A.customer_reviews(t.customers, t.reviews))


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.monthly_trend(A.monthly_sales(_t(spark, tables_dir).orders, REPORT_DATE, 12))


def leaderboard_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return M.leaderboard_customers(A.top_customers(t.customers, t.orders))


def leaderboard_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return M.leaderboard_products(A.product_performance(t.products, t.order_items, t.reviews))


def leaderboard_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return M.leaderboard_categories(A.category_analysis(t.order_items, t.products, t.orders))


def leaderboard_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return M.leaderboard_reviewers(A.customer_reviews(t.customers, t.reviews))


# --- monthly series -----------------------------------------------------------

def monthly_sales_all_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TS.monthly_sales_all_time(_t(spark, tables_dir).orders)


def monthly_sales_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TS.monthly_sales_by_status(_t(spark, tables_dir).orders, REPORT_DATE, 12)


def monthly_sales_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TS.monthly_sales_net(_t(spark, tables_dir).orders, REPORT_DATE, 12)


def running_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TS.running_monthly_revenue(TS.monthly_sales_all_time(_t(spark, tables_dir).orders))


def month_over_month_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TS.month_over_month_growth(TS.monthly_sales_all_time(_t(spark, tables_dir).orders))


def rolling_three_month_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TS.rolling_three_month_revenue(TS.monthly_sales_all_time(_t(spark, tables_dir).orders))


def category_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return TS.category_monthly_revenue(t.order_items, t.products, t.orders)


def new_vs_returning_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TS.new_vs_returning_customers(_t(spark, tables_dir).orders)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return TS.cohort_retention(t.customers, t.orders)


# --- customers ----------------------------------------------------------------

def customer_lifetime_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return C.customer_lifetime_summary(t.customers, t.orders, t.reviews)


def revenue_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return C.revenue_by_state(t.customers, t.orders)


def customers_without_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return C.customers_without_orders(t.customers, t.orders)


def orders_per_customer_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return C.orders_per_customer_distribution(t.customers, t.orders)


def top_customers_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return C.top_customers_net(t.customers, t.orders)


def customer_spend_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return C.customer_spend_deciles(t.customers, t.orders)


def revenue_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return C.revenue_concentration(t.customers, t.orders)


def rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return C.rfm_segments(t.customers, t.orders, REPORT_DATE)


def days_to_first_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return C.days_to_first_order(t.customers, t.orders)


def customer_order_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.customer_order_intervals(_t(spark, tables_dir).orders)


def email_duplicates_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.email_duplicates_normalized(_t(spark, tables_dir).customers)


# --- products and reviews -----------------------------------------------------

def product_rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.product_rating_histogram(_t(spark, tables_dir).reviews)


def repeat_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.repeat_reviews(_t(spark, tables_dir).reviews)


def verified_purchase_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return P.verified_purchase_reviews(t.reviews, t.orders, t.order_items)


def order_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return P.order_size_distribution(t.orders, t.order_items)


def top_products_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return P.top_products_per_category(
        A.product_performance_corrected(t.products, t.order_items, t.reviews), k=3)


def supplier_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return P.supplier_revenue(t.products, t.order_items)


def products_never_sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return P.products_never_sold(t.products, t.order_items)


def products_without_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return P.products_without_reviews(t.products, t.order_items, t.reviews)


def price_band_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return P.price_band_revenue(t.products, t.order_items)


def low_stock_best_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return P.low_stock_best_sellers(t.products, t.order_items, t.orders, REPORT_DATE, 90)


def category_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return P.category_rating_summary(t.reviews, t.products)


def category_analysis_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return P.category_analysis_normalized(t.order_items, t.products, t.orders)


# --- order versions -----------------------------------------------------------

def order_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.order_current_state(_t(spark, tables_dir).orders)


def late_order_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.late_order_arrivals(_t(spark, tables_dir).orders, max_days=7)


def status_normalization_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.status_normalization_report(_t(spark, tables_dir).orders)


# --- integrity checks ---------------------------------------------------------

def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.check_primary_key(_t(spark, tables_dir).by_name())


def check_unique_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.check_unique_email(_t(spark, tables_dir).customers)


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.check_not_null(_t(spark, tables_dir).by_name())


def check_rating_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.check_rating_range(_t(spark, tables_dir).reviews)


def check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.check_foreign_key(_t(spark, tables_dir).by_name())


def all_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.all_violations(_t(spark, tables_dir).by_name())


def check_line_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.check_line_subtotals(_t(spark, tables_dir).order_items)


def check_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return K.check_order_totals(t.orders, t.order_items)


def check_unit_price_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return K.check_unit_price_catalog(t.order_items, t.products)


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every table with its declared types and list the values that failed their cast."""
    from shoplens.plans import load
    return load.conform_tables(spark, _t(spark, tables_dir))


# --- loads --------------------------------------------------------------------

def dedupe_repeated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every table without exact repeats; rows in, out and dropped per table."""
    from shoplens.plans import load
    return load.dedupe_tables(spark, _t(spark, tables_dir))


def ingest_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw tables as one checked batch into a fresh store; the load manifest."""
    from shoplens.plans import load
    return load.ingest_tables(spark, _t(spark, tables_dir).by_name())


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the rows that pass their rules; the quarantined rows with their first rule."""
    from shoplens.plans import load
    return load.quarantine_bad_rows(spark, _t(spark, tables_dir))


def upsert_order_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge daily order batches into a store by order id; inserts, updates, ignores per day."""
    from shoplens.plans import merge
    return merge.upsert_order_batches(spark, _t(spark, tables_dir).orders)


def incremental_monthly_sales_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales maintained by merging each daily batch's changes into a stored table."""
    from shoplens.plans import merge
    return merge.incremental_monthly_sales(spark, _t(spark, tables_dir).orders)


# --- generation (sizes taken from the given tables) ---------------------------

def _sizes(spark: SparkSession, tables_dir: str) -> dict[str, int]:
    t = _t(spark, tables_dir)
    row = t.customers.agg(F.count_distinct("customer_id").alias("c")).select(
        "c",
        t.products.agg(F.count(F.lit(1))).scalar().alias("p"),
        t.orders.agg(F.count_distinct("order_id")).scalar().alias("o"),
        t.order_items.agg(F.count_distinct("order_item_id")).scalar().alias("li"),
        t.reviews.agg(F.count_distinct("review_id")).scalar().alias("r")).first()
    return {"customers": row.c, "products": row.p, "orders": row.o, "lines": row.li, "reviews": row.r}


def generate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    n = _sizes(spark, tables_dir)["customers"]
    return G.generate_customers(spark, n, seed=42, as_of=REPORT_DATE)


def generate_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.generate_products(spark, _sizes(spark, tables_dir)["products"], seed=42)


def allocate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _sizes(spark, tables_dir)
    return G.allocate_lines(spark, s["orders"], s["lines"])


def generate_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _sizes(spark, tables_dir)
    return G.generate_order_lines(G.allocate_lines(spark, s["orders"], s["lines"]),
                                  G.generate_products(spark, s["products"], seed=42), seed=42)


def generate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _sizes(spark, tables_dir)
    lines = G.generate_order_lines(G.allocate_lines(spark, s["orders"], s["lines"]),
                                   G.generate_products(spark, s["products"], seed=42), seed=42)
    return G.generate_orders(lines, s["customers"], seed=42, as_of=REPORT_DATE)


def generate_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _sizes(spark, tables_dir)
    return G.generate_reviews(spark, s["reviews"], s["customers"], s["products"], seed=42,
                              as_of=REPORT_DATE)


def generate_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write five generated tables sized like the given ones; rows and rule breaks per table."""
    from shoplens.plans import generation
    s = _sizes(spark, tables_dir)
    return generation.generate_dataset(spark, s["customers"], s["products"], s["orders"],
                                       s["lines"], s["reviews"], seed=42, as_of=REPORT_DATE)


# --- sketches, text and identities --------------------------------------------

def approx_distinct_customers_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.approx_distinct_customers_per_month(_t(spark, tables_dir).orders)


def approx_distinct_reviewers_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.approx_distinct_reviewers_per_product(_t(spark, tables_dir).reviews)


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.approx_order_value_quantiles(_t(spark, tables_dir).orders)


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.approx_top_products(_t(spark, tables_dir).order_items, share=0.01)


def review_word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.review_word_frequencies(_t(spark, tables_dir).reviews, k=20)


def review_keyword_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.review_keyword_search(_t(spark, tables_dir).reviews)


def customer_identity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shoplens.operators import identity
    return identity.resolve_identities(_t(spark, tables_dir).customers)


# --- learned models -----------------------------------------------------------

def review_rating_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shoplens.operators import ml
    return ml.review_rating_classifier(_t(spark, tables_dir).reviews)


def customer_kmeans_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shoplens.operators import ml
    t = _t(spark, tables_dir)
    return ml.customer_segments(t.customers, t.orders, REPORT_DATE, k=4)


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shoplens.operators import ml
    t = _t(spark, tables_dir)
    return ml.product_recommendations(t.reviews, t.products, n=10)


def category_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shoplens.operators import ml
    t = _t(spark, tables_dir)
    return ml.category_revenue_forecast(t.order_items, t.products, t.orders, REPORT_DATE)


# --- exports, SQL and the report ----------------------------------------------

def export_tables_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shoplens.plans import export
    return export.export_tables_csv(spark, _t(spark, tables_dir))


def analyze_and_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shoplens.plans import export
    return export.analyze_and_export(spark, _t(spark, tables_dir), REPORT_DATE)


def csv_result_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shoplens.plans import export
    return export.csv_result_roundtrip(spark, _t(spark, tables_dir), REPORT_DATE)


def sql_over_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Example caller SQL: current orders and revenue per status for totals of at least 100."""
    from shoplens.plans import sql_api
    return sql_api.run_sql(spark, _t(spark, tables_dir), sql_api.ORDERS_BY_STATUS_SQL, [100.0])


def build_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shoplens.plans import report
    return report.build_report(_t(spark, tables_dir), REPORT_DATE)


# --- streams ------------------------------------------------------------------

def streaming_order_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shoplens.plans import streams
    return streams.streaming_order_ingest(spark, tables_dir)


def streaming_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shoplens.plans import streams
    return streams.streaming_monthly_sales(spark, tables_dir)


def streaming_product_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shoplens.plans import streams
    return streams.streaming_product_ratings(spark, tables_dir)


def watermarked_daily_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shoplens.plans import streams
    return streams.watermarked_daily_orders(spark, tables_dir)


# --- further shop analyses ----------------------------------------------------

def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TS.daily_sales(_t(spark, tables_dir).orders)


def repeat_purchase_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = _t(spark, tables_dir).orders
    return TS.repeat_purchase_rate(C.customer_order_intervals(orders), orders, days=90)


def category_state_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return P.category_state_revenue(t.order_items, t.products, t.orders, t.customers)


def monthly_cancellation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TS.monthly_cancellation_rate(_t(spark, tables_dir).orders)


def supplier_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return P.supplier_rating_summary(t.reviews, t.products)


# --- order history, profiles and rewritten tables -----------------------------

def order_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.order_version_history(_t(spark, tables_dir).orders)


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.revenue_restatements(_t(spark, tables_dir).orders)


def profile_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shoplens.operators import profile
    return profile.profile_tables(_t(spark, tables_dir).by_name())


def sales_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shoplens.plans import warehouse
    return warehouse.sales_fact_table(spark, _t(spark, tables_dir))


def merge_duplicate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shoplens.plans import warehouse
    return warehouse.merge_duplicate_customers(spark, _t(spark, tables_dir))


def erase_inactive_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shoplens.plans import warehouse
    return warehouse.erase_inactive_customers(spark, _t(spark, tables_dir), REPORT_DATE, 12)


def refresh_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shoplens.plans import warehouse
    return warehouse.refresh_sales_report(spark, _t(spark, tables_dir), REPORT_DATE)


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shoplens.plans import warehouse
    return warehouse.sales_cube(spark, _t(spark, tables_dir))


def active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shoplens.plans import warehouse
    return warehouse.active_customers(spark, _t(spark, tables_dir))


def last_order_at_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return V.last_order_at_review(t.reviews, t.orders)


def customer_return_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shoplens.operators import ml
    return ml.customer_return_prediction(_t(spark, tables_dir).orders, REPORT_DATE)
