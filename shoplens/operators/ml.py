"""Learned models over the shop tables, with Spark ML (distributed training).

* ``review_rating_classifier``  positive (4-5) or not from review text.
* ``customer_segments``         k-means on recency, frequency and spend.
* ``product_recommendations``   ALS on review ratings, unreviewed products only.
* ``category_revenue_forecast`` per-category linear trend of monthly revenue.
* ``customer_return_prediction`` the chance that a customer orders again soon.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import as_date, month_text
from shoplens.functions.money import MONEY_SUM, money_sum
from shoplens.functions.text import WORD_PATTERN
from shoplens.operators.prepare import dated_current_orders, lines_once, reviews_once
from shoplens.operators.ranking import with_position
from shoplens.session import stored


def labelled_reviews(reviews: DataFrame) -> DataFrame:
    """Unique reviews with text and a 1-5 rating; label = rating of 4 or 5, held_out = id mod 5 = 0."""
    return (reviews_once(reviews, "rating", "review_text")
            .where(F.col("review_text").isNotNull() & F.col("rating").between(1, 5))
            .select("review_id", "review_text", (F.col("rating") >= 4).alias("label"),
                    (F.pmod("review_id", F.lit(5)) == 0).alias("held_out")))


def review_rating_classifier(reviews: DataFrame, num_features: int = 1 << 18) -> DataFrame:
    """Predict positive reviews for held-out reviews from a model trained on the rest.

    Letters-only, lower-cased tokens feed hashed term frequencies, IDF weights
    and a logistic regression; the tokenizer lower-cases, so case never changes a
    prediction. The held-out labels are never seen in fitting.
    """
    data = labelled_reviews(reviews)
    train = data.where(~F.col("held_out")).withColumn("y", F.col("label").cast("double"))
    test = data.where(F.col("held_out"))
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="review_text", outputCol="tokens", pattern=WORD_PATTERN, gaps=False,
                       toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="y", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test)
    return scored.select("review_id", "label", (F.col("prediction") == 1.0).alias("predicted"),
                         vector_to_array("probability")[1].alias("score"))


def rfm_features(customers: DataFrame, orders: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Recency (days), frequency and spend per known ordering customer, orders up to ``as_of``."""
    day = as_date(as_of)
    dated = (dated_current_orders(orders, "customer_id", "total_amount")
             .where(F.col("day") <= F.lit(day))
             .join(customers.select("customer_id"), "customer_id", "left_semi"))
    return dated.groupBy("customer_id").agg(
        F.datediff(F.lit(day), F.max("day")).cast("int").alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(money_sum("total_amount"), F.lit(0).cast(MONEY_SUM)).alias("monetary"))


def customer_segments(customers: DataFrame, orders: DataFrame, as_of: dt.date | str, k: int = 4,
                      seed: int = 42) -> DataFrame:
    """k-means segments of customers on standardised recency, frequency and log spend."""
    base = rfm_features(customers, orders, as_of).withColumn(
        "log_monetary", F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["recency_days", "frequency", "log_monetary"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
    ])
    model = pipeline.fit(base)
    return model.transform(base).select("customer_id", F.col("segment").cast("int").alias("segment"),
                                        "recency_days", "frequency", "monetary")


def _dense_ids(ratings: DataFrame, column: str) -> DataFrame:
    """Whole numbers from 0 for the distinct ids in ``column``, as ALS needs them."""
    return with_position(ratings.select(column).distinct(), [F.col(column)], f"{column}_number")


def product_recommendations(reviews: DataFrame, products: DataFrame, n: int = 10, rank: int = 10,
                            tastes: int = 50, seed: int = 42) -> DataFrame:
    """Up to ``n`` catalogue products per reviewing customer that they have not reviewed.

    ALS learns factors from each customer's mean in-range rating per product.
    Customers of similar factors form ``tastes`` groups, and the catalogue is ranked
    once per group, so customers are never scored against all products. Each takes
    the first products of its group's ranking that it has not reviewed; looking at
    ``n`` more places than it has reviews always finds them.
    """
    known = products.select("product_id")
    ratings = stored(reviews_once(reviews, "customer_id", "product_id", "rating")
                     .where(F.col("rating").between(1, 5))
                     .join(known, "product_id", "left_semi")
                     .groupBy("customer_id", "product_id").agg(F.avg("rating").alias("rating")), "ratings")
    customers, items = _dense_ids(ratings, "customer_id"), _dense_ids(ratings, "product_id")
    numbered = (ratings.join(customers, "customer_id").join(items, "product_id")
                .select(F.col("customer_id_number").cast("int").alias("user"),
                        F.col("product_id_number").cast("int").alias("item"), "rating"))
    model = ALS(userCol="user", itemCol="item", ratingCol="rating", rank=rank, maxIter=10,
                regParam=0.1, coldStartStrategy="drop", nonnegative=True, seed=seed).fit(numbered)
    users = model.userFactors.select("id", array_to_vector("features").alias("features"))
    groups = KMeans(k=tastes, seed=seed, predictionCol="taste").fit(users)
    centres = F.array(*(F.array(*(F.lit(float(x)) for x in centre)) for centre in groups.clusterCenters()))
    scores = (model.itemFactors.select(F.col("id").alias("product_id_number"), "features", F.posexplode(centres).alias("taste", "centre"))
              .join(items, "product_id_number")
              .select("taste", "product_id", F.aggregate(F.zip_with("features", "centre", lambda x, y: x * y),
                                                         F.lit(0.0), lambda s, x: s + x).alias("score")))
    # One order over all groups, so that no task has to rank a whole catalogue.
    ordered = with_position(scores, [F.col("taste"), F.col("score").desc(), F.col("product_id")])
    starts = ordered.groupBy("taste").agg(F.min("position").alias("start"))
    ranking = ordered.join(F.broadcast(starts), "taste").select(
        "taste", "product_id", "score", (F.col("position") - F.col("start") + 1).cast("int").alias("place"))
    reviewed = ratings.groupBy("customer_id").agg(F.count(F.lit(1)).cast("int").alias("reviewed"))
    places = (groups.transform(users).select(F.col("id").alias("customer_id_number"), "taste")
              .join(customers, "customer_id_number").join(reviewed, "customer_id")
              .select("customer_id", "taste", F.explode(F.sequence(F.lit(1), F.col("reviewed") + n)).alias("place")))
    unseen = (places.join(ranking, ["taste", "place"])
              .join(ratings.select("customer_id", "product_id"), ["customer_id", "product_id"], "left_anti"))
    w = Window.partitionBy("customer_id").orderBy("place")
    return (unseen.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n)
            .select("customer_id", "rank", "product_id", "score"))


def category_revenue_forecast(order_items: DataFrame, products: DataFrame, orders: DataFrame,
                              as_of: dt.date | str, history_months: int = 12,
                              horizon: int = 3) -> DataFrame:
    """Next ``horizon`` months of line revenue per category from a linear trend.

    The history is the ``history_months`` complete calendar months before the
    month of ``as_of`` (months without sales count as 0). Each category's trend
    is a least-squares line through (month index, revenue), fitted with the
    ``regr_slope`` and ``regr_intercept`` aggregates; forecasts below 0 are 0.
    """
    day = as_date(as_of)
    this_month = dt.date(day.year, day.month, 1)
    start = F.add_months(F.lit(this_month), -history_months)
    months = (dated_current_orders(orders)
              .select("order_id", F.trunc("day", "month").alias("m"))
              .where((F.col("m") >= start) & (F.col("m") < F.lit(this_month))))
    lines = (lines_once(order_items, "order_id", "product_id", "subtotal")
             .join(months, "order_id")
             .join(products.select("product_id", "category"), "product_id"))
    monthly = lines.groupBy("category", "m").agg(money_sum("subtotal").alias("revenue"))
    # Every category gets every history month, 0 where it sold nothing.
    grid = (monthly.select("category").distinct()
            .withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(history_months - 1)))))
    index = F.months_between("m", start).cast("int")
    sold = monthly.select(F.col("category").alias("_c"), index.alias("_k"), "revenue")
    # Null is a category of its own, so the months are matched null-safely.
    filled = (grid.join(sold, grid.category.eqNullSafe(sold._c) & (grid.k == sold._k), "left")
              .select("category", "k", F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue")))
    fit = filled.groupBy("category").agg(
        F.regr_slope("revenue", "k").alias("slope"), F.regr_intercept("revenue", "k").alias("intercept"),
        F.count(F.lit(1)).cast("int").alias("history_months"))
    ahead = fit.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    k_next = F.lit(history_months - 1) + F.col("h")
    forecast = F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * k_next)
    return (ahead.select("category",
                         month_text(F.add_months(F.lit(this_month), F.col("h") - 1)).alias("month"),
                         F.round(forecast, 2).cast(MONEY_SUM).alias("forecast_revenue"),
                         F.round("slope", 2).cast("double").alias("monthly_trend"),
                         "history_months")
            .orderBy(F.col("category").asc_nulls_first(), "month"))


RETURN_FEATURES = ("recency", "orders", "orders_90", "orders_365", "tenure")


def customer_history(orders: DataFrame, moment: dt.date) -> DataFrame:
    """Order habits of every customer as known at the start of ``moment``.

    Only rows loaded before it and orders dated before it count, so a history taken at a
    past moment is what the shop could have seen then.
    """
    known = orders.where(F.col("loaded_at") < F.lit(f"{moment}T00:00:00Z").cast("timestamp"))
    ago = F.datediff(F.lit(moment), "day")
    past = dated_current_orders(known, "customer_id").withColumn("ago", ago).where(F.col("ago") > 0)
    log = lambda column: F.log1p(column.cast("double"))
    return past.groupBy("customer_id").agg(
        log(F.min("ago")).alias("recency"), log(F.count(F.lit(1))).alias("orders"), log(F.count_if(F.col("ago") <= 90)).alias("orders_90"),
        log(F.count_if(F.col("ago") <= 365)).alias("orders_365"), log(F.max("ago")).alias("tenure"))


def _buyers(orders: DataFrame, end: dt.date, first: dt.date | None = None) -> DataFrame:
    """Customers with an order dated before ``end``, and from ``first`` on if it is given."""
    dated = dated_current_orders(orders, "customer_id").where(F.col("day") < F.lit(end))
    return (dated.where(F.col("day") >= F.lit(first)) if first else dated).select("customer_id").distinct()


def customer_return_prediction(orders: DataFrame, as_of: dt.date | str, days: int = 90) -> DataFrame:
    """For everyone who had ordered ``days`` before ``as_of``: whether they ordered again since,
    and the chance of it as predicted then.

    A logistic regression learns, one period earlier, who came back in the ``days`` that
    followed; an isotonic regression on customers it has not seen turns its scores into
    shares that really returned. Rows loaded after the cutoff touch no score. A customer
    whose orders were all loaded later gets the share of all who returned. Without any
    earlier history every score is 0.
    """
    cutoff = as_date(as_of) - dt.timedelta(days=days)
    earlier = cutoff - dt.timedelta(days=days)
    known = orders.where(F.col("loaded_at") < F.lit(f"{cutoff}T00:00:00Z").cast("timestamp"))
    came_back = _buyers(known, cutoff, earlier).withColumn("label", F.lit(1.0))
    past = stored(customer_history(orders, earlier).join(came_back, "customer_id", "left").fillna(0.0, ["label"])
                  .withColumn("calibrates", F.pmod(F.xxhash64("customer_id"), F.lit(3)) == 0), "return-histories")
    share = past.agg(F.avg("label")).first()[0] or 0.0

    present = customer_history(orders, cutoff)
    if 0 < share < 1:
        features = VectorAssembler(inputCols=list(RETURN_FEATURES), outputCol="features")
        model = Pipeline(stages=[features, LogisticRegression(regParam=0.001)]).fit(past.where(~F.col("calibrates")))
        raw = lambda rows: model.transform(rows).withColumn("raw", vector_to_array("probability")[1]).drop(
            "features", "rawPrediction", "probability", "prediction")
        # Isotonic steps tie many customers; a little of the raw score keeps their order.
        steps = IsotonicRegression(featuresCol="raw").fit(raw(past.where("calibrates")))
        present = steps.transform(raw(present)).select("customer_id", (0.99 * F.col("prediction") + 0.01 * F.col("raw")).alias("score"))
    else:
        present = present.select("customer_id", F.lit(share).alias("score"))
    returned = _buyers(orders, as_date(as_of), cutoff).withColumn("returned", F.lit(True))
    return (_buyers(orders, cutoff).join(returned, "customer_id", "left").join(present, "customer_id", "left")
            .select("customer_id", F.coalesce("returned", F.lit(False)).alias("returned"), F.coalesce("score", F.lit(share)).alias("score")))
