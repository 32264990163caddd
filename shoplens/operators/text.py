"""Review text: word frequencies by rating and complaint keyword search.

A word is a maximal run of Unicode letters, lower-cased, so case, digits,
punctuation and emoji never split or join words differently across reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.text import words
from shoplens.operators.prepare import reviews_once

# Complaint keywords searched for as whole words.
COMPLAINT_KEYWORDS = ("broken", "refund", "leaking", "returned")


def review_word_frequencies(reviews: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words per rating 1-5 with occurrences and reviews holding them.

    A review gives one row per word and one per different word, so both totals are plain
    sums: a task holds a row per word of the language, not per word of each review.
    """
    texts = (reviews_once(reviews, "rating", "review_text")
             .where(F.col("review_text").isNotNull() & F.col("rating").between(1, 5))
             .select("rating", words("review_text").alias("words")))
    counted = lambda found, count, holds: F.transform(
        found, lambda word: F.struct(word.alias("word"), F.lit(count).alias("count"), F.lit(holds).alias("reviews")))
    totals = (texts.select("rating", F.inline(F.concat(counted(F.col("words"), 1, 0), counted(F.array_distinct("words"), 0, 1))))
              .groupBy("rating", "word")
              .agg(F.sum("count").cast("bigint").alias("count"), F.sum("reviews").cast("bigint").alias("reviews")))
    w = Window.partitionBy("rating").orderBy(F.col("count").desc(), F.col("word"))
    return (totals.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("rating", "rank", "word", "count", "reviews"))


def review_keyword_search(reviews: DataFrame, keywords: tuple[str, ...] = COMPLAINT_KEYWORDS) -> DataFrame:
    """Reviews whose text holds any keyword as a whole word, ignoring case."""
    wanted = F.array(*[F.lit(k.lower()) for k in keywords])
    return (reviews_once(reviews, "product_id", "rating", "review_text")
            .where(F.col("review_text").isNotNull())
            .select("review_id", "product_id", "rating",
                    F.array_sort(F.array_intersect(words("review_text"), wanted)).alias("matched"))
            .where(F.size("matched") > 0))
