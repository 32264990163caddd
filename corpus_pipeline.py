"""Prepare a training corpus: filter documents, drop near copies and benchmark leaks, mix sources.

Each stage takes (spark, docs, folder) and returns a DataFrame, which ``run`` writes to
the shared checkpoint folder and reads back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import decontamination, mixing, ngram_join, quality, toxicity
from shoplens.llm.jobs import QUALITY_THRESHOLD, TOXICITY_THRESHOLD, read_table
from shoplens.llm.samples import filter_texts
from shoplens.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose worst window does not score as toxic."""
    labelled = read_table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    scorer = toxicity.toxicity_scorer(docs, labelled)
    return filter_texts(docs, lambda texts: scorer(texts) < TOXICITY_THRESHOLD)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that score as good text."""
    labelled = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    scorer = quality.quality_scorer(docs, labelled)
    return filter_texts(docs, lambda texts: scorer(texts) >= QUALITY_THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near copies, one with the group's smallest id.

    Rows are told apart by a number of their own, since ids can repeat.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("doc")), "numbered")
    texts = rows.select(F.col("number").alias("doc_id"), "doc.text")
    groups = stored(ngram_join.link_similar(texts, width=5, percent=80).select(F.col("doc_id").alias("number"), "component_id"),
                    "near-copies")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "number"))
    kept = (groups.join(rows.select("number", "doc.doc_id"), "number")
            .groupBy("component_id").agg(first.alias("first")).select("first.number"))
    return rows.join(kept, "number", "left_semi").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that hold no passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write each document as often as the mixture takes it, the last copy perhaps cut.

    Adds the document's number of whole copies, and the words of the row's own copy, as
    mix_copies and mix_words in place of any columns of these names.
    """
    docs = docs.drop("mix_copies", "mix_words")
    mixed = mixing.write_copies(mixing.mix_sources(docs, weights=(5, 2, 1), cap=3))
    rows = mixed.select("row.*", F.col("copies").alias("mix_copies"), F.col("words").alias("mix_words"))
    return rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else rows


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mixture", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
