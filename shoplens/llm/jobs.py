"""Corpus jobs over a folder of Parquet tables, each with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    decontamination, language_id, line_frequency, mixing, ngram_join, quality, toxicity, url_filter, vector_dedup, warc)
from shoplens.llm.samples import remainder
from shoplens.session import new_work_dir

#: Sites judged before any list: a host with its subdomains, and a path prefix.
URL_RULES = (
    url_filter.Rule("org/", "allow"),
    url_filter.Rule("example.org/es/", "block"),
    url_filter.Rule("example.org/en/1", "block"),
    url_filter.Rule("com/fr/", "allow"),
    url_filter.Rule("com/de/", "block"),
)
#: Words in a host name that mark advertising, gambling, adult and spam sites.
BLOCKED_TERMS = ("ads", "adult", "bets", "casino", "pills", "spam")

#: Scores from which a text counts as good, and as toxic.
QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.7, 0.5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's url by site rules, else by its host's name."""
    pages = read_table(spark, folder, "pages")
    hosts = pages.select(url_filter.url_host(F.col("url")).alias("key")).distinct()
    return url_filter.judge_urls(pages, URL_RULES, url_filter.hosts_with_terms(hosts, BLOCKED_TERMS))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the training mixture takes from each document."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"), weights=(5, 2, 1), cap=3)
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken", "copies")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives, read them back and describe each payload."""
    archives = f"{new_work_dir(spark, 'warc')}/archives"
    warc.write_archives(read_table(spark, folder, "pages"), archives)
    pages = warc.read_archives(spark, archives)
    return pages.select(warc.page_number("record").alias("page_id"), "payload_bytes", "payload_digest",
                        F.col("type").alias("record_type"), warc.page_number("refers_to").alias("refers_to"))


def detected_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = remainder(F.col("doc_id"), 3) == 1
    labelled = docs.filter(F.col("text").isNotNull() & ~held_out).select("doc_id", F.col("lang").alias("label"))
    found = language_id.detect_language(docs, labelled)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labelled ones."""
    held_out = remainder(F.col("doc_id"), 4) == 2
    labelled = read_table(spark, folder, "labels").filter(~held_out).select("doc_id", F.col("quality").alias("label"))
    found = quality.score_quality(read_table(spark, folder, "documents"), labelled)
    return found.select("doc_id", held_out.alias("held_out"), "score",
                        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    held_out = remainder(F.col("doc_id"), 5) == 0
    labelled = read_table(spark, folder, "labels").filter(~held_out).select("doc_id", F.col("toxic").alias("label"))
    found = toxicity.score_toxicity(read_table(spark, folder, "documents"), labelled)
    return found.select("doc_id", held_out.alias("held_out"), "score",
                        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return vector_dedup.link_vectors(read_table(spark, folder, "embeddings"), threshold=0.95)


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return ngram_join.link_similar(read_table(spark, folder, "documents"), width=3, percent=90)


def leaked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in documents."""
    return decontamination.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules over every document, with lines counted within its source."""
    judged = line_frequency.judge_documents(read_table(spark, folder, "documents"), host="source")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                         "n_removed_words")
