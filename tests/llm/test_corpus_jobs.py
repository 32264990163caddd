"""Source mixing, URL rules, archives, token totals and the whole pipeline."""

from __future__ import annotations

import base64
import hashlib
import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shoplens.llm import jobs, mixing, token_counts, url_filter, warc
from shoplens.session import new_work_dir


def test_sources_reach_their_targets(spark, sf_small):
    rows = jobs.mixed_sources(spark, sf_small)
    assert rows.where("taken > 3 * size or taken < 0").isEmpty()
    docs = jobs.read_table(spark, sf_small, "documents").select("doc_id", "source")
    sums = rows.join(docs, "doc_id").groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"),
                                                         F.first("source_size").alias("size")).collect()
    assert all(abs(r.taken - r.target) <= 5 for r in sums)
    assert sum(r.target for r in sums) == pytest.approx(sum(r["size"] for r in sums))
    assert sorted(rows.collect()) == sorted(jobs.mixed_sources(spark, sf_small).collect())


def test_capped_targets_are_shared_again(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 500), (None, 490)], "source string, source_size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes, (5, 2, 1), 3).collect()}
    # "a" stops at 30; the other 1970 words go 2 : 1 : 5 to b, c and null.
    assert targets == pytest.approx({"a": 30, "b": 492.5, "c": 246.25, None: 1231.25})


def test_odd_documents_in_a_mixture(spark):
    rows = [(1, None, None, "x"), (2, "", "s", "x"), (3, "one two", "s", "x"), (3, "one two", "s", "x"), (None, "three", None, "x")]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string, size string"))
    assert mixed.count() == 5 and mixed.where("row.size <> 'x' or taken > 3 * size").isEmpty()
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


@pytest.mark.parametrize("max_bits", [1 << 27, 1500])  # the second deals the list into three parts
def test_url_rules_and_cascade(spark, max_bits):
    hosts = [f"h{i}.test" for i in range(3000)]
    blocked = set(hosts[::7])
    odd = [(9001, None), (9002, "no scheme"), (9003, "http://EXAMPLE.org/en/12?q"), (9004, "https://a.example.org/es/x#y"),
           (9005, "http://notexample.org/es/"), (9006, "http://x.com/de/a"), (9007, "http://x.org")]
    pages = spark.createDataFrame([(i, f"http://{h}/p") for i, h in enumerate(hosts)] + odd, "page_id long, url string")
    listed = spark.createDataFrame([(h,) for h in sorted(blocked)], "key string")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, jobs.URL_RULES, listed, max_bits).collect()}
    assert len(rows) == len(hosts) + len(odd)
    assert all((rows[i].verdict == "block") == (h in blocked) for i, h in enumerate(hosts))
    assert [(rows[i].rule, rows[i].verdict) for i, _ in odd] == [
        (None, "allow"), (None, "allow"), ("example.org/en/1", "block"), ("example.org/es/", "block"),
        ("org/", "allow"), ("com/de/", "block"), (None, "allow")]


def test_no_pages_and_no_listed_hosts(spark):
    pages = spark.createDataFrame([(1, "http://a.test/"), (1, "http://a.test/")], "page_id long, url string")
    nothing = spark.createDataFrame([], "key string")
    assert [r.verdict for r in url_filter.judge_urls(pages, jobs.URL_RULES, nothing).collect()] == ["allow", "allow"]
    assert url_filter.judge_urls(pages.limit(0), jobs.URL_RULES, nothing).count() == 0


def test_archives_return_every_payload(spark):
    # Made-up pages; the long one spans many segments and holds what separates records.
    long = "é\r\n\r\nWARC/1.1\r\n" * 20_000
    pages = [(1, "http://a.test/", "same"), (2, None, "same"), (3, "http://b.test/x y", long), (4, "u", None), (5, "u", ""), (6, "u", "x"), (6, "u", "x")]
    folder = f"{new_work_dir(spark, 'test-warc')}/archives"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, segment_chars=5_000, records_per_file=10)
    rows = warc.read_archives(spark, folder).withColumn("page_id", warc.page_number("record")).collect()
    digest = lambda html: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    assert sorted((r.page_id, r.payload_bytes, r.payload_digest) for r in rows) == sorted((i, len((h or "").encode()), digest(h)) for i, _, h in pages)
    assert {r.page_id for r in rows if r.type == "revisit"} == {1, 4}
    assert {r.refers_to for r in rows if r.refers_to} <= {r.record for r in rows}
    assert next(bytes(r.payload) for r in rows if r.page_id == 3) == long.encode()


def test_token_totals_follow_changes_and_retries(spark):
    ranks = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
    if not os.path.isfile(ranks):
        pytest.skip("TOKENIZER_DIR holds no rank file")
    docs = spark.createDataFrame([(1, "hello world", "a", "en"), (2, "hello " * 50_000, "a", None), (3, None, None, "en")],
                                 "doc_id long, text string, source string, lang string")
    counted = token_counts.count_tokens(docs, ranks, "v1")
    totals = token_counts.TokenTotals(spark, f"{new_work_dir(spark, 'test-totals')}/batches")
    assert totals.totals().count() == 0
    totals.commit(1, token_counts.inserts(counted))
    for _ in range(2):
        totals.commit(2, token_counts.deletes(counted.where("doc_id = 1")))
    totals.commit(3, token_counts.revisions(counted.where("doc_id = 3"), counted.where("doc_id = 3").withColumn("tokens", F.lit(5).cast("long"))))
    assert sorted(map(tuple, totals.totals().collect()), key=str) == sorted(
        [("a", None, "v1", 1, 50_001), (None, "en", "v1", 1, 5)], key=str)


def test_pipeline_keeps_document_columns(spark, sf_tiny):
    docs = jobs.read_table(spark, sf_tiny, "documents")
    result = corpus_pipeline.run(spark, sf_tiny)
    assert result.columns == [*docs.columns, "mix_copies", "mix_words"]
    assert 0 < result.count() < docs.count()


@pytest.mark.parametrize(("stage", "label", "bad"), [(corpus_pipeline.drop_toxic, "toxic", 1), (corpus_pipeline.drop_low_quality, "quality", 0)])
def test_filters_judge_each_row_by_its_text(spark, sf_small, stage, label, bad):
    docs, labels = (jobs.read_table(spark, sf_small, name) for name in ("documents", "labels"))
    known = docs.join(labels.select(F.col("doc_id").alias("of"), label), F.col("doc_id") == F.col("of")).drop("of")
    # The same texts once more under no id, and under an id that stands for all of them.
    odd = known.withColumn("doc_id", F.lit(None).cast("long")).union(known.withColumn("doc_id", F.lit(-1).cast("long")))
    kept = stage(spark, docs.withColumn(label, F.lit(0)).unionByName(odd), sf_small)
    wrong = kept.filter(F.col("doc_id").isNull() | (F.col("doc_id") == -1)).groupBy("doc_id", label).count().collect()
    total = known.groupBy(label).count().collect()
    count = {(r.doc_id, r[label]): r["count"] for r in wrong}
    for r in total:
        assert count.get((None, r[label]), 0) == count.get((-1, r[label]), 0)
        assert count.get((None, r[label]), 0) <= 0.2 * r["count"] if r[label] == bad else count[None, r[label]] >= 0.8 * r["count"]
    assert stage(spark, docs.limit(0), sf_small).count() == 0


def test_leaks_go_with_their_rows_and_odd_columns_stay(spark, sf_small):
    item = jobs.read_table(spark, sf_small, "benchmark").filter("length(text) > 100").first().text
    docs = spark.createDataFrame([(None, item, 1), (5, item, 2), (5, "fine", 3), (None, None, None)], "doc_id long, text string, mix_words long")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, sf_small)
    assert sorted(map(tuple, kept.collect()), key=str) == [(5, "fine", 3), (None, None, None)]
    mixed = corpus_pipeline.mix_to_weights(spark, kept.withColumn("source", F.lit("a")), sf_small)
    assert mixed.columns == ["doc_id", "text", "source", "mix_copies", "mix_words"] and [r.mix_words for r in mixed.collect()] == [1]


def test_one_row_of_near_copies_stays(spark):
    # Made-up texts: repeated rows, and ids that stand for different texts.
    one, two, three = (" ".join(f"{name}{i}" for i in range(30)) for name in ("red", "green", "blue"))
    rows = [(1, one), (1, one), (2, f"{one} more"), (3, two), (3, three), (4, three), (2, two), (5, None), (5, None), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, one), (2, two), (3, three), (5, None), (5, None)], key=str)


def test_mixture_holds_its_copies(spark):
    # Made-up documents; the second source is far too small for its share.
    rows = [(i, f" a{i}\tb  c\nd" + " e" * (i % 7), "a" if i % 9 else "b", 0) for i in range(900)] + [(900, "", "a", 0), (901, None, "b", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int")
    plan = {r.row.doc_id: r for r in mixing.mix_sources(docs).collect()}
    found = {}
    for r in corpus_pipeline.mix_to_weights(spark, docs, "").collect():
        assert r.mix_words == len(r.text.split()) > 0 and r.n_chars == len(r.text) and rows[r.doc_id][1].startswith(r.text)
        found.setdefault(r.doc_id, []).append(r.mix_words)
    assert {i: sum(words) for i, words in found.items()} == {i: r.taken for i, r in plan.items() if r.taken}
    assert all(len(words) == plan[i].copies + (plan[i].part > 0) for i, words in found.items())
    assert max(map(len, found.values())) > 1 and len(found) < 900
