"""The bucketed store: only touched buckets are rewritten, and cut merges can be repeated."""

from __future__ import annotations

import os

from shoplens.sources.keyed_store import KeyedStore
from shoplens.session import new_work_dir

SCHEMA = "k long, at long, x string"


def _files(path: str) -> dict[str, set[str]]:
    path = f"{path}/rows".removeprefix("file:")
    return {b: set(os.listdir(f"{path}/{b}")) for b in os.listdir(path) if b.startswith("bucket=")}


def test_merges_keep_the_newest_rows_and_untouched_files(spark):
    store = KeyedStore(spark, new_work_dir(spark, "test-store"), "k", "at", buckets=8)
    first = store.merge(spark.createDataFrame([(k, 1, "a") for k in range(100)], SCHEMA), 1)
    assert first.count() == 100 and first.filter("previous is not null").isEmpty()
    before = _files(store.path)
    # Made-up batch: two later versions with a copy, one older row, one equal row, one new key.
    rows = [(5, 3, "c"), (5, 2, "b"), (5, 3, "c"), (5, 0, "old"), (5, 1, "a"), (500, 1, "new")]
    batch = spark.createDataFrame(rows, SCHEMA)
    changes = lambda df: sorted((r.k, r.at, r.previous and r.previous.at) for r in df.collect())
    assert changes(store.merge(batch, 2)) == [(5, 2, 1), (5, 3, 2), (500, 1, None)]
    after = _files(store.path)
    assert 1 <= sum(before[b] != after[b] for b in before) <= 2
    # Repeated, as after a stop between the merge and its record: same changes, same rows.
    assert changes(store.merge(batch, 2)) == [(5, 2, 1), (5, 3, 2), (500, 1, None)]
    assert changes(store.merge(batch, 3)) == []
    assert {r.k: r.x for r in store.rows().collect()} == {k: "a" for k in range(100)} | {5: "c", 500: "new"}


def test_stored_files_name_their_bucket(spark):
    """Spark then reads a bucket in one task, and a merge shuffles none of the stored rows."""
    store = KeyedStore(spark, new_work_dir(spark, "test-buckets"), "k", "at", buckets=4)
    store.merge(spark.createDataFrame([(k, 1, "a") for k in range(50)] + [(None, 1, "b")], SCHEMA), 1)
    for bucket, names in _files(store.path).items():
        number = int(bucket.removeprefix("bucket="))
        assert all(f"_{number:05d}." in name for name in names)


def test_merges_write_compact_files(spark):
    """A merge rewrites whole buckets, so their size decides how much it writes."""
    store = KeyedStore(spark, new_work_dir(spark, "test-compact"), "k", "at", buckets=2)
    store.merge(spark.createDataFrame([(k, 1, "a") for k in range(20)], SCHEMA), 1)
    assert all(name.endswith((".zstd.parquet", ".crc")) for names in _files(store.path).values() for name in names)


def test_large_stores_have_more_buckets_and_keep_their_number(spark, monkeypatch):
    """Rows per bucket, which one task sorts, then do not grow with the table."""
    monkeypatch.setattr(KeyedStore, "FIRST_ROWS", 5)
    path = new_work_dir(spark, "test-many-buckets")
    KeyedStore(spark, path, "k", "at").merge(spark.createDataFrame([(k, 1, "a") for k in range(100)], SCHEMA), 1)
    later = KeyedStore(spark, path, "k", "at")
    assert later.merge(spark.createDataFrame([(k, 2, "b") for k in range(400)], SCHEMA), 2).count() == 400
    assert later.buckets == 20 and set(_files(path)) == {f"bucket={b}" for b in range(20)}
    assert sorted(r.k for r in later.rows().filter("x = 'b'").collect()) == list(range(400))
