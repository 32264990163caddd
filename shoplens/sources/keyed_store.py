"""Stored tables that hold the newest version of every key and are merged batch by batch.

Rows lie in buckets of their key, one Parquet folder each. A batch rewrites only the
buckets it touches; the files of all others stay as they are.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import ClassVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.session import MISSING


@dataclass
class KeyedStore:
    """The newest row per ``key`` by ``version``, under ``path``.

    ``buckets`` fixes how finely a batch can touch the store, and how many rows one task
    sorts in a merge. By default the first batch decides: one bucket per ``FIRST_ROWS`` of its
    rows, 16 at least. A store keeps the number it began with.
    """

    FIRST_ROWS: ClassVar[int] = 50_000

    spark: SparkSession
    path: str
    key: str
    version: str
    buckets: int | None = None

    def _read(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.path}/{name}")
        except AnalysisException as error:
            if error.getCondition() not in MISSING:
                raise
            return None

    @contextmanager
    def _table(self, schema: StructType) -> Iterator[str]:
        """The stored rows under a passing name in the catalog.

        Spark knows the buckets of catalog tables only. A merge then reads each bucket in
        one task, and only the batch is shuffled. Dropping the name leaves the files.
        """
        name = f"keyed_store_{uuid.uuid4().hex}"
        self.spark.sql(f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet OPTIONS (partitionOverwriteMode 'dynamic', compression 'zstd') "
                       f"PARTITIONED BY (bucket) CLUSTERED BY (`{self.key}`) INTO {self.buckets} BUCKETS LOCATION '{self.path}/rows'")
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE {name}")

    def _fix_buckets(self, batch: DataFrame) -> None:
        """Take the number of buckets that the store began with, or write down that of a new one."""
        begun = self._read("buckets")
        if begun is not None:
            self.buckets = begun.first()[0]
            return
        self.buckets = self.buckets or max(16, math.ceil(batch.count() / self.FIRST_ROWS))
        self.spark.range(self.buckets, self.buckets + 1).coalesce(1).write.mode("overwrite").parquet(f"{self.path}/buckets")

    def is_new(self) -> bool:
        """Whether no row has been stored yet."""
        return self._read("rows") is None

    def rows(self) -> DataFrame:
        """The stored rows."""
        return self.spark.read.parquet(f"{self.path}/rows").drop("bucket")

    def merge(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Merge rows into the store and return what changed.

        A row takes part if its version is later than the key's stored one; rows equal in
        key and version are copies. A batch may hold several versions of a key: they are
        applied in order. Returns the applied rows, each with ``previous``, the row it
        replaced, or null if the key was new. Read the result before the next merge.

        What a batch does is decided and written down before the store is touched. A merge
        that was cut short can therefore be repeated under the same ``batch_id``, and
        returns the same changes.
        """
        self._fix_buckets(batch)
        decided = self._read("decided")
        if decided is None or decided.first()[0] != batch_id:
            self._write_decision(batch)
            self.spark.range(batch_id, batch_id + 1).coalesce(1).write.mode("overwrite").parquet(f"{self.path}/decided")
        merged = self.spark.read.parquet(f"{self.path}/merged")
        kept = [c for c in merged.columns if c not in ("held", "newest", "previous", "bucket")]
        newest = merged.filter("newest").select(*kept, "bucket")
        with self._table(newest.schema) as table:
            newest.write.insertInto(table, overwrite=True)  # the buckets in it
        return merged.filter("not held").drop("held", "newest", "bucket")

    def _write_decision(self, batch: DataFrame) -> None:
        """Write all rows of the touched buckets and the batch's new versions, in flagged order."""
        bucket = F.pmod(F.hash(self.key), F.lit(self.buckets))  # as Spark numbers the buckets of a table
        new = batch.withColumn("bucket", bucket).withColumn("held", F.lit(False)).repartition(self.buckets, self.key)
        stored = self._read("rows")
        if stored is None:
            self._decide(new, batch.columns).write.mode("overwrite").parquet(f"{self.path}/merged", compression="zstd")
            return
        touched = [row.bucket for row in batch.select(bucket.alias("bucket")).distinct().collect()]
        with self._table(stored.schema) as table:
            self.spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
            held = self.spark.table(table).filter(F.col("bucket").isin(touched)).withColumn("held", F.lit(True))
            (self._decide(new.unionByName(held, allowMissingColumns=True), batch.columns)
             .write.mode("overwrite").parquet(f"{self.path}/merged", compression="zstd"))

    def _decide(self, rows: DataFrame, columns: list[str]) -> DataFrame:
        """Stored and new rows without those that change nothing, flagged and with what they replace."""
        of_key, version = Window.partitionBy(self.key), F.col(self.version)
        in_order = of_key.orderBy(self.version, F.desc("held"))
        later = F.coalesce(version > F.lag(self.version).over(in_order), F.lit(True))
        held_at = F.max(F.when(F.col("held"), version)).over(of_key)
        applied = (rows.withColumn("applies", F.col("held") | (later & F.coalesce(version > held_at, F.lit(True))))
                   .filter("applies").drop("applies"))
        return (applied.withColumn("previous", F.lag(F.struct(*columns)).over(in_order))
                .withColumn("newest", F.lead(F.lit(True)).over(in_order).isNull()))
