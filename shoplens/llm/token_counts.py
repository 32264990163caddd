"""Token totals kept up to date by signed changes.

Totals of documents and tokens per source, language and tokenizer version are sums, so
a batch of changes only needs its own sums: an insert counts plus, a delete minus, a
revision minus its old and plus its new value. A batch's sums are stored under its
identifier; committing the batch again replaces them and changes nothing.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Splits text into words, numbers, signs and white space before byte pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUPS = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"
#: A text is encoded in pieces of about this many characters, cut before white space.
PIECE_CHARS = 100_000


def count_tokens(docs: DataFrame, rank_file: str, tokenizer: str) -> DataFrame:
    """Tokens of each whole text under the byte-pair ranks in ``rank_file``.

    The file is read once here and sent to the tasks, a few megabytes for any corpus.
    Returns doc_id, source, lang, tokenizer, tokens. Null and empty texts have 0 tokens.
    """
    with open(rank_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.value.splitlines())}
        encoding = tiktoken.Encoding(tokenizer, pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        for batch in batches:
            tokens = [sum(len(encoding.encode_ordinary(piece)) for piece in pieces(text)) for text in batch["text"]]
            yield batch.drop(columns="text").assign(tokenizer=tokenizer, tokens=tokens)

    return (docs.select("doc_id", "source", "lang", "text")
            .mapInPandas(count, "doc_id long, source string, lang string, tokenizer string, tokens long"))


def pieces(text: str | None) -> Iterator[str]:
    """Cut a long text between a line's end and the next word, where no token crosses."""
    text, start = text or "", 0
    while len(text) - start > PIECE_CHARS:
        cut = start + PIECE_CHARS
        while cut < len(text) and not (text[cut] == " " and text[cut - 1].isalnum()):
            cut += 1
        yield text[start:cut]
        start = cut
    yield text[start:]


def inserts(counted: DataFrame) -> DataFrame:
    """Changes that add documents."""
    return counted.select(*GROUPS, F.lit(1).alias("sign"), "tokens")


def deletes(counted: DataFrame) -> DataFrame:
    """Changes that take documents away again, given as they were counted."""
    return counted.select(*GROUPS, F.lit(-1).alias("sign"), "tokens")


def revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Changes that replace counted documents by newly counted ones."""
    return deletes(old).unionByName(inserts(new))


class TokenTotals:
    """Totals stored in a folder, one partition per committed batch."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def commit(self, batch: int, changes: DataFrame) -> None:
        """Store the sums of a batch's signed changes, in place of any earlier try.

        A batch without changes stores nothing. Null sources and languages form groups
        of their own.
        """
        sums = changes.groupBy(*GROUPS).agg(F.sum("sign").cast("long").alias("documents"),
                                            F.sum(F.col("sign") * F.col("tokens")).cast("long").alias("tokens"))
        (sums.coalesce(1).withColumn("batch", F.lit(batch)).write.mode("overwrite").partitionBy("batch")
         .option("partitionOverwriteMode", "dynamic").parquet(self.folder))

    def totals(self) -> DataFrame:
        """Current documents and tokens per group; groups without documents are left out."""
        try:
            stored = self.spark.read.schema(TOTALS + ", batch int").parquet(self.folder)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], TOTALS)
        return (stored.groupBy(*GROUPS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .filter("documents <> 0 or tokens <> 0"))
