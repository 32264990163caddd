"""Quality rules for documents, among them how often their lines occur across a host.

Menus, notices and licence lines repeat over many documents of one host. Every line is
normalised and hashed, the different documents of a host that hold it are counted, and a
line above the limit is removed. A document is rejected if removed lines made up most of
it, or if it fails a rule on its own text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.text_arrays import MIX_1, MIX_2, batches_by_bytes, mix
from shoplens.session import stored

#: A text needs so many words, and at most this share of them in repeated windows.
LEAST_WORDS, MOST_REPEATED_PERCENT = 50, 50

#: Words of a window whose repeats count.
WINDOW = 3

SPACES, SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "text_hash")
_LINES = "array<struct<line: int, hash: long, words: int>>"


def _hash(data: bytes) -> int:
    return int.from_bytes(blake2b(data, digest_size=8).digest(), "big", signed=True)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three found twice or more in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = mix(mix(codes[:n] * MIX_1 + codes[1: n + 1]) * MIX_2 + codes[2:])
    order = np.argsort(windows)
    same = np.diff(windows[order]) == 0
    repeated = np.zeros(n, dtype=bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    covered = np.zeros(len(words), dtype=bool)
    for k in range(WINDOW):
        covered[k: k + n] |= repeated
    return int(covered.sum())


def text_facts(text: str | None) -> tuple:
    """Counts of one text, its hash, and its lines that hold a word.

    A line is known by the hash of its words in lower case (A-Z) with single spaces."""
    text = text or ""
    data = text.encode()
    lines, seen, repeats = [], set(), 0
    for number, line in enumerate(data.split(b"\n")):
        if words := line.split():
            repeats += line in seen
            seen.add(line)
            lines.append((number, _hash(b" ".join(words).lower()), len(words)))
    words = data.split()
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), repeats,
            repeated_words(words), _hash(data), lines)


def frequent_lines(rows: DataFrame, max_docs: int, max_share: float) -> DataFrame:
    """(host, hash) of lines in more than ``max_docs`` different texts of a host and in more
    than ``max_share`` of its different texts. Rows that repeat a text count once."""
    lines = rows.select("host", "text_hash", F.explode("lines.hash").alias("hash"))
    held = lines.groupBy("host", "hash").agg(F.count_distinct("text_hash").alias("docs")).filter(F.col("docs") > max_docs)
    hosts = rows.groupBy(F.col("host").alias("of")).agg(F.count_distinct("text_hash").alias("all_docs"))
    return (held.join(hosts, F.col("host").eqNullSafe(F.col("of")))
            .filter(F.col("docs") > max_share * F.col("all_docs")).select("host", "hash"))


def judge_documents(docs: DataFrame, host: str, max_docs: int = 10, max_share: float = 0.05,
                    max_removed_percent: int = 50) -> DataFrame:
    """Judge every document by its own text and by lines common to its host.

    ``docs`` has (doc_id, text) and the column named by ``host``; others are left alone.
    Returns one row per row of ``docs``: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, ``removed_lines`` (numbers of the lines above the limits, for
    ``without_lines``), n_removed_words, and ``kept``: false if base_failed or if more than
    ``max_removed_percent`` of the words were removed.

    A null or empty text has no words and fails. Documents without a host form a host of
    their own. Exact copies count as one document of a host and are judged alike.
    """
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for start, end in batches_by_bytes(texts, 1 << 22):
                facts = pd.DataFrame([text_facts(t) for t in texts[start:end]], columns=[*_COUNTS, "lines"])
                yield pd.concat([batch[["doc_id", "host"]].iloc[start:end].reset_index(drop=True), facts], axis=1)

    rows = docs.select("doc_id", F.col(host).alias("host"), "text")
    kinds = [f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("doc_id", "host")] + [f"{c} long" for c in _COUNTS]
    rows = stored(rows.mapInPandas(measure, ", ".join([*kinds, f"lines {_LINES}"])).withColumn("number", F.monotonically_increasing_id()), "line-hashes")

    frequent = frequent_lines(rows, max_docs, max_share).select(F.col("host").alias("of"), F.col("hash").alias("frequent"))
    lines = rows.select("number", "host", F.inline("lines"))
    removed = (lines.join(frequent, F.col("host").eqNullSafe(F.col("of")) & (F.col("hash") == F.col("frequent")))
               .groupBy("number").agg(F.sort_array(F.collect_list("line")).alias("removed_lines"), F.sum("words").alias("n_removed_words")))
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    gone = F.coalesce("n_removed_words", F.lit(0))
    return rows.join(removed, "number", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"), gone.alias("n_removed_words"),
        (~base_failed & (100 * gone <= max_removed_percent * F.col("n_words"))).alias("kept"))


def without_lines(text: Column, numbers: Column) -> Column:
    """The text without the lines of these numbers, counted from 0."""
    lines = F.filter(F.split(text, "\n"), lambda line, n: ~F.array_contains(numbers, n))
    return F.array_join(lines, "\n")
