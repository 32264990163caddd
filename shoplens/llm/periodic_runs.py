"""Periodic stretches of words, such as a phrase repeated over and over, in whole texts.

A run is a longest stretch of words in which words ``period`` apart are identical. It
counts from ``RUN_WORDS`` words and ``RUN_PERIODS`` periods on, under its smallest period.

Texts are cut into overlapping tiles, one set of tiles for each octave of periods that is
long for them. In a tile every multiple of the octave's length Q is a boundary. From there
the stretch that repeats at distances Q to 2Q - 1 is measured in both directions, so the
work is n log n for n words however repetitive they are. What a tile finds is a fragment;
fragments are shuffled by document and period and joined where they overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.text_arrays import MIX_1, batches_by_bytes, mix
from shoplens.session import stored

#: Least words and least periods of a run.
RUN_WORDS, RUN_PERIODS = 6, 4

#: Words of a tile. A power of two; periods above a sixteenth of it get longer tiles.
TILE_WORDS = 1 << 17

_FRAGMENT = "struct<period: long, first: long, last: long, cut_left: boolean, cut_right: boolean>"
_RUN = "struct<start: long, period: long, length: long>"


def word_codes(words: list[bytes]) -> np.ndarray:
    """A 64-bit number for each word, equal for equal words of the same process."""
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def tiles(size: int, tile_words: int) -> Iterator[tuple[int, int, int, int]]:
    """Tiles of a text of ``size`` words: (first word, end, least octave, greatest octave).

    Neighbours overlap by more than six times the greatest octave, so a run that crosses an
    edge leaves overlapping fragments on both sides, or lies whole on one of them.
    """
    top = max(1, size // RUN_PERIODS)
    if size <= tile_words:
        yield 0, size, 1, top
        return
    low, high, length = 1, tile_words // 16, tile_words
    while low <= top:
        for first in range(0, size, length // 2):
            yield first, min(size, first + length), low, high
            if first + length >= size:
                break
        low = high = 2 * high
        length *= 2


def _reach(codes: np.ndarray, at: np.ndarray, period: np.ndarray, step: int, most: int) -> np.ndarray:
    """How many words from ``at`` on, going by ``step``, equal the word ``period`` later."""
    reach = np.zeros(len(at), dtype=np.int64)
    rows = max(1, (1 << 20) // most)
    for k in range(0, len(at), rows):
        left = at[k: k + rows, None] + step * np.arange(most)
        right = left + period[k: k + rows, None]
        inside = (left >= 0) & (right < len(codes))
        same = inside & (codes[np.where(inside, left, 0)] == codes[np.where(inside, right, 0)])
        reach[k: k + rows] = np.where(same.all(axis=1), most, same.argmin(axis=1))
    return reach


def _octave(codes: np.ndarray, windows: np.ndarray, octave: int) -> tuple[np.ndarray, ...]:
    """Stretches that repeat at a distance from ``octave`` to twice it: (period, first, end,
    open on the left, open on the right).

    ``windows`` has a hash of the 2 * octave words from each word on. A boundary where two
    distances fit lies in a run of a smaller period, so only single ones are followed. A
    stretch open at an end goes on over such boundaries and is no run of its own.
    """
    padded = np.zeros(-(-len(windows) // octave) * octave, dtype=np.uint64)
    padded[: len(windows)] = windows
    blocks = padded.reshape(-1, octave)
    hits = np.flatnonzero(blocks[1:] == blocks[:-1, :1])
    block, period = hits // octave, octave + hits % octave
    single = np.ones(len(hits), dtype=bool)
    twice = block[1:] == block[:-1]
    single[1:] &= ~twice
    single[:-1] &= ~twice
    block, period = block[single], period[single]
    starts = np.ones(len(block), dtype=bool)
    starts[1:] = (np.diff(block) != 1) | (np.diff(period) != 0)
    ends = np.roll(starts, -1)
    period, first, end = period[starts], block[starts] * octave, (block[ends] + 2) * octave
    left, right = _reach(codes, first - 1, period, -1, octave), _reach(codes, end, period, 1, octave)
    return period, first - left, end + right, left == octave, right == octave


def find_fragments(texts: list[np.ndarray], tile_words: int = TILE_WORDS) -> list[list[tuple]]:
    """Fragments of runs in each text, given as word codes: (period, first, last, cut on the
    left, cut on the right), where ``first`` to ``last`` - 1 equal the word a period later."""
    found: list[list[tuple]] = [[] for _ in texts]
    pieces: dict[int, list[tuple[int, int, int, int]]] = {}
    for t, codes in enumerate(texts):
        for first, end, low, high in tiles(len(codes), tile_words):
            pieces.setdefault(low, []).append((high, t, first, end))
    for low, group in pieces.items():
        # Longer tiles first: each octave then needs only the front of the joined array.
        group.sort(key=lambda piece: piece[2] - piece[3])
        lengths = np.array([end - first for _, _, first, end in group])
        begins = np.cumsum([0, *(lengths + 1)])
        codes = np.empty(begins[-1], dtype=np.uint64)
        for n, (_, t, first, end) in enumerate(group):
            codes[begins[n]: begins[n + 1] - 1] = texts[t][first:end]
            codes[begins[n + 1] - 1] = n  # a word of its own between tiles
        windows, octave, high = codes, 1, max(piece[0] for piece in group)
        while octave <= high:
            size = begins[np.searchsorted(-lengths, -max(RUN_WORDS, RUN_PERIODS * octave), "right")]
            if not size:
                break
            windows = windows[:size]
            windows = mix(windows[:-octave] * MIX_1 + windows[octave:])
            if octave >= low:
                for period, begin, end, open_left, open_right in zip(*(a.tolist() for a in _octave(codes[:size], windows, octave)), strict=True):
                    n = int(np.searchsorted(begins, begin, "right")) - 1
                    _, t, first, last = group[n]
                    begin, end = begin - int(begins[n]) + first, end - int(begins[n]) + first
                    cut_left, cut_right = begin == first > 0, end + period == last < len(texts[t])
                    whole = not cut_left and not cut_right
                    if (open_left and not cut_left) or (open_right and not cut_right) or (
                            whole and end - begin + period < max(RUN_WORDS, RUN_PERIODS * period)):
                        continue
                    found[t].append((period, begin, end, cut_left, cut_right))
            octave *= 2
    return found


def join_fragments(fragments: DataFrame) -> DataFrame:
    """Runs (number, start, period, length) from fragments shuffled by ``number`` and period."""
    order = Window.partitionBy("number", "period").orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    joined = (fragments.withColumn("fresh", F.coalesce(F.col("first") > before, F.lit(True)).cast("int"))
              .withColumn("island", F.sum("fresh").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("number", "period", "island")
              .agg(F.min(F.struct("first", "cut_left")).alias("left"), F.max(F.struct("last", (~F.col("cut_right")).alias("ends"))).alias("right")))
    length = F.col("right.last") - F.col("left.first") + F.col("period")
    least = F.greatest(F.lit(RUN_WORDS), RUN_PERIODS * F.col("period"))
    return (joined.filter(~F.col("left.cut_left") & F.col("right.ends") & (length >= least))
            .groupBy("number", F.col("left.first").alias("start"), length.alias("length")).agg(F.min("period").alias("period")))


def find_runs(docs: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """Runs of every text, and the text without their repeats.

    ``docs`` has (doc_id, text); other columns are left alone. Returns one row per row of
    ``docs``: doc_id, n_words, ``runs`` as an array of (start, period, length) by start and
    period with words numbered from 0, ``collapsed``, the text's words with only the first
    period of each run, joined by single spaces, or null where no run exists, and
    ``collapsed_sha256``, the hash of those words in every case. Words are what white space
    (0x20, 0x09 to 0x0D) separates. A null or empty text has no words; repeated rows and ids
    are judged row by row.
    """
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for start, end in batches_by_bytes(texts, 1 << 20):
                words = [(text or "").encode().split() for text in texts[start:end]]
                found = find_fragments([word_codes(w) for w in words], tile_words)
                plain = [b" ".join(w) for w in words]
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[start:end].array, "n_words": [len(w) for w in words], "fragments": found,
                    "words": [p.decode() if f else None for p, f in zip(plain, found, strict=True)],
                    "plain_sha256": [sha256(p).hexdigest() for p in plain]})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInPandas(
        measure, f"doc_id {id_type}, n_words long, fragments array<{_FRAGMENT}>, words string, plain_sha256 string")
    rows = stored(rows.withColumn("number", F.monotonically_increasing_id()), "fragments")
    runs = join_fragments(rows.select("number", F.inline("fragments")))
    runs = runs.groupBy("number").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    repeating = rows.filter(F.size("fragments") > 0).drop("fragments").join(runs, "number", "left")
    repeating = repeating.select("doc_id", "n_words", F.coalesce("runs", F.array().cast(f"array<{_RUN}>")).alias("runs"), "words")

    def collapse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for text, found in zip(batch["words"], batch["runs"], strict=True):
                words, keep = text.split(" "), np.ones(text.count(" ") + 1, dtype=bool)
                for run in found:
                    keep[run["start"] + run["period"]: run["start"] + run["length"]] = False
                texts.append(" ".join(words[i] for i in np.flatnonzero(keep)))
            yield batch.drop(columns="words").assign(collapsed=texts)

    collapsed = repeating.mapInPandas(collapse, f"doc_id {id_type}, n_words long, runs array<{_RUN}>, collapsed string")
    still = rows.filter(F.size("fragments") == 0).select(
        "doc_id", "n_words", F.array().cast(f"array<{_RUN}>").alias("runs"), F.lit(None).cast("string").alias("collapsed"),
        F.col("plain_sha256").alias("collapsed_sha256"))
    return still.unionByName(collapsed.withColumn("collapsed_sha256", F.sha2("collapsed", 256)))
