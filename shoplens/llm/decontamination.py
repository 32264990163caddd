"""Find benchmark passages in training documents by spaced seeds.

A mask names the words of a short window that count; the others may differ. The counting
words of every window are hashed, in documents and benchmark items alike. Where both share
a hash they are laid side by side and compared word by word, which rejects chance matches.

The masks are chosen so that no passage escapes them: however its different words are
spread, at least one window has only equal words where some mask counts them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame

from shoplens.llm.samples import filter_texts
from shoplens.llm.text_arrays import MIX_2, HashLookup, Words, batches_by_bytes, lower_words, mix

#: A stretch scores 1 for each equal word and loses this much for each different one.
PENALTY = 2
#: Masks by the score that an item's passages need: 1 for a word that counts, 0 for one that
#: may differ. Higher scores use the last entry.
MASKS = {
    1: ("1",),
    2: ("11",),
    3: ("111",),
    4: ("1111", "10111"),
    5: ("11111", "110111", "101111"),
    6: ("11111", "110111", "1101011"),
    7: ("101111", "10111001"),
}
#: Words compared at once when items are laid beside documents.
CELLS = 1 << 20
HITS = "doc_id long, item_id long, matched_words int, item_words int, first_word long"


def least_score(item_words: int, enough: int) -> int:
    """The score from which a stretch of an item counts as a passage."""
    return math.ceil(min(enough, 0.6 * item_words))


def seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """The hash of the words that ``mask`` counts, for each window that it fits in."""
    size = max(0, len(hashes) - len(mask) + 1)
    rolled = np.zeros(size, np.uint64)
    for place, counts in enumerate(mask):
        if counts == "1":
            rolled = rolled * MIX_2 + hashes[place:place + size]
    return mix(rolled)


def spread(each: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes, laid end to end: each element's group and place in it."""
    group = np.repeat(np.arange(len(each)), each)
    return group, np.arange(len(group)) - (np.cumsum(each) - each)[group]


@dataclass
class SeedIndex:
    """Seeds of a block of benchmark items, by mask, and the items' words."""

    item_ids: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    scores: np.ndarray
    masks: dict[str, tuple[HashLookup, np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, item_ids: Sequence[int], texts: Sequence[str], enough: int) -> SeedIndex:
        found = lower_words(texts)
        scores = [least_score(n, enough) for n in found.counts.tolist()]
        rows: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        for item, (first, last) in enumerate(zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist(), strict=True)):
            for mask in MASKS[min(scores[item], max(MASKS))] if last > first else ():
                own = seeds(found.hashes[first:last], mask)
                rows.setdefault(mask, []).append((own, np.stack([np.full(len(own), item), np.arange(len(own))], 1)))
        masks = {}
        for mask, parts in rows.items():
            values, sources = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
            order = np.argsort(values, kind="stable")
            distinct, first = np.unique(values[order], return_index=True)
            masks[mask] = (HashLookup(distinct), np.append(first, len(order)), sources[order])
        return cls(np.asarray(item_ids), found.hashes, found.bounds, np.array(scores), masks)

    def alignments(self, found: Words) -> Iterator[np.ndarray]:
        """Distinct (text, item, word at which the item would start) of the seeds shared
        under each mask, in blocks."""
        for mask, (lookup, first, sources) in self.masks.items():
            where, at = lookup.find(seeds(found.hashes, mask))
            each = first[at + 1] - first[at]
            blocks = np.cumsum(each) // CELLS
            for block in np.unique(blocks):
                part = np.flatnonzero(blocks == block)
                group, rank = spread(each[part])
                source, word = sources[first[at[part]][group] + rank], where[part][group]
                text = np.searchsorted(found.bounds, word, side="right") - 1
                start = word - source[:, 1]
                order = np.lexsort((start, source[:, 0], text))
                rows = np.stack([text, source[:, 0], start], 1)[order]
                yield rows[np.append(True, (rows[1:] != rows[:-1]).any(1))[:len(rows)]]

    def compare(self, found: Words, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For alignments: the best stretch's score, all equal words, and the first word laid beside the item."""
        text, item, start = rows.T
        begin = np.maximum(start, found.bounds[text])
        size = np.minimum(start + self.bounds[item + 1] - self.bounds[item], found.bounds[text + 1]) - begin
        row, place = spread(size)
        equal = found.hashes[begin[row] + place] == self.hashes[(self.bounds[item] + begin - start)[row] + place]
        total = np.cumsum(np.where(equal, 1, -PENALTY))
        # Each row's sums are moved below all earlier ones, so the running minimum starts anew.
        before = np.concatenate([[0], total[:-1]]) - row * (2 * (PENALTY + 1) * len(row))
        stretch = total - row * (2 * (PENALTY + 1) * len(row)) - np.minimum.accumulate(before)
        first = np.cumsum(size) - size
        return np.maximum.reduceat(stretch, first), np.add.reduceat(equal, first, dtype=np.int64), begin - found.bounds[text]

    def overlaps(self, found: Words) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item_id, equal words, item's words, first word) of each item's best
        verified place in each text."""
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for rows in self.alignments(found):
            blocks = np.cumsum(np.diff(self.bounds)[rows[:, 1]]) // CELLS
            for part in np.split(rows, np.flatnonzero(np.diff(blocks)) + 1) if len(rows) else ():
                score, matched, place = self.compare(found, part)
                good = score >= self.scores[part[:, 1]]
                for text, item, count, first in zip(*part[good, :2].T.tolist(), matched[good].tolist(), place[good].tolist(), strict=True):
                    best[text, item] = max(best.get((text, item), (0, 0)), (count, -first))
        for (text, item), (matched, place) in best.items():
            yield text, int(self.item_ids[item]), matched, int(self.bounds[item + 1] - self.bounds[item]), -place


def benchmark_blocks(benchmark: DataFrame, enough: int, block_chars: int) -> Iterator[SeedIndex]:
    """Index the benchmark in blocks of at most ``block_chars`` characters, or one item."""
    ids, texts, size = [], [], 0
    for row in benchmark.select("item_id", "text").dropna().distinct().orderBy("item_id", "text").toLocalIterator():
        if texts and size + len(row.text) > block_chars:
            yield SeedIndex.build(ids, texts, enough)
            ids, texts, size = [], [], 0
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text)
    if texts:
        yield SeedIndex.build(ids, texts, enough)


def find_contamination(docs: DataFrame, benchmark: DataFrame, enough: int = 10, block_chars: int = 10_000_000) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text. Words are runs of
    letters and digits; case does not count. A passage counts when its equal words, less
    twice its different ones, come to ``enough``, or to 0.6 of the words of a short item.
    Returns one row per document and item: doc_id, item_id, matched_words, item_words and
    first_word, the passage's place in the document. Null and empty texts match nothing;
    repeated rows give repeated results. A large benchmark is matched block by block, each
    against all documents, without a shuffle.
    """
    def scan(index: SeedIndex) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                texts, rows = batch["text"].tolist(), []
                for start, end in batches_by_bytes(texts):
                    found = lower_words(texts[start:end])
                    rows += [(batch["doc_id"].iloc[start + text], *hit) for text, *hit in shared.value.overlaps(found)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "matched_words", "item_words", "first_word"])

        return docs.select("doc_id", "text").mapInPandas(match, HITS)

    parts = [scan(index) for index in benchmark_blocks(benchmark, enough, block_chars)]
    return reduce(DataFrame.unionAll, parts) if parts else docs.sparkSession.createDataFrame([], HITS)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows whose text has no benchmark passage, with all their columns."""
    for index in benchmark_blocks(benchmark, enough=10, block_chars=10_000_000):
        docs = filter_texts(docs, _without_overlap(docs.sparkSession.sparkContext.broadcast(index)))
    return docs


def _without_overlap(index: Broadcast[SeedIndex]) -> Callable[[list[str | None]], np.ndarray]:
    def clean(texts: list[str | None]) -> np.ndarray:
        kept = np.ones(len(texts), dtype=bool)
        for start, end in batches_by_bytes(texts):
            kept[[start + text for text, *_ in index.value.overlaps(lower_words(texts[start:end]))]] = False
        return kept
    return clean
