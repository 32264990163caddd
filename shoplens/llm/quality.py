"""Score text quality with a generalised additive model.

Each feature of a text is binned; a score is the sum of one table entry per feature and
per chosen pair of features, through a logistic function. Tables are learned by
boosting: in turn, each gets a shallow tree's worth of correction.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from shoplens.llm.samples import fit_on_sample
from shoplens.llm.text_arrays import batches_by_bytes, shingles, words

FEATURES = ("letters", "capitals", "digits", "signs", "line breaks", "word length", "words",
            "distinct words", "distinct triples", "non-ASCII")
BINS, PAIR_BINS = 32, 8

_KINDS = np.zeros((256, 5), dtype=np.int64)
for _byte in range(256):
    _char = chr(_byte)
    _KINDS[_byte] = (_byte >= 128 or _char.isalpha(), _byte < 128 and _char.isupper(), _byte < 128 and _char.isdigit(),
                     32 < _byte < 127 and not _char.isalnum(), _char == "\n")


def text_features(texts: Sequence[str | None]) -> np.ndarray:
    """One row per text over all of its bytes and words; null counts as empty."""
    out = np.zeros((len(texts), len(FEATURES)))
    for start, end in batches_by_bytes(texts):
        part = texts[start:end]
        found = words(part)
        counts = found.counts
        distinct = [np.diff(shingles(found, size)[1]) for size in (1, 3)]
        for i, text in enumerate(part):
            seen = np.bincount(np.frombuffer(text.encode("utf-8", "replace") if text else b"", np.uint8), minlength=256)
            size = max(1, seen.sum())
            letters, capitals, digits, signs, breaks = seen @ _KINDS
            n = max(1, counts[i])
            out[start + i] = (letters / size, capitals / max(1, letters), digits / size, signs / size, breaks / size, size / n,
                              np.log1p(counts[i]), distinct[0][i] / n, distinct[1][i] / max(1, n - 2), seen[128:].sum() / size)
    return out


@dataclass
class AdditiveModel:
    """``tables[j]`` belongs to feature j, ``pair_tables[p]`` to the features ``pairs[p]``."""

    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray
    base: float

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, features[:, j], side="right") for j, e in enumerate(self.edges)], 1)

    def logits(self, bins: np.ndarray) -> np.ndarray:
        total = self.base + self.tables[np.arange(bins.shape[1]), bins].sum(1)
        coarse = bins * PAIR_BINS // BINS
        for (a, b), table in zip(self.pairs, self.pair_tables, strict=True):
            total = total + table[coarse[:, a], coarse[:, b]]
        return total

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logits(self.bins(text_features(texts)))))


def _gain(g: np.ndarray, h: np.ndarray, ridge: float) -> np.ndarray:
    return g * g / (h + ridge)


def _tree(g: np.ndarray, h: np.ndarray, depth: int, ridge: float) -> np.ndarray:
    """Leaf values per bin of the tree that best fits slopes ``g`` with curvature ``h``."""
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gains = _gain(left_g, left_h, ridge) + _gain(g.sum() - left_g, h.sum() - left_h, ridge)
        cut = int(gains.argmax()) + 1
        if gains[cut - 1] > _gain(g.sum(), h.sum(), ridge) + 1e-9:
            return np.concatenate([_tree(g[:cut], h[:cut], depth - 1, ridge), _tree(g[cut:], h[cut:], depth - 1, ridge)])
    return np.full(len(g), g.sum() / (h.sum() + ridge))


def _pair_tree(g: np.ndarray, h: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """The best cut of a grid into four quarters: its gain and the leaf value per cell."""
    sums = [np.pad(np.cumsum(np.cumsum(x, 0), 1), ((1, 0), (1, 0))) for x in (g, h)]
    quarter = lambda s: (s[1:-1, 1:-1], s[1:-1, -1:] - s[1:-1, 1:-1], s[-1:, 1:-1] - s[1:-1, 1:-1],
                         s[-1, -1] - s[1:-1, -1:] - s[-1:, 1:-1] + s[1:-1, 1:-1])
    parts = list(zip(*(quarter(s) for s in sums), strict=True))
    gains = sum(_gain(a, b, ridge) for a, b in parts)
    row, column = np.unravel_index(int(gains.argmax()), gains.shape)
    leaf = [float(a[row, column] / (b[row, column] + ridge)) for a, b in parts]
    values = np.empty_like(g)
    values[:row + 1, :column + 1], values[:row + 1, column + 1:] = leaf[0], leaf[1]
    values[row + 1:, :column + 1], values[row + 1:, column + 1:] = leaf[2], leaf[3]
    return float(gains[row, column]), values


def fit_additive(features: np.ndarray, labels: np.ndarray, prior: float, rounds: int = 150, rate: float = 0.15,
                 pairs: int = 5, ridge: float = 2.0) -> AdditiveModel:
    """Boost the features' tables in turn, then those of the pairs that still explain most.

    Samples are weighted so that label 1 has the share ``prior``.
    """
    edges = [np.unique(np.quantile(column, np.arange(1, BINS) / BINS)) for column in features.T]
    model = AdditiveModel(edges, np.zeros((features.shape[1], BINS)), [], np.zeros((0, PAIR_BINS, PAIR_BINS)),
                          float(np.log(prior / (1 - prior))))
    bins = model.bins(features)
    coarse = bins * PAIR_BINS // BINS
    share = labels.mean()
    weight = np.where(labels == 1, prior / share, (1 - prior) / (1 - share))
    logit = model.logits(bins)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-logit))
        return weight * (labels - p), weight * p * (1 - p)

    for _ in range(rounds):
        for j in range(features.shape[1]):
            g, h = (np.bincount(bins[:, j], x, BINS) for x in slopes())
            step = rate * _tree(g, h, 2, ridge)
            model.tables[j] += step
            logit += step[bins[:, j]]

    def grids(pair: tuple[int, int]) -> list[np.ndarray]:
        cell = coarse[:, pair[0]] * PAIR_BINS + coarse[:, pair[1]]
        return [np.bincount(cell, x, PAIR_BINS ** 2).reshape(PAIR_BINS, PAIR_BINS) for x in slopes()]

    ranked = sorted(combinations(range(features.shape[1]), 2), key=lambda pair: -_pair_tree(*grids(pair), ridge)[0])
    model.pairs = ranked[:pairs]
    model.pair_tables = np.zeros((len(model.pairs), PAIR_BINS, PAIR_BINS))
    for _ in range(rounds // 3):
        for table, pair in zip(model.pair_tables, model.pairs, strict=True):
            step = rate * _pair_tree(*grids(pair), ridge)[1]
            table += step
            logit += step[coarse[:, pair[0]], coarse[:, pair[1]]]
    return model


def quality_scorer(docs: DataFrame, labelled: DataFrame, per_class: int = 2_000,
                   max_chars: int = 20_000) -> Callable[[list[str | None]], np.ndarray]:
    """A function that scores whole texts between 0 and 1; higher is better.

    ``docs`` needs doc_id and text; ``labelled`` has (doc_id, label) with label 1 for good
    texts. The model is fitted on at most ``per_class`` documents of each label, none
    longer than ``max_chars``. Null texts score as empty ones. Where only one label can be
    learned, every score is that label; with no labels at all it is 0.5.
    """
    share = {row.label: row["count"] for row in labelled.dropna().groupBy("label").count().collect()}

    def fit(texts: list[str], labels: list[int]) -> AdditiveModel | float:
        if len(set(labels)) < 2:
            return float(labels[0]) if labels else 0.5
        return fit_additive(text_features(texts), np.array(labels, dtype=float), share[1] / sum(share.values()))

    model = docs.sparkSession.sparkContext.broadcast(fit_on_sample(docs, labelled, per_class, max_chars, fit))
    return lambda texts: np.full(len(texts), model.value) if isinstance(model.value, float) else model.value.score(texts)


def score_quality(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """doc_id and score of every row by ``quality_scorer``; repeated rows score alike."""
    scorer = quality_scorer(docs, labelled)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scorer(batch["text"].tolist())})

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")
