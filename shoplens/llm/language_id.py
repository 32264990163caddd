"""Tell the language of texts with a convolutional network over bytes.

Filters of several widths slide over a window of bytes; the largest response of each
filter in the window feeds a softmax over the languages. A document's score is the mean
over all windows of its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.samples import pick_per_class
from shoplens.llm.text_arrays import batches_by_bytes

WINDOW = 512
WIDTHS = (2, 3, 4)
#: Places in a window at which every filter fits.
SPAN = WINDOW - max(WIDTHS) + 1
FILTERS = 12
UNKNOWN = "und"


def byte_windows(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased UTF-8 bytes cut into rows of WINDOW bytes, padded with zeros; for
    each row its text's index and number of bytes."""
    raw = [t.lower().encode("utf-8", "replace") if t else b"" for t in texts]
    sizes = np.array([len(r) for r in raw])
    rows = -(-sizes // WINDOW)
    padded = b"".join(r.ljust(n * WINDOW, b"\0") for r, n in zip(raw, rows.tolist(), strict=True))
    owner = np.repeat(np.arange(len(raw)), rows)
    place = np.arange(len(owner)) - (np.cumsum(rows) - rows)[owner]
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW), owner, np.minimum(sizes[owner] - place * WINDOW, WINDOW)


@dataclass
class ByteConvNet:
    """``filters[k][j]`` maps the byte at offset j under filters of width WIDTHS[k] to
    their responses; ``out`` and ``bias`` map pooled responses to languages."""

    languages: list[str]
    filters: list[np.ndarray]
    out: np.ndarray
    bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Largest responses per window and filter, and where they are."""
        tops, places = [], []
        for table in self.filters:
            response = table[0][windows[:, :SPAN]]
            for offset in range(1, len(table)):
                response += table[offset][windows[:, offset:offset + SPAN]]
            places.append(response.argmax(1))
            tops.append(np.take_along_axis(response, places[-1][:, None], 1)[:, 0])
        return np.maximum(np.concatenate(tops, 1), 0), places

    @cached_property
    def pair_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Summed responses to each pair of bytes: at offsets 0 and 1 for all filters,
        at offsets 2 and 3 for those of width 3 and 4."""
        two, three, four = self.filters
        pair = lambda a, b: (a[:, None] + b[None, :]).reshape(65536, FILTERS)
        nothing = np.zeros_like(two[0])
        return (np.concatenate([pair(two[0], two[1]), pair(three[0], three[1]), pair(four[0], four[1])], 1),
                np.concatenate([pair(three[2], nothing), pair(four[2], four[3])], 1))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        first, second = self.pair_tables
        pairs = windows[:, :-1].astype(np.intp) * 256 + windows[:, 1:]
        response = first.take(pairs[:, :SPAN], axis=0, mode="clip")
        response[:, :, FILTERS:] += second.take(pairs[:, 2:SPAN + 2], axis=0, mode="clip")
        while (span := response.shape[1]) > 1:  # halving keeps each step on long rows
            half = -(-span // 2)
            response = np.maximum(response[:, :half], response[:, span - half:])
        return _softmax(np.maximum(response[:, 0], 0) @ self.out + self.bias)

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; ``und`` and 0 without a letter."""
        total = np.zeros((len(texts), len(self.languages)))
        weight = np.zeros(len(texts))
        for start, end in batches_by_bytes(texts):
            windows, owner, sizes = byte_windows(texts[start:end])
            for a in range(0, len(windows), 64):
                b = a + 64
                np.add.at(total, owner[a:b] + start, self.probabilities(windows[a:b]) * sizes[a:b, None])
                np.add.at(weight, owner[a:b] + start, sizes[a:b])
        total /= np.maximum(weight, 1)[:, None]
        known = np.array([bool(t and any(map(str.isalpha, t))) for t in texts], dtype=bool)
        names = [self.languages[i] if k else UNKNOWN for i, k in zip(total.argmax(1), known, strict=True)]
        return names, np.where(known, np.clip(total.max(1), 0, 1), 0.0)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit_network(texts: Sequence[str], languages: Sequence[str], epochs: int = 8, batch: int = 64,
                rate: float = 0.01, seed: int = 1) -> ByteConvNet:
    """Train by gradient descent with per-weight step sizes on windows of labelled texts."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    windows, owner, sizes = byte_windows(texts)
    windows, owner = windows[sizes >= 32], owner[sizes >= 32]
    target = np.array([names.index(x) for x in languages])[owner]
    net = ByteConvNet(names, [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                      rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(names))).astype(np.float32),
                      np.zeros(len(names), np.float32))
    weights = [*net.filters, net.out, net.bias]
    squares = [np.full_like(w, 1e-8) for w in weights]
    columns = np.arange(FILTERS)
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for start in range(0, len(order), batch):
            rows = order[start:start + batch]
            pooled, places = net.pooled(windows[rows])
            error = _softmax(pooled @ net.out + net.bias)
            error[np.arange(len(rows)), target[rows]] -= 1
            error /= len(rows)
            back = (error @ net.out.T) * (pooled > 0)
            slopes = [np.zeros_like(f) for f in net.filters]
            for k, (slope, place) in enumerate(zip(slopes, places, strict=True)):
                for offset in range(len(slope)):
                    seen = windows[rows][np.arange(len(rows))[:, None], place + offset]
                    np.add.at(slope[offset], (seen, columns[None, :]), back[:, k * FILTERS:(k + 1) * FILTERS])
            for w, s, g in zip(weights, squares, [*slopes, pooled.T @ error, error.sum(0)], strict=True):
                s *= 0.95
                s += 0.05 * g * g
                w -= rate * g / (np.sqrt(s) + 1e-4)
    return net


def sample_windows(docs: DataFrame, labelled: DataFrame, per_language: int, cuts: int = 4) -> tuple[list[str], list[str]]:
    """``cuts`` stretches, spread over the text, of at most ``per_language`` documents
    of each language; ``labelled`` has (doc_id, label)."""
    classes = pick_per_class(labelled, per_language)
    stretches = F.array(*(F.substring("text", (F.length("text") * k / cuts).cast("int") + 1, F.lit(WINDOW)) for k in range(cuts)))
    rows = (docs.filter(F.col("doc_id").isin(list(classes)) & F.col("text").isNotNull())
            .select("doc_id", stretches.alias("parts")).dropDuplicates(["doc_id"]).collect())
    pairs = [(part, classes[row.doc_id]) for row in sorted(rows, key=lambda r: r.doc_id) for part in dict.fromkeys(row.parts)]
    return [p for p, _ in pairs], [c for _, c in pairs]


def detect_language(docs: DataFrame, labelled: DataFrame, per_language: int = 250) -> DataFrame:
    """Predict the language of every document's whole text.

    ``docs`` needs doc_id and text; ``labelled`` has (doc_id, label) of the rows to learn
    from. Returns doc_id, lang_pred and score, one row per input row. Null texts and
    texts without a letter are ``und`` with score 0, and so is every text when there is
    nothing to learn from. Number signs such as "½" are no letters. Stretches under 32 bytes
    are not learned from, but are predicted like others. Repeated rows are predicted alike.
    """
    texts, languages = sample_windows(docs, labelled, per_language)
    model = docs.sparkSession.sparkContext.broadcast(fit_network(texts, languages) if texts else None)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            names, scores = model.value.predict(texts) if model.value else ([UNKNOWN] * len(texts), 0.0)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": names, "score": scores})

    return docs.select("doc_id", "text").mapInPandas(predict, "doc_id long, lang_pred string, score double")
