"""Score text toxicity with a bidirectional gated recurrent network.

The network reads windows of words that overlap by half and pools its states by
attention. A word enters as two kinds of evidence learned from labelled texts: how
strongly the word itself marks toxic texts, and how strongly the runs of characters at
all of its positions do, which also covers compounds, prefixes and endings never seen
before. Long words, such as sentences in scripts without spaces, are read in overlapping
pieces. A document scores as its worst window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from shoplens.llm.samples import fit_on_sample
from shoplens.llm.text_arrays import MIX_1, HashLookup, Words, all_lower_words, batches_by_bytes, lower_words, mix

WINDOW, STRIDE = 32, 16
HIDDEN, INPUTS = 8, 4
#: Sizes in bytes of the runs of characters that are weighed besides the word itself.
RUNS = (4, 6, 9, 12)
#: Longer words are cut into pieces that start this many bytes apart and overlap by the
#: longest run, so that every run is whole in one of them.
PIECE = 24


def cut_long(found: Words) -> Words:
    """The same words with the pieces of each long word in its place."""
    size = found.ends - found.begins
    each = np.maximum(1, -(-(size - max(RUNS)) // PIECE))
    first = np.cumsum([0, *each])
    owner = np.repeat(np.arange(len(size)), each)
    place = np.arange(len(owner)) - first[owner]
    begins, hashes = found.begins[owner] + place * PIECE, found.hashes[owner]
    return Words(found.data, np.where(place > 0, mix(hashes + place.astype(np.uint64)), hashes), begins,
                 np.minimum(begins + PIECE + max(RUNS), found.ends[owner]), first[found.bounds])


def runs(found: Words, which: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, the runs of whole characters of the words ``which``: the place in
    ``which`` and the hash of every run."""
    size = (found.ends - found.begins)[which]
    owner = np.repeat(np.arange(len(which)), size)
    at = np.arange(len(owner)) + np.repeat(found.begins[which] - np.cumsum(size) + size, size)
    edge = (found.data & 0xC0) != 0x80
    owner, at = owner[edge[at]], at[edge[at]]
    room, rolled = found.ends[which][owner] - at, np.zeros(len(at), np.uint64)
    for length in range(1, max(RUNS) + 1):
        fits = room >= length
        owner, at, room, rolled = owner[fits], at[fits], room[fits], rolled[fits]
        rolled = rolled * MIX_1 + found.data[at + length - 1] + np.uint64(1)
        if length in RUNS:
            whole = edge[at + length]
            yield owner[whole], mix(rolled[whole])


@dataclass
class Evidence:
    """Hashes of telling words and runs in ascending order, with their weights."""

    hashes: np.ndarray
    weights: np.ndarray

    def __post_init__(self) -> None:
        self.lookup = HashLookup(self.hashes)

    def inputs(self, found: Words) -> np.ndarray:
        """For every word: its own weight, and the highest, lowest and mean weight of its telling runs."""
        _, which, back = np.unique(found.hashes, return_index=True, return_inverse=True)
        out, count = np.zeros((len(which), INPUTS), np.float32), np.ones(len(which), np.float32)
        word, at = self.lookup.find(found.hashes[which])
        out[word, 0] = self.weights[at]
        for owner, hashes in runs(found, which):
            run, at = self.lookup.find(hashes)
            owner, weights = owner[run], self.weights[at]
            np.maximum.at(out[:, 1], owner, weights)
            np.minimum.at(out[:, 2], owner, weights)
            out[:, 3] += np.bincount(owner, weights, len(which))
            count += np.bincount(owner, minlength=len(which))
        out[:, 3] /= np.maximum(1, count - 1)
        return out[back]


def learn_evidence(texts: Sequence[str], labels: np.ndarray, least: int = 3, telling: float = 0.1) -> Evidence:
    """Weigh words and runs of characters by their log-odds of standing in a toxic text.

    Each counts once for each different word before it, so that a passage copied into
    many texts weighs no more than one text. Log-odds are drawn towards 0 by their
    standard error. What has fewer than ``least`` such contexts, or a weight below
    ``telling``, is left out.
    """
    found = cut_long(all_lower_words(texts))
    label = np.repeat(labels, found.counts)
    before = np.concatenate([[np.uint64(0)], found.hashes])[:len(found.hashes)]
    pairs = mix(found.hashes * np.uint64(3) + before) * np.uint64(2) + label.astype(np.uint64)
    once = np.unique(pairs, return_index=True)[1]
    _, which, back = np.unique(found.hashes[once], return_index=True, return_inverse=True)
    which, word_toxic, word_all = once[which], np.bincount(back, label[once]), np.bincount(back)
    hashes, weights = [np.zeros(1, np.uint64)], [np.zeros(1)]
    for owner, marks in chain([(np.arange(len(which)), found.hashes[which])], runs(found, which)):
        if not len(marks):
            continue
        kinds, place = np.unique(marks, return_inverse=True)
        toxic = np.bincount(place, word_toxic[owner], len(kinds))
        clean = np.bincount(place, word_all[owner], len(kinds)) - toxic
        share = toxic.sum() / max(1, toxic.sum() + clean.sum())
        a, b = toxic + 2 * share, clean + 2 * (1 - share)
        odds = np.log(a / b) - np.log(share / (1 - share))
        odds = np.sign(odds) * np.maximum(np.abs(odds) - np.sqrt(1 / a + 1 / b), 0) / 3
        keep = (toxic + clean >= least) & (np.abs(odds) >= telling)
        hashes.append(kinds[keep])
        weights.append(odds[keep])
    hashes, weights = np.concatenate(hashes), np.concatenate(weights)
    order = np.argsort(hashes)
    return Evidence(hashes[order], weights[order].astype(np.float32))


def windows(counts: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word indices of every window of every text, where they exist, and the text."""
    each = np.where(counts > 0, np.maximum(0, -(-(counts - WINDOW) // STRIDE)) + 1, 0)
    owner = np.repeat(np.arange(len(counts)), each)
    place = (np.arange(len(owner)) - (np.cumsum(each) - each)[owner]) * STRIDE
    steps = place[:, None] + np.arange(WINDOW)
    real = steps < counts[owner][:, None]
    return np.where(real, bounds[owner][:, None] + steps, 0), real, owner


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class RecurrentNet:
    """Two gated recurrent layers, one per direction, attention pooling and a logistic output."""

    def __init__(self, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        # For each direction: input, recurrent and constant weights of the update gate,
        # the reset gate and the candidate state, side by side.
        self.weights = [draw(2, INPUTS, 3 * HIDDEN), draw(2, HIDDEN, 3 * HIDDEN), np.zeros((2, 3 * HIDDEN), np.float32),
                        draw(2 * HIDDEN), draw(2 * HIDDEN), np.zeros(1, np.float32)]

    def _states(self, x: np.ndarray, way: int, keep: list | None = None) -> np.ndarray:
        """States after each step, over inputs shaped (step, window, INPUTS)."""
        enter, recur, constant = (w[way] for w in self.weights[:3])
        driven = x @ enter + constant
        h = np.zeros((x.shape[1], HIDDEN), np.float32)
        states = np.empty((*x.shape[:2], HIDDEN), np.float32)
        for t in range(len(x)):
            pull = h @ recur
            gates = _sigmoid(driven[t, :, :2 * HIDDEN] + pull[:, :2 * HIDDEN])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            fresh = np.tanh(driven[t, :, 2 * HIDDEN:] + reset * pull[:, 2 * HIDDEN:])
            if keep is not None:
                keep.append((h, update, reset, fresh, pull[:, 2 * HIDDEN:]))
            h = fresh + update * (h - fresh)
            states[t] = h
        return states

    def forward(self, x: np.ndarray, real: np.ndarray, keep: tuple[list, list] | None = None) -> tuple:
        ahead = self._states(x, 0, keep and keep[0])
        back = self._states(x[::-1], 1, keep and keep[1])[::-1]
        both = np.concatenate([ahead, back], 2)
        focus = np.where(real.T, both @ self.weights[3], -1e9)
        focus = np.exp(focus - focus.max(0))
        focus /= focus.sum(0)
        pooled = (focus[:, :, None] * both).sum(0)
        return _sigmoid(pooled @ self.weights[4] + self.weights[5][0]), pooled, focus, both

    def slopes(self, x: np.ndarray, real: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        """Gradient of the mean log loss for each array of weights."""
        keep: tuple[list, list] = ([], [])
        p, pooled, focus, both = self.forward(x, real, keep)
        error = (p - target) / len(target)
        out = [np.zeros_like(w) for w in self.weights]
        out[4], out[5] = error @ pooled, error.sum(keepdims=True)
        on_pooled = error[:, None] * self.weights[4]
        on_focus = (both * on_pooled).sum(2)
        on_focus = focus * (on_focus - (focus * on_focus).sum(0))
        out[3] = np.tensordot(on_focus, both, 2)
        on_both = focus[:, :, None] * on_pooled + on_focus[:, :, None] * self.weights[3]
        for way, (inputs, on_states) in enumerate(((x, on_both[:, :, :HIDDEN]), (x[::-1], on_both[::-1, :, HIDDEN:]))):
            recur = self.weights[1][way]
            on_h = np.zeros_like(on_states[0])
            for t in range(len(inputs) - 1, -1, -1):
                h, update, reset, fresh, pull = keep[way][t]
                on_h = on_h + on_states[t]
                on_fresh = on_h * (1 - update) * (1 - fresh * fresh)
                on_update = on_h * (h - fresh) * update * (1 - update)
                on_reset = on_fresh * pull * reset * (1 - reset)
                on_driven = np.concatenate([on_update, on_reset, on_fresh], 1)
                on_pull = np.concatenate([on_update, on_reset, on_fresh * reset], 1)
                out[0][way] += inputs[t].T @ on_driven
                out[1][way] += h.T @ on_pull
                out[2][way] += on_driven.sum(0)
                on_h = on_h * update + on_pull @ recur.T
        return out


@dataclass
class ToxicityModel:
    evidence: Evidence
    net: RecurrentNet

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """Largest window probability of each text; 0 without words."""
        scores = np.zeros(len(texts))
        for start, end in batches_by_bytes(texts):
            found = cut_long(lower_words(texts[start:end]))
            if not len(found.hashes):
                continue
            inputs = self.evidence.inputs(found)
            steps, real, owner = windows(found.counts, found.bounds)
            for a in range(0, len(steps), 4096):
                x = inputs[steps[a:a + 4096]] * real[a:a + 4096, :, None]
                p = self.net.forward(np.ascontiguousarray(x.transpose(1, 0, 2)), real[a:a + 4096])[0]
                np.maximum.at(scores, owner[a:a + 4096] + start, p)
        return scores


def fit_toxicity(texts: Sequence[str], labels: Sequence[int], epochs: int = 20, batch: int = 128, rate: float = 0.02,
                 seed: int = 1) -> ToxicityModel:
    """Learn evidence, then train the network on windows of labelled texts.

    A toxic text's label is put on its window with the strongest evidence. Clean texts
    give their strongest window, the likeliest false alarm, and one at random. A quarter
    of the windows, drawn anew each time, hide the weights of whole words, so that the
    network also learns to judge words never seen before.
    """
    rng = np.random.default_rng(seed)
    target = np.asarray(labels, dtype=np.float64)
    evidence = learn_evidence(texts, target)
    found = cut_long(all_lower_words(texts))
    inputs = evidence.inputs(found)
    steps, real, owner = windows(found.counts, found.bounds)
    strength = (np.maximum(inputs[:, :2].max(1), 0)[steps] * real).sum(1)
    strongest = np.lexsort((-strength, owner))
    strongest = strongest[np.unique(owner[strongest], return_index=True)[1]]
    drawn = rng.permutation(len(owner))
    drawn = drawn[np.unique(owner[drawn], return_index=True)[1]]
    rows = np.unique(np.concatenate([strongest, drawn[target[owner[drawn]] == 0]]))
    x = inputs[steps[rows]] * real[rows][:, :, None]
    y, real = target[owner[rows]], real[rows]
    net = RecurrentNet(seed)
    squares = [np.full_like(w, 1e-6) for w in net.weights]
    for epoch in range(epochs):
        order = rng.permutation(len(rows))
        for start in range(0, len(order), batch):
            part = order[start:start + batch]
            seen = x[part].transpose(1, 0, 2)
            seen[:, rng.random(len(part)) < 0.25, 0] = 0
            for w, s, g in zip(net.weights, squares, net.slopes(seen, real[part], y[part]), strict=True):
                s *= 0.95
                s += 0.05 * g * g
                w -= rate * (1 - epoch / epochs) * g / (np.sqrt(s) + 1e-4)
    return ToxicityModel(evidence, net)


def toxicity_scorer(docs: DataFrame, labelled: DataFrame, per_class: int = 1_500,
                    max_chars: int = 20_000) -> Callable[[list[str | None]], np.ndarray]:
    """A function that scores whole texts between 0 and 1; higher is more toxic.

    ``docs`` needs doc_id and text; ``labelled`` has (doc_id, label) with label 1 for toxic
    texts. The model is fitted on at most ``per_class`` documents of each label, none
    longer than ``max_chars``. Null texts and texts without words score 0. Where only one
    label can be learned, every score is that label; with no labels at all it is 0.
    """
    def fit(texts: list[str], labels: list[int]) -> ToxicityModel | float:
        return fit_toxicity(texts, labels) if len(set(labels)) == 2 else float(max(labels, default=0))

    model = docs.sparkSession.sparkContext.broadcast(fit_on_sample(docs, labelled, per_class, max_chars, fit))
    return lambda texts: np.full(len(texts), model.value) if isinstance(model.value, float) else model.value.score(texts)


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """doc_id and score of every row by ``toxicity_scorer``; repeated rows score alike."""
    scorer = toxicity_scorer(docs, labelled)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scorer(batch["text"].tolist())})

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")
