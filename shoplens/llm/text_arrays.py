"""Words of many texts as numpy arrays, without a Python object per word.

A batch of texts becomes one byte buffer; words are runs of bytes between separators
and are known by a 64-bit hash. All functions take whole texts of any length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

#: White space: bytes 0x20 and 0x09 to 0x0D separate words.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Everything but ASCII letters and digits and non-ASCII bytes separates words.
NOT_ALNUM = np.ones(256, dtype=bool)
NOT_ALNUM[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1),
           *range(ord("0"), ord("9") + 1), *range(0x80, 0x100)]] = False

#: Odd multiplier of the rolling word hash, and the finaliser's two constants.
BASE = np.uint64(0x9E3779B97F4A7C15)
MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_power_table = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over the whole value."""
    h = (h ^ (h >> np.uint64(30))) * MIX_1
    h = (h ^ (h >> np.uint64(27))) * MIX_2
    return h ^ (h >> np.uint64(31))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE and its inverse modulo 2**64, raised to 0, 1, ... size - 1."""
    if len(_power_table[0]) < size:
        tables = []
        for base in (BASE, np.uint64(pow(int(BASE), -1, 2**64))):
            steps = np.full(2 * size, base)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        if size > 1 << 22:  # one very long text: do not keep its tables
            return tables[0], tables[1]
        _power_table[:] = tables
    return _power_table[0], _power_table[1]


def batches_by_bytes(texts: Sequence[str | None], limit: int = 1 << 18) -> Iterator[tuple[int, int]]:
    """Split a sequence of texts into (start, end) ranges of at most ``limit``
    characters each; a text above the limit gets a range of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        length = len(text) if text else 0
        if size and size + length > limit:
            yield start, i
            start, size = i, 0
        size += length
    if start < len(texts):
        yield start, len(texts)


@dataclass
class Words:
    """Words of a batch: ``hashes[i]`` spans bytes ``begins[i]:ends[i]`` of ``data``;
    the words of text ``t`` are ``bounds[t]:bounds[t + 1]``."""

    data: np.ndarray
    hashes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def words(texts: Sequence[str | None], separators: np.ndarray = SPACE) -> Words:
    """Hashed words of each text, A-Z lower-cased. Null texts have no words."""
    raw = [t.encode("utf-8", "replace").lower() if t else b"" for t in texts]
    data = np.frombuffer(b"\n".join(raw) + b"\n", dtype=np.uint8)
    starts = np.cumsum([0, *(len(r) + 1 for r in raw)])
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    np.take(~separators, data, out=inside[1:].view(bool))
    edge = np.diff(inside)
    begins, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    # The sum of code * BASE**position up to each byte gives any word's own sum as a
    # difference; the inverse power then removes where in the buffer the word stands.
    power, inverse = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * power[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[begins]) * inverse[begins])
    return Words(data, hashes, begins, ends, np.searchsorted(begins, starts))


def lower_words(texts: Sequence[str | None]) -> Words:
    """Words of letters and digits, in lower case in every script."""
    return words([t.lower() if t else t for t in texts], NOT_ALNUM)


def all_lower_words(texts: Sequence[str | None]) -> Words:
    """``lower_words`` of many texts at once, hashed batch by batch to save memory."""
    parts = [lower_words(texts[start:end]) for start, end in batches_by_bytes(texts)] or [lower_words([])]
    bytes_before = np.cumsum([0, *(len(p.data) for p in parts)])
    words_before = np.cumsum([0, *(len(p.hashes) for p in parts)])
    return Words(np.concatenate([p.data for p in parts]), np.concatenate([p.hashes for p in parts]),
                 np.concatenate([p.begins + n for p, n in zip(parts, bytes_before[:-1], strict=True)]),
                 np.concatenate([p.ends + n for p, n in zip(parts, bytes_before[:-1], strict=True)]),
                 np.append(np.concatenate([p.bounds[:-1] + n for p, n in zip(parts, words_before[:-1], strict=True)]), words_before[-1]))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of each text: sorted hashes and text bounds.

    A text with fewer words has one shingle, its whole sequence; without words, none.
    """
    h, counts = found.hashes, found.counts
    n = len(h)
    weights = np.multiply.accumulate(np.full(size, MIX_1))
    rolled = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        rolled[: n - k] += h[k:] * weights[k]
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(n) - found.bounds[owner]
    keep = place <= counts[owner] - size
    for t in np.flatnonzero((counts > 0) & (counts < size)):
        first, last = found.bounds[t], found.bounds[t + 1]
        rolled[first] = (h[first:last] * weights[: last - first]).sum() + np.uint64(last - first)
        keep[first] = True
    values, owner = mix(rolled[keep]), owner[keep]
    cuts = np.searchsorted(owner, np.arange(len(counts) + 1))
    for first, last in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        values[first:last].sort()
    fresh = np.ones(len(values), dtype=bool)
    fresh[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    values, owner = values[fresh], owner[fresh]
    return values, np.searchsorted(owner, np.arange(len(counts) + 1))


class HashLookup:
    """Finds 64-bit hashes in a sorted array; a table over their upper bits turns away
    most others at once."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = hashes
        self.shift = np.uint64(64 - min(24, max(16, len(hashes).bit_length() + 5)))
        self.near = np.zeros(1 << int(64 - self.shift), dtype=bool)
        self.near[(hashes >> self.shift).astype(np.intp)] = True

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indices of the wanted hashes that exist, and their first places in the array."""
        maybe = np.flatnonzero(self.near[(wanted >> self.shift).astype(np.intp)])
        if not len(maybe):
            return maybe, maybe
        at = np.minimum(np.searchsorted(self.hashes, wanted[maybe]), len(self.hashes) - 1)
        hit = self.hashes[at] == wanted[maybe]
        return maybe[hit], at[hit]
