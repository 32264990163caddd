"""Periodic runs against a brute-force search, in one tile and in many."""

from __future__ import annotations

import hashlib
import random

import pytest

from shoplens.llm.periodic_runs import find_runs

SCHEMA = "doc_id long, text string, runs string"


def brute_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, period, length in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts() -> list[str | None]:
    """Invented texts full of nested, neighbouring and broken repeats."""
    rng = random.Random(5)
    texts: list[str | None] = [None, "", " \n\t ", "a", "a a a a a", "a a a a a a", "a b " * 4, "a b a b a b a", "x " * 700,
                               ("a a a a a a b " * 40), "ab c " * 9, "same text", "same text"]
    for _ in range(250):
        words: list[str] = []
        while len(words) < rng.choice((20, 90, 600)):
            phrase = [rng.choice("abc") for _ in range(rng.choice((1, 2, 3, 5, 8, 13, 40)))]
            words += (phrase * 12)[: rng.randrange(1, 1 + len(phrase) * rng.choice((1, 5, 9)))]
        texts.append(rng.choice((" ", "\n", " \t ")).join(words))
    return texts


@pytest.mark.parametrize("tile_words", [1 << 17, 64, 16])
def test_runs_equal_brute_force(spark, tile_words):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)
    rows = {r.doc_id: r for r in find_runs(docs, tile_words).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        expected = brute_runs(words)
        assert [tuple(r) for r in rows[i].runs] == expected, text
        kept = collapse(words, expected)
        assert rows[i].n_words == len(words)
        assert rows[i].collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        assert not expected or rows[i].collapsed == kept


def test_a_very_long_text_and_an_empty_table(spark):
    # Invented: 300,000 different words, then a phrase of 50,000 words five times.
    words = [f"w{i}" for i in range(300_000)] + [f"p{i}" for i in range(50_000)] * 5
    row = find_runs(spark.createDataFrame([(None, " ".join(words), "")], SCHEMA)).first()
    assert [tuple(r) for r in row.runs] == [(300_000, 50_000, 250_000)] and row.doc_id is None
    assert row.collapsed == " ".join(words[:350_000])
    assert find_runs(spark.createDataFrame([], SCHEMA)).count() == 0
