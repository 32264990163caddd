"""Linked documents and vectors, and benchmark passages, against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from shoplens.llm import decontamination, jobs, ngram_join, vector_dedup
from shoplens.llm.text_arrays import lower_words


def components(ids, linked):
    """Smallest id reachable from each id."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(label[a], label[b])
            changed |= label[a] != least or label[b] != least
            label[a] = label[b] = least
    return label


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_equal_brute_force(spark, width, percent):
    # Made-up texts: near copies of three bases, short texts and odd rows.
    rng = random.Random(5)
    texts = [None, "", "  \n", "One", "one", "a b", "A B", "Ünder Way now", "word " * 30_000]
    for length in (12, 18, 25, 150):
        base = [f"w{rng.randrange(400)}" for _ in range(length)]
        for _ in range(40):
            copy = list(base)
            for _ in range(rng.choice((0, 0, 1, 1, 2, 4))):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(50)}"
            texts.append(" ".join(copy[:rng.choice((length, length, length - 1))]))
    docs = list(enumerate(texts, 10))
    rng.shuffle(docs)
    found = ngram_join.link_similar(spark.createDataFrame(docs, "doc_id long, text string").repartition(5), width, percent)
    sets = {i: shingle_set(t, width) for i, t in docs}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    label = components(sets, linked)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == {i: (len(s), label[i]) for i, s in sets.items()}


def test_no_documents_link_in_an_empty_table(spark):
    assert ngram_join.link_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_linked_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    x = (centres[rng.integers(0, 40, 1500)] + rng.normal(size=(1500, 16)) * rng.choice([0.05, 0.25, 0.6], (1500, 1))).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [1.0, 2.0]), (2005, [])]
    found = {r.vec_id: r for r in vector_dedup.link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    assert [found[i].n_links for i in range(1500)] == near.sum(1).tolist()
    label = components(range(1500), np.argwhere(near).tolist())
    assert [found[i].component_id for i in range(1500)] == [label[i] for i in range(1500)]
    assert all(found[i].n_links == 0 and found[i].kept for i, _ in odd)


def test_links_of_given_vectors_with_noisy_copies(spark, sf_small):
    given = np.array([r.embedding for r in jobs.read_table(spark, sf_small, "embeddings").orderBy("vec_id").collect()])
    rng = np.random.default_rng(8)  # made-up copies, many of them just at the threshold
    noise = rng.normal(size=(5, *given.shape)) * np.linalg.norm(given, axis=1)[:, None] / np.sqrt(given.shape[1])
    x = np.concatenate([given, *(given + noise * rng.uniform(0, 0.35, (5, len(given), 1)))])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95).sum(1) - 1
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in vector_dedup.link_vectors(vectors).collect()}
    links = np.array([found[i] for i in range(len(x))])
    assert near.sum() > 1000 and (links <= near).all() and links.sum() >= 0.999 * near.sum()


def test_repeated_vectors_and_an_empty_table(spark):
    repeated = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [3.0, 0.0])], "vec_id long, embedding array<double>")
    assert sorted(map(tuple, vector_dedup.link_vectors(repeated).collect())) == [(1, 1, 1, True), (2, 1, 1, False)]
    assert vector_dedup.link_vectors(repeated.limit(0)).count() == 0


def test_benchmark_passages_are_found(spark, sf_small):
    docs, items = (jobs.read_table(spark, sf_small, n).collect() for n in ("documents", "benchmark"))
    flat = lambda text: " ".join((text or "").lower().split())
    expected = {(d.doc_id, b.item_id) for d in docs for b in items if flat(b.text) in flat(d.text)}
    found = {(r.doc_id, r.item_id) for r in jobs.leaked_passages(spark, sf_small).collect()}
    assert expected and found == expected


def test_replaced_words_do_not_hide_a_passage(spark):
    # Made-up item and documents.
    item = [f"term{i}" for i in range(30)]
    changed = ["other" if i % 9 == 4 else w for i, w in enumerate(item)]
    rows = [(1, "before " + " ".join(changed) + " after"), (2, " ".join(item[:6])), (3, None), (4, ""), (1, " ".join(item))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, ""), (7, " ".join(item))], "item_id long, text string")
    found = decontamination.find_contamination(docs, benchmark, block_chars=10).collect()
    assert sorted((r.doc_id, r.item_id, r.matched_words) for r in found) == [(1, 7, 27), (1, 7, 30)]
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).orderBy("doc_id").collect()] == [2, 3, 4]
    assert decontamination.find_contamination(docs, benchmark.limit(0)).count() == 0


def test_a_passage_deep_inside_a_very_long_text_is_found(spark):
    # Made-up item and document.
    item, filler = [f"term{i}" for i in range(20)], [f"word{i % 977}" for i in range(400_000)]
    docs = spark.createDataFrame([(1, " ".join(filler[:300_000] + item + filler))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert [tuple(r) for r in decontamination.find_contamination(docs, benchmark).collect()] == [(1, 7, 20, 20, 300_000)]


def best_stretch(equal):
    """The highest sum over any stretch, 1 for an equal word and -2 for another."""
    return max(sum(1 if e else -2 for e in equal[a:b]) for a in range(len(equal)) for b in range(a + 1, len(equal) + 1))


@pytest.mark.parametrize("score", range(1, 15))
def test_no_passage_escapes_the_masks(score):
    """Extend every pattern of equal and different words that no mask has hit yet, known by
    its last words and its score, until none is left. None may reach the score."""
    masks = [int(mask, 2) for mask in decontamination.MASKS[min(score, max(decontamination.MASKS))]]
    recent = (1 << max(mask.bit_length() for mask in masks)) - 1
    known, fresh = set(), {(0, 0)}
    while fresh:
        known |= fresh
        equal = {((last << 1 | 1) & recent, total + 1) for last, total in fresh}
        missed = {(last, total) for last, total in equal if not any(last & mask == mask for mask in masks)}
        assert all(total < score for _, total in missed)
        # A passage never starts with a part that scores 0 or less: it would do without it.
        other = {(last << 1 & recent, total - decontamination.PENALTY) for last, total in fresh if total > decontamination.PENALTY}
        fresh = (missed | other) - known


def test_every_passage_of_an_item_is_found():
    # Made-up items; each text holds one with some words replaced.
    rng = random.Random(6)
    for size in [*range(1, 21), 31, 40, 59]:
        item = [f"term{i}" for i in range(size)]
        gone = [(), *((i,) for i in range(size)), *((i, j) for i in range(size) for j in range(i) if size < 20)]
        gone += [tuple(rng.sample(range(size), rng.randint(1, size))) for _ in range(100)]
        gone += [tuple(i for i in range(size) if not a <= i < a + 10) for a in range(size - 9)]
        gone += [tuple(range(step - 1, size, step)) for step in (3, 4, 5)]
        texts = [" ".join(["before", *("other" if i in g else w for i, w in enumerate(item)), "after"]) for g in gone]
        index = decontamination.SeedIndex.build([7], [" ".join(item)], 10)
        found = {text for text, *_ in index.overlaps(lower_words(texts))}
        assert found == {t for t, g in enumerate(gone) if best_stretch([i not in g for i in range(size)]) >= min(10, 0.6 * size)}
