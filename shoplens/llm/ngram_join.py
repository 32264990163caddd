"""Link documents whose sets of word shingles are similar, by a size-aware join.

Two sets are similar when their Jaccard similarity reaches a threshold. Small sets are
joined through subsets: each enumerates all subsets that a similar set could share with
it, and two sets that meet in one large enough are similar without further proof. For
large sets that would be too many, so they go through inverted lists: each set is
entered under its rarest shingles, as many as any similar set must share one of, and
pairs that meet in a list are compared. The size at which lists become cheaper divides
the two.

A list of near copies is not expanded into pairs. Its members are first compared with
one leader; only members that stay apart after that are paired with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.components import connected_components
from shoplens.session import stored
from shoplens.llm.text_arrays import batches_by_bytes, mix, shingles, words
from shoplens.llm.url_filter import bloom_level

#: Slots of the table that tells frequent shingles from rare ones; any filling gives
#: right results, a fuller table only orders lists less well.
SLOT_BITS = 20
LEVELS = 15
#: Size from which a set's hashes are compared whole.
WHOLE_HASHES = 1 << 14

#: 64-bit parts of a set's parity signature.
PARITY = [f"parity_{i}" for i in range(8)]
#: The same signature folded to half its length, which is what list entries carry.
FOLDED = PARITY[:4]


def least_overlap(size: int, percent: int) -> int:
    """Fewest shingles that a set of ``size`` shares with any similar set."""
    return -(-size * percent // 100)


def subset_count(size: int, percent: int) -> int:
    return sum(math.comb(size, gone) for gone in range(size - least_overlap(size, percent) + 1))


def list_boundary(percent: int) -> int:
    """The smallest set size for which lists cost less than subsets.

    A set costs one row per subset, or else one row per list entry and one comparison
    over all its shingles.
    """
    size = 1
    while subset_count(size, percent) <= 2 * size - least_overlap(size, percent) + 1:
        size += 1
    return size


def _sets(batch: pd.DataFrame, width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each run of rows: first row, end, shingle hashes and their bounds."""
    texts = batch["text"].tolist()
    for start, end in batches_by_bytes(texts):
        yield start, end, *shingles(words(texts[start:end]), width)


def _set_keys(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash per set, over all its shingles."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values)])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _parities(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each set, whether an odd number of its shingles falls on each of 512 places.

    Only shingles that two sets do not share can make their signatures differ.
    """
    places = 64 * len(PARITY)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    counts = np.bincount(owner * places + (values & np.uint64(places - 1)).astype(np.int64), minlength=(len(bounds) - 1) * places)
    return np.packbits((counts & 1).astype(bool)).view(np.int64).reshape(-1, len(PARITY))


def _profile(docs: DataFrame, width: int) -> DataFrame:
    """Size, key and signature of each document's set; and, per task, shingle counts by slot."""
    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << SLOT_BITS, np.uint32)
        for batch in batches:
            for start, end, values, bounds in _sets(batch, width):
                counts += np.bincount((values >> np.uint64(64 - SLOT_BITS)).astype(np.intp), minlength=len(counts)).astype(np.uint32)
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[start:end].to_numpy(), "size": np.diff(bounds),
                                    "key": _set_keys(values, bounds), "block": -1, "task": 0, "counts": None,
                                    **dict(zip(PARITY, _parities(values, bounds).T, strict=True))})
        if counts.any():
            blocks = np.minimum(counts, 65535).astype(np.uint16).reshape(-1, 1 << 16)
            yield pd.DataFrame({"doc_id": None, "size": 0, "key": 0, "block": np.arange(len(blocks)),
                                "task": TaskContext.get().partitionId(), "counts": [b.tobytes() for b in blocks],
                                **dict.fromkeys(PARITY, 0)})

    columns = "doc_id long, size int, key long, block int, task int, counts binary, " + ", ".join(f"{p} long" for p in PARITY)
    return stored(docs.mapInPandas(profile, columns), "profile")


def _levels(profile: DataFrame) -> np.ndarray:
    """A level from 0, rare, to LEVELS for each slot; a megabyte for any corpus.

    Tasks' counts are added up in two steps, so that no task gets those of all others:
    each step adds about as many as the square root of their number.
    """
    def add(part: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.uint16 if len(c) == 1 << 17 else np.uint64).astype(np.uint64) for c in part["counts"])
        return pd.DataFrame({"block": part["block"].iloc[:1], "counts": [total.tobytes()]})

    rows = profile.filter("block >= 0").select("block", "task", "counts")
    groups = math.isqrt(rows.filter("block = 0").count()) + 1
    halfway = rows.groupBy("block", (F.col("task") % groups).alias("task")).applyInPandas(add, "block int, counts binary")
    blocks = halfway.groupBy("block").applyInPandas(add, "block int, counts binary").collect()
    if not blocks:
        return np.zeros(1 << SLOT_BITS, np.uint64)
    counts = np.concatenate([np.frombuffer(r["counts"], np.uint64) for r in sorted(blocks, key=lambda r: r["block"])]).astype(float)
    usual = np.median(counts)
    above = np.maximum(counts - usual - 4 * np.sqrt(usual) - 1, 1)
    return np.ceil(LEVELS * np.log(above) / max(np.log(above.max()), 1)).astype(np.uint64)


def _entries(docs: DataFrame, width: int, percent: int, levels: np.ndarray) -> DataFrame:
    """Where each set is entered: (token, key, size, place, subset).

    Equal sets of one batch are entered once. For list entries ``place`` is the token's
    rank in its set, for subsets the subset's size.
    """
    boundary = list_boundary(percent)
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    def subsets(own: np.ndarray) -> Iterator[tuple[int, int]]:
        total = int(own.sum())
        for gone in range(len(own) - least_overlap(len(own), percent) + 1):
            for dropped in combinations(own.tolist(), gone):
                yield len(own) - gone, (total - sum(dropped)) % 2**64

    def enter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: set[int] = set()
            for start, end, values, bounds in _sets(batch, width):
                level = shared.value[(values >> np.uint64(64 - SLOT_BITS)).astype(np.intp)]
                ordered = (level << np.uint64(59)) | (mix(values) >> np.uint64(5))
                keys, sizes, small, large = _set_keys(values, bounds), np.diff(bounds), [], []
                for row, (key, size) in enumerate(zip(keys.tolist(), sizes.tolist(), strict=True)):
                    if not size or key in seen:
                        continue
                    seen.add(key)
                    first = bounds[row]
                    if size * percent < boundary * 100:
                        small += [((rest + left) % 2**64, key, size, left)
                                  for left, rest in subsets(values[first:first + size])]
                    if size >= boundary:
                        count = size - least_overlap(size, percent) + 1
                        own = ordered[first:first + size]
                        own.partition(count - 1)
                        large.append((np.sort(own[:count]), key, size))
                if small:
                    token, key, size, left = zip(*small, strict=True)
                    yield pd.DataFrame({"token": mix(np.array(token, np.uint64)).view(np.int64), "key": key, "size": size, "place": left, "subset": True})
                if large:
                    counts = [len(own) for own, _, _ in large]
                    yield pd.DataFrame({"token": np.concatenate([own for own, _, _ in large]).view(np.int64),
                                        "key": np.repeat([key for _, key, _ in large], counts),
                                        "size": np.repeat([size for _, _, size in large], counts),
                                        "place": np.concatenate([np.arange(n) for n in counts]), "subset": False})

    return docs.mapInPandas(enter, "token long, key long, size int, place int, subset boolean")


def _similar(overlap: Column, size: Column, other: Column, percent: int) -> Column:
    return overlap * 100 >= (size + other - overlap) * percent


def _near(x: str, y: str, percent: int, parts: list[str] = PARITY) -> Column:
    """False only if the signatures differ in more places than similar sets can."""
    apart = sum(F.bit_count(F.col(f"{x}.{p}").bitwiseXOR(F.col(f"{y}.{p}"))) for p in parts)
    return apart * (100 + percent) <= (F.col(f"{x}.size") + F.col(f"{y}.size")) * (100 - percent)


def _compare(pairs: DataFrame, docs: DataFrame, first_docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set keys whose sets really are similar.

    Sets are made again from the texts of the documents concerned, which a Bloom filter
    of bounded size picks out; its errors only cost time. Shingles travel as whole hashes
    in sets of ``WHOLE_HASHES`` and more, else as their upper halves: there only pairs one
    shingle short of the threshold could be misjudged, at most one in sixteen of them.

    Sets are large beside their pairs, so a slice of all hash values is compared first:
    sets that differ too much within the slice cannot be similar as a whole. Unrelated
    sets differ there twice as much as similar ones may in all.
    """
    marks = first_docs.select("key", F.struct("size", *PARITY).alias("mark"))
    marked = (pairs.join(marks.select(F.col("key").alias("a"), F.col("mark").alias("x")), "a")
              .join(marks.select(F.col("key").alias("b"), F.col("mark").alias("y")), "b"))
    pairs = stored(marked.filter(_near("x", "y", percent)).select("a", "b"), "pairs")
    part = min(1.0, 2 * (100 - percent) / (100 + percent))
    if part < 1:
        pairs = _compare_slice(pairs, docs, first_docs, width, percent, part)
    return _compare_slice(pairs, docs, first_docs, width, percent, 1.0)


def _upper(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32)


def _packed(hashes: np.ndarray, size: int) -> bytes:
    """Hashes to be sent: whole in large sets, where halves would meet by chance."""
    return (hashes if size >= WHOLE_HASHES else _upper(hashes)).tobytes()


def _unpacked(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(data, np.uint64 if size >= WHOLE_HASHES else np.uint32)


def _compare_slice(pairs: DataFrame, docs: DataFrame, first_docs: DataFrame, width: int, percent: int, part: float) -> DataFrame:
    """The pairs that differ by no more than similar sets can in this part of all hashes."""
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, _, values, bounds in _sets(batch, width):
                own = (values[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True))
                own = (v[: np.searchsorted(v, np.uint64(int(part * 2**32) << 32))] if part < 1 else v for v in own)
                yield pd.DataFrame({"key": _set_keys(values, bounds), "size": np.diff(bounds),
                                    "shingles": [_packed(v, size) for v, size in zip(own, np.diff(bounds).tolist(), strict=True)],
                                    }).drop_duplicates("key")

    def sets_of(side: str) -> DataFrame:
        concerned = stored(pairs.select(F.col(side).alias("key")).distinct().join(first_docs, "key")
                           .select(F.col("first").alias("key")), "concerned")
        picked = bloom_level(concerned, 64 * max(1, min(1 << 21, concerned.count() // 4)), 0, 4)
        return (docs.filter(picked.has(F.col("doc_id"))).mapInPandas(sets, "key long, size long, shingles binary")
                .select(F.col("key").alias(side), F.col("size").alias(f"size_{side}"), F.col("shingles").alias(f"set_{side}")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep, sizes = np.zeros(len(batch), bool), (batch["size_a"] + batch["size_b"]).tolist()
            for i, (left, right) in enumerate(zip(batch["set_a"], batch["set_b"], strict=True)):
                x, y = _unpacked(left, batch["size_a"].iat[i]), _unpacked(right, batch["size_b"].iat[i])
                if x.dtype != y.dtype:
                    x, y = (_upper(v) if v.dtype == np.uint64 else v for v in (x, y))
                both = int((x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y).sum()) if len(x) else 0
                keep[i] = (len(x) + len(y) - 2 * both) * (100 + percent) <= sizes[i] * (100 - percent)
            yield batch.loc[keep, ["a", "b"]]

    joined = pairs.join(sets_of("b"), "b").join(sets_of("a"), "a").select("a", "b", "size_a", "size_b", "set_a", "set_b")
    return stored(joined.mapInPandas(compare, "a long, b long").distinct(), "similar")


def link_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by shingle sets of at least ``percent`` % Jaccard similarity.

    ``docs`` needs doc_id and text. A-Z are lower-cased; words are runs of characters
    other than white space; a set holds a text's distinct ``width``-word shingles, or its
    whole sequence if it has fewer words. Returns doc_id, n_shingles and component_id,
    the smallest doc_id reachable by links, one row per input row. Null texts and texts
    without words have no shingles and are linked with nothing. Rows with a null doc_id
    count for links but never name a component unless all its doc_ids are null.
    """
    docs = docs.select("doc_id", "text")
    profile = _profile(docs, width)
    marked = profile.filter("block < 0")
    sized = marked.select("doc_id", "size", "key")
    first_docs = stored(marked.filter("size > 0").groupBy("key")
                        .agg(F.min("doc_id").alias("first"), *(F.any_value(c).alias(c) for c in ("size", *PARITY))), "first-docs")
    entries = _entries(docs, width, percent, _levels(profile))
    # Most tokens belong to one set and its copies alone; they link nothing and go here.
    shared = (entries.groupBy("token").agg((F.min("key") < F.max("key")).alias("shared"))
              .filter("shared").select("token"))
    lists = stored(entries.join(shared, "token"), "lists")
    # Subsets lead by size, list entries by place.
    order = F.when(F.col("subset"), F.col("size")).otherwise(F.col("place"))
    lead = lists.groupBy("token").agg(F.min(F.struct(order.alias("order"), "place", "size", "key")).alias("lead"))
    lists = stored(lists.join(lead.withColumn("lead", F.col("lead").dropFields("order")), "token"), "led-lists")
    apart = F.col("key") != F.col("lead.key")
    subset_links = (lists.filter(F.col("subset") & apart & _similar(F.col("place"), F.col("size"), F.col("lead.size"), percent))
                    .select(F.col("lead.key").alias("a"), F.col("key").alias("b")))

    def may_link(x: str, y: str) -> Column:
        """What is left of both sets from the shared shingle on could be enough."""
        left = lambda s: F.col(f"{s}.size") - F.col(f"{s}.place")
        return _similar(F.least(left(x), left(y)), F.col(f"{x}.size"), F.col(f"{y}.size"), percent)

    own = lists.filter(~F.col("subset")).select("token", "lead", F.struct("key", "size", "place").alias("own"))
    to_leader = stored(own.filter((F.col("own.key") != F.col("lead.key")) & may_link("own", "lead"))
                       .select(F.col("lead.key").alias("a"), F.col("own.key").alias("b")).distinct(), "to-leader")
    links = _compare(to_leader, docs, first_docs, width, percent)
    groups = connected_components(links)
    grouped = (own.withColumn("key", F.col("own.key")).join(groups.withColumnRenamed("node", "key"), "key", "left")
               .select("token", "own", F.coalesce("label", "key").alias("label")))
    grouped = stored(grouped, "grouped")
    open_lists = grouped.groupBy("token").agg((F.min("label") < F.max("label")).alias("open")).filter("open").select("token")
    folded = [F.col(p).bitwiseXOR(F.col(q)).alias(p) for p, q in zip(FOLDED, PARITY[4:], strict=True)]
    marks = first_docs.select(F.col("key").alias("marked"), *folded)
    still = stored(grouped.join(open_lists, "token").join(marks, F.col("own.key") == F.col("marked"))
                   .select("token", "label", F.struct("own.*", *FOLDED).alias("own")), "open-lists")
    x, y = (still.select("token", F.col("own").alias(n), F.col("label").alias(f"{n}_label")) for n in "xy")
    rest = (x.join(y, "token").filter((F.col("x_label") < F.col("y_label")) & may_link("x", "y") & _near("x", "y", percent, FOLDED))
            .select(F.col("x.key").alias("a"), F.col("y.key").alias("b")).distinct())
    tried = to_leader.unionAll(to_leader.select("b", "a"))
    links = links.unionAll(_compare(rest.join(tried, ["a", "b"], "left_anti"), docs, first_docs, width, percent)).unionAll(subset_links)

    labels = connected_components(links).withColumnRenamed("node", "key")
    labelled = sized.join(labels, "key", "left").withColumn("label", F.when(F.col("size") > 0, F.coalesce("label", "key")))
    smallest = labelled.filter("label is not null").groupBy("label").agg(F.min("doc_id").alias("smallest"))
    return labelled.join(smallest, "label", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id"))
