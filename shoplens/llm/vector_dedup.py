"""Link embeddings of high cosine similarity with an inverted index and product codes.

Coarse centres divide the vectors into lists. What a vector differs from its centre is
cut into subspaces and coded by the nearest of a few typical pieces. A query looks into
as many lists as it takes to find neighbours at the greatest distance that still links,
which the index measures on drawn ones when it is fitted. There it estimates distances
from one small table per subspace, and computes the exact cosine only where the estimate,
less its known error, allows a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.components import connected_components
from shoplens.session import stored

PIECES, CODES = 8, 64
#: Most vectors of a list that one task compares with as many queries.
BLOCK = 2048
SLACK = 1e-6
#: Bytes of the vectors on which the index is fitted, vectors that are dealt out together,
#: and rows of a returned frame.
SAMPLE_BYTES, DEALT, SLICE = 1 << 26, 256, 1 << 14


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of two arrays."""
    return np.maximum((x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * x @ y.T, 0)


def k_means(x: np.ndarray, count: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    centres = x[rng.permutation(len(x))[:count]].copy()
    for _ in range(rounds):
        nearest = _distances(x, centres).argmin(1)
        order = np.argsort(nearest, kind="stable")
        used, first = np.unique(nearest[order], return_index=True)
        centres[used] = np.add.reduceat(x[order], first) / np.diff(np.append(first, len(x)))[:, None]
    return centres


def _units(x: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one, in double precision."""
    x = x.astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _neighbours(x: np.ndarray, radius: float, rng: np.random.Generator) -> np.ndarray:
    """For each unit vector another one at distance ``radius``, in a random direction."""
    aside = rng.normal(size=x.shape)
    aside -= (aside * x).sum(1, keepdims=True) * x
    length = np.sqrt((aside * aside).sum(1, keepdims=True))
    cosine = 1 - radius**2 / 2
    return cosine * x + np.sqrt(max(0.0, 1 - cosine**2)) * aside / np.maximum(length, SLACK)


@dataclass
class ProductIndex:
    """Coarse centres, and for each subspace the typical pieces of what remains.

    ``reach`` says how far past the plane midway to another centre a query looks, as a
    share of the distance at which vectors still link. At 1 no link can be missed.
    """

    centres: np.ndarray
    books: list[np.ndarray]
    reach: float = 1.0

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, radius: float, seed: int = 1) -> ProductIndex:
        rng = np.random.default_rng(seed)
        centres = k_means(sample, lists, rng)
        rest = sample - centres[_distances(sample, centres).argmin(1)]
        index = cls(centres, [k_means(part, CODES, rng) for part in np.array_split(rest, min(PIECES, sample.shape[1]), axis=1)])
        needed = [index.needed_reach(sample[start: start + 1024], radius, rng) for start in range(0, len(sample), 1024) for _ in range(4)]
        index.reach = min(1.0, max(needed))
        return index

    def _excess(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How much farther each centre is than the nearest, and its distance to the nearest."""
        to_centres = _distances(x, self.centres)
        home = to_centres.argmin(1)
        return to_centres - to_centres.min(1, keepdims=True), np.sqrt(_distances(self.centres, self.centres))[home]

    def needed_reach(self, x: np.ndarray, radius: float, rng: np.random.Generator) -> float:
        """The least reach with which each vector finds a drawn neighbour at ``radius``."""
        excess, between = self._excess(x)
        at = np.arange(len(x)), _distances(_neighbours(x, radius, rng), self.centres).argmin(1)
        return float((excess[at] / np.maximum(2 * between[at] * (radius + SLACK), SLACK)).max())

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Home list, codes and length of the coding error of each vector."""
        home = _distances(x, self.centres).argmin(1)
        parts = np.array_split(x - self.centres[home], len(self.books), axis=1)
        codes = np.stack([_distances(p, book).argmin(1) for p, book in zip(parts, self.books, strict=True)], 1)
        error = sum(((p - book[c]) ** 2).sum(1) for p, book, c in zip(parts, self.books, codes.T, strict=True))
        return home, codes.astype(np.uint8), np.sqrt(error)

    def probes(self, x: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """(row, list) for every list in which the row looks for vectors within ``radius``.

        A list's vectors lie on its centre's side of the plane midway to any other centre;
        the list is out of reach when the row is too far from that plane.
        """
        excess, between = self._excess(x)
        return np.nonzero(excess <= 2 * between * self.reach * (radius + SLACK) + SLACK)

    def may_link(self, queries: np.ndarray, home: int, codes: np.ndarray, error: np.ndarray, radius: float) -> np.ndarray:
        """Which coded vectors of one list can be within ``radius`` of which queries."""
        parts = np.array_split(queries - self.centres[home], len(self.books), axis=1)
        estimate = np.zeros((len(queries), len(codes)), np.float32)
        for part, book, code in zip(parts, self.books, codes.T, strict=True):
            estimate += _distances(part, book).astype(np.float32)[:, code]
        return estimate <= (radius + error + 1e-3) ** 2


def _spanning_links(linked: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Merge the labels of columns that a row links; returns each row's column, or -1."""
    column = np.full(len(linked), -1)
    for row in np.flatnonzero(linked.any(1)).tolist():
        found = np.flatnonzero(linked[row])
        column[row] = found[0]
        groups = np.unique(labels[found])
        if len(groups) > 1:
            labels[np.isin(labels, groups)] = groups[0]
    return column


def _unpack(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind).reshape(len(column), -1)


def _link_one_size(units: DataFrame, threshold: float, sample_rows: int, most_lists: int) -> DataFrame:
    """Links among vectors of one dimension: (vec_id, links, other).

    Sums of ``links`` count each vector's links; (vec_id, other) connect components.
    """
    spark, radius = units.sparkSession, float(np.sqrt(2 - 2 * threshold))
    size = units.select(F.size("embedding")).first()[0]
    sample = units.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max(1, min(sample_rows, SAMPLE_BYTES // (8 * size))))
    x = _units(np.stack(sample.select("embedding").toPandas()["embedding"].to_list()))
    lists = int(min(most_lists, len(x), max(1, np.sqrt(units.count()))))
    index = spark.sparkContext.broadcast(ProductIndex.fit(x, lists, radius))
    kind = np.float32 if units.schema["embedding"].dataType.elementType.simpleString() == "float" else np.float64

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch["embedding"].to_list()).astype(kind)
            home, codes, error = index.value.encode(_units(x))
            yield pd.DataFrame({"vec_id": batch["vec_id"], "home": home, "codes": [c.tobytes() for c in codes],
                                "error": error, "vector": [row.tobytes() for row in x]})

    coded = stored(units.mapInPandas(encode, "vec_id long, home int, codes binary, error double, vector binary"), "coded")
    blocks = np.ones(lists, dtype=int)
    for row in coded.groupBy("home").count().collect():
        blocks[row.home] = -(-row["count"] // BLOCK)
    task = "list int, part int, asks int, query boolean, vec_id long, codes binary, error double, vector binary"

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Copies of each vector for every block of its list, and as a query of every list in reach."""
        for batch in (whole.iloc[start: start + DEALT] for whole in batches for start in range(0, len(whole), DEALT)):
            rows, probed = index.value.probes(_units(_unpack(batch["vector"], kind)), radius)
            home = batch["home"].to_numpy()
            for query, row, target in ((False, np.arange(len(batch)), home), (True, rows, probed)):
                own = batch["vec_id"].to_numpy()[row] % blocks[target]
                each = blocks[target]
                other = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
                own, row, target = np.repeat(own, each), np.repeat(row, each), np.repeat(target, each)
                for start in range(0, len(row), SLICE):
                    some = slice(start, start + SLICE)
                    out = batch.iloc[row[some]].assign(list=target[some], part=(other if query else own)[some],
                                                       asks=(own if query else other)[some], query=query)
                    if query:  # queries are not coded
                        out = out.assign(codes=None)
                    yield out[[field.split()[0] for field in task.split(", ")]]

    def link(part: pd.DataFrame) -> pd.DataFrame:
        held, asking = part[~part["query"]], part[part["query"]]
        if held.empty or asking.empty:
            return pd.DataFrame({"vec_id": [], "links": [], "other": []})
        y, ids = _units(_unpack(held["vector"], kind)), held["vec_id"].to_numpy()
        codes, error, labels = _unpack(held["codes"], np.uint8), held["error"].to_numpy(), np.arange(len(held))
        counts, columns, touched = [], [], np.zeros(len(held), bool)
        for start in range(0, len(asking), 256):
            queries = asking.iloc[start:start + 256]
            x = _units(_unpack(queries["vector"], kind))
            maybe = index.value.may_link(x, int(part["list"].iloc[0]), codes, error, radius)
            maybe &= queries["vec_id"].to_numpy()[:, None] != ids
            some = np.flatnonzero(maybe.any(0))
            linked = np.zeros_like(maybe)
            linked[:, some] = maybe[:, some] & (x @ y[some].T >= threshold)
            counts.append(linked.sum(1))
            columns.append(_spanning_links(linked, labels))
            touched |= linked.any(0)
        counts, columns = np.concatenate(counts), np.concatenate(columns)
        hit = columns >= 0
        return pd.concat([pd.DataFrame({"vec_id": asking["vec_id"].to_numpy()[hit], "links": counts[hit], "other": ids[labels[columns[hit]]]}),
                          pd.DataFrame({"vec_id": ids[touched], "links": 0, "other": ids[labels[touched]]})])

    return (coded.mapInPandas(deal, task).groupBy("list", "part", "asks")
            .applyInPandas(link, "vec_id long, links long, other long"))


def link_vectors(vectors: DataFrame, threshold: float = 0.95, sample_rows: int = 20_000, most_lists: int = 1024) -> DataFrame:
    """Group vectors linked by a cosine of at least ``threshold``, in double precision.

    ``vectors`` needs vec_id and embedding. The index is fitted on at most ``sample_rows``
    vectors, or ``SAMPLE_BYTES``, and holds all. Links at the threshold itself can be missed
    about once in the number of neighbours drawn then, closer ones less often. Returns vec_id, n_links (other vectors linked directly),
    component_id (smallest vec_id reachable by links) and kept (whether that is the
    vector itself), one row per vec_id. Null or zero vectors, vectors with null or
    non-finite components and rows with a null vec_id link with nothing; vectors of
    different dimensions never link. If a vec_id is repeated, its smallest vector counts.
    """
    one = vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = stored(one.filter(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda v: v != 0)), "vectors")
    sizes = [row.n for row in usable.select(F.size("embedding").alias("n")).distinct().collect()]
    parts = [_link_one_size(usable.filter(F.size("embedding") == n), threshold, sample_rows, most_lists) for n in sizes]
    if not parts:
        return one.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = stored(reduce(DataFrame.unionAll, parts), "vector-links")
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    labels = connected_components(links.select(F.col("vec_id").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "vec_id")
    smallest = labels.groupBy("label").agg(F.min("vec_id").alias("smallest"))
    found = one.select("vec_id").join(counts, "vec_id", "left").join(labels, "vec_id", "left").join(smallest, "label", "left")
    component = F.coalesce("smallest", "vec_id")
    return found.select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                        component.eqNullSafe(F.col("vec_id")).alias("kept"))
