"""A trie of conversations: which of them share their first turns, and what that saves.

Each conversation becomes the sequence of its turns' digests. Sorted by these sequences,
conversations that share a beginning stand side by side, and the length shared by two
neighbours is an edge between them. The sorted rows are cut into blocks. In each block a
union-find takes the edges from the deepest to the shallowest; where two components merge
at some depth, there is a node of the trie. Nodes that may go on in a neighbouring block
are passed on as partial counts, one per block, and added up by the digest of their turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256
from itertools import accumulate, takewhile

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.ranking import with_position
from shoplens.session import stored

#: Bytes of a turn's digest, and conversations of a block.
DIGEST, BLOCK = 16, 2048

_NODE = ("block long, key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, shared long, above long, ends_sha256 string, ends array<long>")
_COUNTS = ("n_convs", "n_children", "n_leaves", "shared")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, sizes): the digests of each conversation's turns in order, joined, and
    the code points of their texts."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", digest.alias("digest"), F.length(text).alias("size"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = rows.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    path = F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["digest"])), ""))
    return ordered.select(F.col("conv_id").cast("long"), path.alias("path"), F.col("turns.size").alias("sizes"))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many first turns two paths have in common."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size // DIGEST
    return int(np.argmax(np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size))) // DIGEST


def prefix_keys(path: bytes, depth: int) -> list[bytes]:
    """Digests of the first 0, 1, ... ``depth`` turns of a path."""
    state, keys = md5(), [md5().digest()]
    for d in range(depth):
        state.update(path[d * DIGEST: (d + 1) * DIGEST])
        keys.append(state.copy().digest())
    return keys


class Forest:
    """Nodes of one block's trie, built by merging neighbouring conversations.

    ``shared`` adds up, over the edges inside a node, the code points of the shared turns.
    """

    def __init__(self, ids: list[int], lengths: list[int], leaves: list[int]) -> None:
        n = len(ids)
        self.depth, self.smallest, self.leaves = list(lengths), list(ids), list(leaves)
        self.first, self.last, self.parent = list(range(n)), list(range(n)), [-1] * n
        self.children, self.shared = [0] * n, [0] * n
        self.top = list(range(n))  # of each node: itself, or a node of its component above it
        self.same = list(range(n))  # of each node: itself, or the node that took it in

    def root(self, node: int, links: list[int]) -> int:
        while links[node] != node:
            links[node] = links[links[node]]
            node = links[node]
        return node

    def merge(self, row: int, depth: int, size: int) -> None:
        """Join the components of rows ``row - 1`` and ``row``, which share ``depth`` turns."""
        left, right = self.root(row - 1, self.top), self.root(row, self.top)
        if self.depth[left] == depth:
            node = left
        elif self.depth[right] == depth:
            node = right
        else:
            node = len(self.depth)
            for values, value in ((self.depth, depth), (self.smallest, self.smallest[left]), (self.leaves, 0), (self.first, row),
                                  (self.last, row), (self.parent, -1), (self.children, 0), (self.shared, 0), (self.top, node), (self.same, node)):
                values.append(value)
        for part in (left, right):
            if part == node:
                continue
            self.top[part] = node
            if self.depth[part] == depth:
                self.same[part] = node
                self.children[node] += self.children[part]
            else:
                self.parent[part] = node
                self.children[node] += 1
            self.smallest[node] = min(self.smallest[node], self.smallest[part])
            self.leaves[node] += self.leaves[part]
            self.shared[node] += self.shared[part]
            self.first[node] = min(self.first[node], self.first[part])
            self.last[node] = max(self.last[node], self.last[part])
        self.shared[node] += size


def block_nodes(rows: pd.DataFrame, block_rows: int = BLOCK) -> pd.DataFrame:
    """Nodes of one block, which comes with the last row before and the first row after it."""
    block = int(rows["block"].iloc[0])
    rows = rows.sort_values("position")
    inside = (rows["position"] // block_rows == block).to_numpy()
    names = [part.split()[0] for part in _NODE.split(", ")]
    if not inside.any():
        return pd.DataFrame(columns=names)
    paths = rows["path"].tolist()
    edges = [shared_turns(a, b) for a, b in zip(paths, paths[1:], strict=False)]
    edges = [-1] * int(inside[0]) + edges + [-1] * int(inside[-1])  # before each inner row, and after the last
    paths = [p for p, own in zip(paths, inside, strict=True) if own]
    ids = rows["conv_id"][inside].tolist()
    sizes = [list(accumulate(map(int, s), initial=0)) for s in rows["sizes"][inside]]
    lengths = [len(p) // DIGEST for p in paths]

    forest = Forest(ids, lengths, [int(after < length) for after, length in zip(edges[1:], lengths, strict=True)])
    for row in sorted(range(1, len(ids)), key=lambda row: -edges[row]):
        forest.merge(row, edges[row], sizes[row][edges[row]])

    before, after = edges[0], edges[-1]
    first_keys, last_keys = prefix_keys(paths[0], max(before, 0)), prefix_keys(paths[-1], max(after, 0))
    found = []
    for node, length in enumerate(forest.depth):
        if forest.same[node] != node:
            continue
        parent = forest.root(forest.parent[node], forest.same) if forest.parent[node] >= 0 else -1
        above = forest.depth[parent] if parent >= 0 else -1
        first, last = forest.first[node], forest.last[node]
        n = last - first + 1
        ends = [ids[row] for row in takewhile(lambda row: lengths[row] == length, range(first, last + 1))]

        def open_key(depth: int, first: int = first, last: int = last) -> bytes | None:
            if first == 0 and depth <= before:
                return first_keys[depth]
            return last_keys[depth] if last == len(ids) - 1 and depth <= after else None

        for depth in range(above + 1, length + 1):
            key = open_key(depth)
            # The parent covers more rows, so its own span decides whether it is open.
            up = parent if parent >= 0 and depth - 1 == above else node
            parent_key = open_key(depth - 1, forest.first[up], forest.last[up]) if depth else None
            children = forest.children[node] if depth == length else 1
            shared = forest.shared[node]
            if key is not None and first == 0 and depth <= before:  # the edge to the block before
                shared += sizes[0][before]
                children -= depth < before
            own = ends if depth == length else []
            found.append((block, key, parent_key, depth, forest.smallest[node], forest.smallest[up] if depth and parent_key is None else None,
                          n, children, forest.leaves[node], shared, sizes[first][depth - 1] if depth else 0,
                          sha256(",".join(map(str, own)).encode()).hexdigest() if own and key is None else None, own if key is not None else None))
    return pd.DataFrame(found, columns=names, dtype=object)  # ids stay whole numbers beside nulls


def _hash_in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One hash per key from rows sorted by key and block, however many rows a key has."""
    current, state = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch["key"], batch["ends"], strict=True):
            text = ",".join(map(str, ids.tolist())).encode()
            if key == current:
                state.update(b"," + text)
                continue
            if state is not None:
                done.append((current, state.hexdigest()))
            current, state = key, sha256(text)
        yield pd.DataFrame(done, columns=["key", "ends_sha256"])
    if state is not None:
        yield pd.DataFrame([(current, state.hexdigest())], columns=["key", "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, block_rows: int = BLOCK) -> DataFrame:
    """One row for every different beginning of a conversation, the empty one included.

    ``turns`` has (conv_id, turn, role, text), ``conversations`` conv_id for those that may
    have no turn. A node of depth d stands for the first d turns; its members are the
    conversations that begin so. Returns conv_id (the smallest member), depth,
    parent_conv_id (null for the root), n_convs, n_children, n_leaves, saved_tokens (over
    the node and all below it, code points of the last turn for every member but one) and
    ends_sha256 (of the ascending, comma-joined ids that end at the node).

    Turns are ordered by ``turn``, null first; equal numbers by content, so repeated rows are
    turns of their own. Null roles and texts count as empty. Rows without conv_id are left
    out. Without conversations there is no node.
    """
    placed = with_position(conversation_paths(turns, conversations), [F.col("path"), F.col("conv_id")])
    block, place = F.floor(F.col("position") / block_rows), F.col("position") % block_rows
    blocks = F.array_compact(F.array(block, F.when((place == 0) & (block > 0), block - 1), F.when(place == block_rows - 1, block + 1)))
    nodes = stored(placed.withColumn("block", F.explode(blocks)).groupBy("block")
                   .applyInPandas(lambda rows: block_nodes(rows, block_rows), _NODE), "trie-blocks")

    parts = nodes.filter("key is not null")
    hashed = (parts.filter(F.size("ends") > 0).select("key", "block", "ends").repartition("key").sortWithinPartitions("key", "block")
              .mapInPandas(_hash_in_order, "key binary, ends_sha256 string"))
    across = parts.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_key").alias("parent_key"),
                                      F.first("above").alias("above"), *(F.sum(c).alias(c) for c in _COUNTS))
    across = stored(across.join(hashed, "key", "left"), "trie-merged")
    names = across.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    # A node open to many blocks can be the parent of most others: look it up block by block.
    in_block = parts.select("block", F.col("key").alias("parent_key")).join(names, "parent_key")
    inner = nodes.filter("key is null")
    columns = ("conv_id", "depth", "parent_conv_id", *_COUNTS, "above", "ends_sha256")
    found = (inner.filter("parent_key is null").select(*columns)
             .unionByName(inner.filter("parent_key is not null").drop("parent_conv_id").join(in_block, ["block", "parent_key"]).select(*columns))
             .unionByName(across.join(names, "parent_key", "left").select(*columns)))
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                        (F.col("shared") - (F.col("n_convs") - 1) * F.col("above")).alias("saved_tokens"),
                        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
