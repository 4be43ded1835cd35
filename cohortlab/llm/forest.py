"""Near-duplicate embeddings from a forest of random-projection trees.

Each tree splits the vectors again and again along a random projection;
vectors near a split go to both sides. Vectors are compared within
leaves only, by exact cosine. A link that several leaves see is counted in the
first of them.

Tasks are dealt whole branches of a tree, and find the leaves below by
themselves: a vector is in many leaves, but in few branches, so it is sent to
few places.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.components import connected_components
from cohortlab.llm.tables import in_parts, kept, read_table
from cohortlab.llm.vectors import is_usable, to_matrix

TREES, LEAF = 10, 256
# The splits are fitted on about this many vectors, at least SUPPORT of them for each leaf.
FIT_ROWS, SUPPORT = 16_384, 8
# About so many components of vectors make a branch. Branches that grew to four times that are dealt as pairs of blocks.
BRANCH = 2**21
# Larger leaves are compared by pairs of blocks.
BLOCK = 2048


class Forest:
    """Complete binary trees in level order: the projection of each level and tree, and each node's limits.

    Vectors between a node's limits go to both sides. The limits are as far
    apart as the projections of two vectors at the threshold typically are. A
    node is split where that leaves the fewest pairs to compare, and passed on
    whole where no split saves any, as in a dense group of near copies.
    """

    def __init__(self, sample: np.ndarray, rows: int, threshold: float, seed: int = 7):
        random = np.random.default_rng(seed)
        depth = math.ceil(math.log2(max(1, rows / LEAF)))
        self.depth = max(0, min(depth, int(math.log2(max(1, len(sample) / SUPPORT)))))
        nodes = 2**self.depth - 1
        self.branch = max(1, BRANCH // sample.shape[1])
        self.branching = min(self.depth, math.ceil(math.log2(max(1, rows / self.branch))))
        # With few binary digits here and in the vectors, projections are exact, so that every task finds the same leaves.
        self.directions = _digits(random.standard_normal((TREES, self.depth, sample.shape[1])), 16)
        # With both limits infinite, all vectors go left.
        self.low, self.high = np.full((TREES, nodes), np.inf), np.full((TREES, nodes), np.inf)
        reach = math.sqrt(max(0.0, 2 - 2 * threshold)) / 2
        for tree in range(TREES):
            members = {0: np.arange(len(sample))}
            for level in range(self.depth):
                along, below = sample @ self.directions[tree, level], {}
                for node, inside in members.items():
                    values = along[inside]
                    if len(inside) * rows > LEAF * len(sample):
                        self.low[tree, node], self.high[tree, node] = _limits(values, reach)
                    below[2 * node + 1] = inside[values <= self.high[tree, node]]
                    below[2 * node + 2] = inside[values >= self.low[tree, node]]
                members = {node: inside for node, inside in below.items() if len(inside)}

    def descend(self, x: np.ndarray, tree: int, node: int = 0, start: int = 0, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The nodes at level `end`, or the leaves, that vectors at `node` of level `start` reach: a vector's position and a node each."""
        rows, nodes = np.arange(len(x)), np.full(len(x), node)
        for level in range(start, self.depth if end is None else end):
            along = (x @ self.directions[tree, level])[rows]
            left, right = along <= self.high[tree, nodes], along >= self.low[tree, nodes]
            rows, nodes = np.concatenate((rows[left], rows[right])), np.concatenate((2 * nodes[left] + 1, 2 * nodes[right] + 2))
        return rows, nodes

    def name(self, tree: int, nodes: np.ndarray | int) -> np.ndarray | int:
        """Numbers for nodes of one level that differ between trees, and grow from tree to tree."""
        return nodes + tree * 2 ** (self.depth + 1)


def _limits(values: np.ndarray, reach: float) -> tuple[float, float]:
    """The limits around the split that leaves the fewest pairs, or infinite ones if a tenth of them is not saved."""
    values = np.sort(values)
    splits = np.quantile(values, np.linspace(0.1, 0.9, 33))
    left = np.searchsorted(values, splits + reach, "right") / len(values)
    right = 1 - np.searchsorted(values, splits - reach, "left") / len(values)
    pairs = left**2 + right**2
    best = int(pairs.argmin())
    return (splits[best] - reach, splits[best] + reach) if pairs[best] < 0.9 else (np.inf, np.inf)


def near_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of vec_id and embedding.

    n_links counts the other vectors found at a cosine of `threshold` or more;
    component_id is the smallest vec_id that links lead to, and kept tells
    whether it is the row's own. Vectors that are missing, zero, or hold a
    missing or non-finite component link with nothing. Only vectors of one
    length are compared. Other columns are ignored; an empty table gives an
    empty result.
    """
    is_single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    x = F.col("embedding") if is_single else F.col("embedding").cast("array<double>")
    linkable = is_usable(x) & F.exists(x, lambda v: v != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(linkable, x).alias("x"))
    keyed = kept(rows.withColumn("key", F.when(F.col("x").isNotNull(), F.sha2(F.to_json(F.struct("x")), 256))), "vectors")
    # Copies are compared once, as their smallest id, and counted by their number.
    classes = kept(keyed.where("key IS NOT NULL AND vec_id IS NOT NULL").groupBy("key").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("x").alias("x")), "classes")

    found = kept(_leaf_links(classes, threshold), "leaf-links")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("least").alias("b")))
    known = classes.join(counts, "node", "left").join(components, "node", "left")
    known = known.select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component"))
    joined = keyed.select("vec_id", "key").join(known.where("links > 0"), "key", "left")
    out = joined.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _leaf_links(classes: DataFrame, threshold: float) -> DataFrame:
    """Per leaf and vector with links: how many, and the smallest vector connected to it there."""
    context, parts = classes.sparkSession.sparkContext, []
    for length, rows in sorted((r[0], r[1]) for r in classes.groupBy(F.size("x")).count().collect()):
        same = classes.where(F.size("x") == length)
        share = FIT_ROWS / rows
        sample = same.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < int(1_000_000 * share) + 1).select("x").toArrow()
        forest = context.broadcast(Forest(_unit(to_matrix(sample["x"].combine_chunks())) if sample.num_rows else np.zeros((0, length)), rows, threshold))
        parts.append(_compare(same, forest, threshold))
    if not parts:
        return classes.sparkSession.createDataFrame([], "node bigint, links bigint, least bigint")
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x**2).sum(axis=1, keepdims=True))


def _digits(x: np.ndarray, digits: int) -> np.ndarray:
    return np.rint(x * 2.0**digits) / 2.0**digits


def _compare(classes: DataFrame, forest: Broadcast, threshold: float) -> DataFrame:
    kind = np.float32 if classes.schema["x"].dataType.elementType.typeName() == "float" else np.float64

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            x = to_matrix(batch["x"])
            sent = pa.RecordBatch.from_arrays([batch["node"], batch["copies"], pa.array([v.tobytes() for v in x.astype(kind)], pa.binary())], names=["node", "copies", "x"])
            x = _digits(_unit(x), 20)
            for tree in range(TREES):
                rows, nodes = forest.value.descend(x, tree, end=forest.value.branching)
                yield pa.RecordBatch.from_arrays([pa.array(forest.value.name(tree, nodes)), *sent.take(pa.array(rows)).columns], names=["branch", *sent.schema.names])

    members = classes.select("node", "copies", "x").mapInArrow(place, "branch bigint, node bigint, copies bigint, x binary")
    sizes = dict(members.groupBy("branch").count().collect())
    most = 2 * forest.value.branch
    blocks = {branch: math.ceil(size / most) for branch, size in sizes.items() if size > 2 * most}
    tasks = len(sizes) + sum(n * (n + 1) // 2 - 1 for n in blocks.values())
    if blocks:
        large = F.broadcast(classes.sparkSession.createDataFrame(list(blocks.items()), "branch bigint, blocks int"))
        members = members.join(large, "branch", "left")
    else:
        members = members.withColumn("blocks", F.lit(1))
    count = F.coalesce("blocks", F.lit(1))
    members = members.withColumn("block", F.pmod(F.xxhash64("node"), count).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), count - 1)))
    dealt = members.select("branch", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "node", "copies", "x")
    # Twice as many parts as pieces of work, so that few of them meet in one part.
    together = dealt.repartition(2 * tasks, "branch", "i", "j").sortWithinPartitions("branch", "i", "j")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            yield from _branch_links(group, forest.value, kind, threshold)
        pa.default_memory_pool().release_unused()

    return together.mapInArrow(search, "node bigint, links bigint, least bigint")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Consecutive rows with the same branch and pair of blocks."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch[c].to_numpy() for c in ("branch", "i", "j")], axis=1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            key = tuple(keys[start])
            if key != last and held:
                yield pa.Table.from_batches(held)
                held = []
            last = key
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _branch_links(group: pa.Table, forest: Forest, kind: type, threshold: float) -> Iterator[pa.RecordBatch]:
    """Per leaf of a branch and vector with links: how many, and the smallest vector connected to it there.

    Of a branch that is dealt in blocks, the links between the two blocks at hand.
    """
    branch, i, j = (group[c][0].as_py() for c in ("branch", "i", "j"))
    tree, top = divmod(branch, 2 ** (forest.depth + 1))
    x = _unit(np.frombuffer(b"".join(group["x"].to_pylist()), dtype=kind).reshape(group.num_rows, -1).astype(np.float64))
    node, copies, block = (group[c].to_numpy() for c in ("node", "copies", "block"))

    def linked(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        found = x[a] @ x[b].T >= threshold
        found &= node[a][:, None] != node[b][None, :]
        return found if i == j else found & (block[a][:, None] != block[b][None, :])

    rows, leaves = forest.descend(_digits(x, 20), tree, top, forest.branching)
    order = np.argsort(leaves, kind="stable")
    pairs = []
    for inside in np.split(order, np.flatnonzero(np.diff(leaves[order])) + 1):
        parts = [rows[inside[start : start + BLOCK]] for start in range(0, len(inside), BLOCK)]
        for a, b in combinations_with_replacement(parts, 2):
            links = linked(a, b)
            if links.any():
                pairs.append((forest.name(tree, leaves[inside[0]]), a[links.any(axis=1)], b[links.any(axis=0)], a is b))
    if not pairs:
        return

    # Links that an earlier leaf sees too are counted there.
    some = np.unique(np.concatenate([rows for _, *both, _ in pairs for rows in both]))
    seen = [(rows, forest.name(t, nodes)) for t in range(tree + 1) for rows, nodes in [forest.descend(_digits(x[some], 20), t)]]
    of, names = (np.concatenate(c) for c in zip(*seen, strict=True))
    order = np.lexsort((names, of))
    held = dict(zip(some.tolist(), np.split(names[order], np.searchsorted(of[order], np.arange(1, len(some)))), strict=True))
    for leaf, a, b, same in pairs:
        links = linked(a, b)
        least_a, least_b = _least_connected(links, node[a], node[b])
        links &= ~_share(*([held[r][: np.searchsorted(held[r], leaf)] for r in rows.tolist()] for rows in (a, b)))
        yield _counted(node[a], links @ copies[b], least_a)
        if not same:
            yield _counted(node[b], links.T @ copies[a], least_b)


def _counted(node: np.ndarray, links: np.ndarray, least: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(node), pa.array(links, pa.int64()), pa.array(least)], names=["node", "links", "least"])


def _least_connected(links: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the vectors of both sides, the smallest one that their links lead to."""
    none = np.iinfo(np.int64).max
    while True:
        to_a = np.minimum(a, np.where(links, b[None, :], none).min(axis=1))
        to_b = np.minimum(b, np.where(links, to_a[:, None], none).min(axis=0))
        if (to_a == a).all() and (to_b == b).all():
            return a, b
        a, b = to_a, to_b


def _share(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Whether each list of names of `a` has one in common with each of `b`."""
    names, column = np.unique(np.concatenate([*a, *b]), return_inverse=True)
    held = np.zeros((len(a) + len(b), len(names)), dtype=np.float32)
    held[np.repeat(np.arange(len(held)), [len(v) for v in (*a, *b)]), column] = 1
    return held[: len(a)] @ held[len(a) :].T > 0


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, at a cosine of 0.9 or more."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
