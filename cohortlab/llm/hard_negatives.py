"""Hard negatives: for each anchor and each of its closest relatives, strangers that are nearly as close.

The vectors are dealt over shards. Each shard is an inverted multi-index: the
two halves of its vectors have a codebook each, and a cell holds the vectors
that share a centre in both. A search visits cells in order of the most that
any vector in them can score, and ends once no cell left can change a result.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.tables import kept, to_batch
from cohortlab.llm.vectors import meet, pack, to_matrix

# Vectors in a shard, anchors searched for in one step, centres of each half, and vectors scored at a time.
SHARD, ANCHORS, CENTRES, STEP = 16384, 256, 16, 512
ROUNDS = 5
# A negative scores at least this share of the positive's score.
NEARLY = (4, 5)

FOUND = pa.schema([("anchor_id", pa.int64()), ("within", pa.float64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def codebook(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centres of half vectors, by a few rounds of k-means, and the centre of each."""
    centres = half[np.random.default_rng(1).choice(len(half), min(CENTRES, len(half)), replace=False)]
    for last in range(ROUNDS + 1):
        nearest = np.argmax(half @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)
        if last < ROUNDS:
            centres = np.array([half[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)])
    return centres, nearest


def build_index(ids: np.ndarray, labels: np.ndarray, x: np.ndarray) -> dict[str, np.ndarray]:
    """The parts of an inverted multi-index: rows in order of cells, where cells start, and centres with their radii."""
    middle, parts, cell = (x.shape[1] + 1) // 2, {}, np.zeros(len(x), dtype=np.int64)
    for name, half in (("a", x[:, :middle]), ("b", x[:, middle:])):
        centres, nearest = codebook(half)
        radii = np.zeros(len(centres))
        np.maximum.at(radii, nearest, np.linalg.norm(half - centres[nearest], axis=1))
        parts |= {f"centres_{name}": centres, f"radii_{name}": radii}
        cell = cell * len(centres) + nearest
    order = np.argsort(cell, kind="stable")
    cells = len(parts["centres_a"]) * len(parts["centres_b"])
    starts = np.searchsorted(cell[order], np.arange(cells + 1))
    return {"ids": ids[order], "labels": labels[order], "x": x[order], "starts": starts, **parts}


def cells_by_bound(index: dict[str, np.ndarray], anchor: np.ndarray) -> Iterator[tuple[float, int]]:
    """The most that vectors of a cell can score, and the cell, best first."""
    middle = (len(anchor) + 1) // 2
    bound = [index[f"centres_{n}"] @ part + np.linalg.norm(part) * index[f"radii_{n}"] for n, part in (("a", anchor[:middle]), ("b", anchor[middle:]))]
    (order_a, a), (order_b, b) = ((o.tolist(), u[o].tolist()) for u in bound for o in [np.argsort(-u)])
    heap = [(-a[0] - b[0], 0, 0)]
    while heap:
        most, i, j = heapq.heappop(heap)
        yield -most, order_a[i] * len(b) + order_b[j]
        if j + 1 < len(b):
            heapq.heappush(heap, (-a[i] - b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-a[i + 1] - b[0], i + 1, 0))


def scored(index: dict[str, np.ndarray], anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Rows and their scores, some cells at a time, with the most that any row not yet seen can score."""
    # Bounds are rounded, scores of whole numbers are not.
    slack = 1e-9 * (1 + np.linalg.norm(anchor) * max(np.linalg.norm(index["centres_a"], axis=1).max() + np.linalg.norm(index["centres_b"], axis=1).max(), 1))
    starts, waiting, n = index["starts"], [], 0
    for bound, cell in cells_by_bound(index, anchor):
        if n >= STEP:
            rows = np.concatenate(waiting)
            yield rows, index["x"][rows] @ anchor, bound + slack
            waiting, n = [], 0
        if starts[cell] < starts[cell + 1]:
            waiting.append(np.arange(starts[cell], starts[cell + 1]))
            n += len(waiting[-1])
    rows = np.concatenate([*waiting, np.empty(0, dtype=np.int64)])
    yield rows, index["x"][rows] @ anchor, -math.inf


def search(index: dict, anchor: np.ndarray, is_wanted: Callable[[np.ndarray], np.ndarray], windows: list[tuple[float, float]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ids and scores of the best `k` wanted rows in each window of scores, ties to the smaller id."""
    found = [(np.empty(0, dtype=np.int64), np.empty(0))] * len(windows)
    open_windows = list(range(len(windows)))
    for rows, scores, left in scored(index, anchor):
        wanted = is_wanted(rows)
        ids, scores = index["ids"][rows[wanted]], scores[wanted]
        for w in list(open_windows):
            low, high = windows[w]
            fits = (scores >= low) & (scores <= high)
            both, their = np.concatenate((found[w][0], ids[fits])), np.concatenate((found[w][1], scores[fits]))
            best = np.lexsort((both, -their))[:k]
            found[w] = both[best], their[best]
            if left < low or (len(best) == k and left < their[best[-1]]):
                open_windows.remove(w)
        if not open_windows:
            break
    return found


def _columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return table["vec_id"].to_numpy(), table["label"].to_numpy(), to_matrix(table["x"].chunk(0))


def _anchor_block(table: pa.Table) -> dict[str, np.ndarray]:
    ids, labels, x = _columns(table)
    within = table["within"].to_pylist()
    widest = max(map(len, within))
    return {"ids": ids, "labels": labels, "x": x, "within": np.array([w + [math.nan] * (widest - len(w)) for w in within], dtype=np.float64)}


def _search_all(anchors: DataFrame, shards: DataFrame, related: bool, k: int) -> DataFrame:
    """The best `k` rows in every shard for each anchor and each highest score in its column `within`."""
    search_block = lambda index, block: _search_block(index, block, related, k)
    return meet(shards, pack(anchors, ANCHORS, _anchor_block), search_block, "anchor_id bigint, within double, vec_id bigint, score bigint")


def _search_block(index: dict, block: dict, related: bool, k: int) -> pa.RecordBatch:
    rows: dict[str, list] = {name: [] for name in FOUND.names}
    for anchor_id, label, anchor, within in zip(block["ids"], block["labels"], block["x"], block["within"], strict=True):
        highs = within[~np.isnan(within)]
        lows = [-math.inf if math.isinf(h) else -(-int(h) * NEARLY[0] // NEARLY[1]) for h in highs]
        is_wanted = lambda at: ((index["labels"][at] == label) == related) & (index["ids"][at] != anchor_id)
        for high, (ids, scores) in zip(highs, search(index, anchor, is_wanted, list(zip(lows, highs, strict=True)), k), strict=True):
            for name, values in zip(FOUND.names, ([anchor_id] * len(ids), [high] * len(ids), ids, scores.astype(np.int64)), strict=True):
                rows[name].extend(values)
    return to_batch(rows, FOUND)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5) -> DataFrame:
    """Triples of an anchor, one of its closest `positives` of the same label, and a hard negative.

    `vectors` has vec_id, label and x, an array of whole numbers; `is_anchor`
    is a condition on vec_id. A negative has another label and scores, by inner
    product, at most the positive's score and at least four fifths of it. Of
    those, each anchor and positive gets the best `negatives`, or all if there
    are fewer: anchor_id, positive_id, rank from 1, negative_id, positive_score
    and negative_score. Ties go to the smaller vec_id. A positive without
    negatives gives no row. Scores are exact up to 2^53.

    Rows without an id, a label or components take no part; of rows that repeat
    an id one is taken. Only vectors of one length are compared. Other columns
    are ignored; an empty table gives an empty result.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("x") > 0))
    x = F.col("x").cast("array<double>").alias("x")
    one = usable.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), x)).alias("row"))
    rows = kept(one.select(F.col("vec_id").cast("long").alias("vec_id"), "row.*"), "vectors")
    shards = kept(pack(rows, SHARD, lambda table: build_index(*_columns(table))), "vector-shards")
    anchors = rows.where(is_anchor)

    related = _search_all(anchors.withColumn("within", F.array(F.lit(math.inf))), shards, related=True, k=positives)
    closest = kept(_ranked(related, positives).select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    scores = closest.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set(F.col("positive_score").cast("double")).alias("within"))
    strangers = _ranked(_search_all(anchors.join(scores, "vec_id"), shards, related=False, k=negatives), negatives)
    strangers = strangers.select("anchor_id", F.col("within").cast("long").alias("positive_score"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return closest.join(strangers, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "within").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
