"""Near-duplicate documents by one-permutation hashing, banded buckets and star-shaped candidates.

Each distinct set of word shingles gets a densified one-permutation sketch.
Sketches that agree on a whole band meet in a bucket, where every member is
linked to one centre only, so that candidates grow with the documents and not
with the square of a group. Groups of linked candidates are then searched
exactly, on full shingle sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.components import connected_components
from cohortlab.llm.membership import may_be_in
from cohortlab.llm.tables import kept, map_batches, read_table, texts

# 32 bands of 4 bins: of pairs at a similarity of 0.8, all but 5 in 100 million share a band.
BINS, BAND = 128, 4
# Documents of one group that a task compares at once; larger groups are cut into blocks.
BLOCK = 4096

_PRIME = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2^64, and of its inverse."""
    base = 0x5851F42D4C957F2D
    up, down = np.full(n, base, dtype=np.uint64), np.full(n, pow(base, -1, 2**64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# White space that parts words: space, and tab to carriage return.
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingles(text: str, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct runs of `width` words, A to Z in lower case.

    A text with fewer words is one shingle; one without words has none.
    """
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    inner = ~_SPACE[raw]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inner, [False])).astype(np.int8)))
    start, end = edges[::2], edges[1::2]
    if not len(start):
        return np.empty(0, dtype=np.uint64)
    size = 1 << max(16, int(len(raw) + 1).bit_length())
    up, down = _powers(size)
    total = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum((_LOWER[raw].astype(np.uint64) + np.uint64(1)) * up[: len(raw)], dtype=np.uint64)))
    words = mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64) * _PRIME)
    width = min(width, len(words))
    runs = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for i in range(width):
        runs = mix(runs + words[i : len(words) - width + 1 + i] + _PRIME)
    return np.unique(runs)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The least hash of each bin; an empty bin takes that of a filled bin chosen by its own random probes."""
    shift = np.uint64(64 - int(math.log2(BINS)))
    bins = (hashes >> shift).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))  # hashes are sorted, so a bin's first is its least
    values, filled = np.zeros(BINS, dtype=np.uint64), np.zeros(BINS, dtype=bool)
    values[bins[first]], filled[bins[first]] = hashes[first], True
    source, empty, attempt = np.arange(BINS), np.flatnonzero(~filled), 0
    while len(empty):
        probe = (mix(empty.astype(np.uint64) * np.uint64(1_000_003) + np.uint64(attempt) * _PRIME + np.uint64(1)) % np.uint64(BINS)).astype(np.int64)
        hit = filled[probe]
        source[empty[hit]] = probe[hit]
        empty, attempt = empty[~hit], attempt + 1
    return values[source]


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    """Set size, digest of the set and band keys of every text."""

    def sign(batch) -> dict:
        sizes, sets, bands = [], [], []
        for text in batch["text"].to_pylist():
            found = shingles(text, width)
            sizes.append(len(found))
            if not len(found):
                sets.append(None)
                bands.append([])
                continue
            sets.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
            rows = sketch(found).reshape(-1, BAND)
            key = np.arange(1, len(rows) + 1, dtype=np.uint64) * _PRIME
            for i in range(BAND):
                key = mix(key + rows[:, i])
            bands.append(key.view(np.int64))
        return {"doc_id": batch["doc_id"], "n_shingles": sizes, "set_key": sets, "bands": bands}

    return map_batches(docs, sign, "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>")


def _linked(sets: list[np.ndarray], ids: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all sets of a similarity of `percent` or more, one less than each connected part has members.

    Each set found is compared exactly with all sets not yet reached, so no part is missed.
    """
    sizes = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    parts = np.split(flat, np.cumsum(sizes)[:-1])
    marked = np.zeros(int(flat.max()) + 1, dtype=np.int64)
    left, links = np.arange(len(sets)), []
    packed, offsets = flat, np.concatenate(([0], np.cumsum(sizes)[:-1]))
    while len(left):
        queue, left_mask = [left[0]], None
        left = left[1:]
        packed = np.concatenate([parts[i] for i in left]) if len(left) else packed[:0]
        offsets = np.concatenate(([0], np.cumsum(sizes[left])[:-1])).astype(np.int64) if len(left) else offsets[:0]
        while queue and len(left):
            centre = queue.pop()
            marked[parts[centre]] = 1
            common = np.add.reduceat(marked[packed], offsets)
            marked[parts[centre]] = 0
            left_mask = 100 * common >= percent * (sizes[left] + sizes[centre] - common)
            if left_mask.any():
                near = left[left_mask]
                links += [(int(ids[i]), int(ids[centre])) for i in near]
                queue += near.tolist()
                packed = packed[np.repeat(~left_mask, sizes[left])]
                left = left[~left_mask]
                offsets = np.concatenate(([0], np.cumsum(sizes[left])[:-1])).astype(np.int64) if len(left) else offsets[:0]
    return links


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of `width`-word shingles have a similarity of `percent` or more.

    Returns doc_id, n_shingles (the size of the set), component_id (the
    smallest id that links lead to, its own included) and kept (whether the
    document is that one) for every row. Documents without words, or without
    text, link with nothing; nor do rows without an id, which are kept with no
    component. Rows that repeat an id share its component. Other columns are
    ignored; an empty table gives an empty result.
    """
    rows = texts(docs, F.col("doc_id").cast("long").alias("doc_id"))
    signed = kept(_signatures(rows, width), "sketches")
    sets = signed.where("set_key IS NOT NULL AND doc_id IS NOT NULL")
    classes = sets.groupBy("set_key").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))

    first = classes.select("set_key", "node").join(sets.select("set_key", "doc_id", "bands"), "set_key").where("node = doc_id")
    groups = connected_components(_star_candidates(first.dropDuplicates(["node", "set_key"])))
    components = connected_components(_exact_links(rows, groups, width, percent)).withColumnRenamed("component", "linked")
    found = classes.join(components, "node", "left").where("copies > 1 OR linked IS NOT NULL")
    found = found.select("set_key", F.coalesce("linked", "node").alias("linked"))

    joined = signed.join(found, "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("linked", "doc_id"))
    out = joined.select("doc_id", "n_shingles", component.alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _star_candidates(nodes: DataFrame) -> DataFrame:
    """Links from each member of a bucket to its smallest member."""
    members = nodes.select("node", F.explode("bands").alias("band"))
    centres = members.groupBy("band").agg(F.min("node").alias("centre"), F.max("node").alias("last")).where("centre <> last")
    return members.join(centres.drop("last"), "band").where("node <> centre").select(F.col("node").alias("a"), F.col("centre").alias("b"))


def _exact_links(rows: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """Search each candidate group on its full texts; a group of several blocks is searched by pairs of blocks."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: (j != F.col("block")) | (F.col("blocks") == 1))
    pair = lambda j: F.concat_ws(" ", "component", F.least("block", j), F.greatest("block", j))
    placed = groups.join(sizes, "component").withColumn("block", block).select("node", F.transform(others, pair).alias("tasks"))
    placed = kept(placed, "placed")
    near = rows.where(may_be_in("doc_id", placed, "node"))
    texts_of = near.join(placed, F.col("doc_id") == F.col("node")).select("doc_id", "text", F.explode("tasks").alias("task"))
    together = texts_of.repartition("task").sortWithinPartitions("task")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, ids, sets = None, [], []
        for batch in batches:
            links = []
            for doc_id, text, key in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "task")), strict=True):
                if key != task:
                    links += _linked(sets, np.array(ids), percent) if len(ids) > 1 else []
                    task, ids, sets = key, [], []
                ids.append(doc_id)
                sets.append(shingles(text, width))
            yield _pairs(links)
        yield _pairs(_linked(sets, np.array(ids), percent) if len(ids) > 1 else [])

    return together.mapInArrow(search, "a bigint, b bigint")


def _pairs(links: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*links, strict=True) if links else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of `docs`, all columns, with exactly one row of each near-duplicate group.

    It is one with the group's smallest id; rows without an id come last. Rows
    without words, or without text, all stay.
    """
    # Ids may be repeated or missing, so rows are told apart by a stored key of their own.
    rows = kept(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), width, percent)
    groups = groups.select(F.col("doc_id").alias("_row"), "component_id")
    members = kept(groups.join(rows.select("_row", "doc_id"), "_row"), "members")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
    repeats = kept(members.join(first.select("first._row"), "_row", "left_anti").select("_row"), "repeats")
    suspect = may_be_in("_row", repeats, "_row")
    return rows.where(~suspect).select(docs.columns).union(rows.where(suspect).join(repeats, "_row", "left_anti").select(docs.columns))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by sets of four-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=4)
