"""Removing passages that stand more than once in a corpus, byte for byte.

Every string of LENGTH bytes contains many grams of GRAM bytes; the one with
the least hash is its anchor, so that equal strings have equal anchors. Only
the surroundings of anchors that occur more than once are looked at further.
They meet by anchor. There, shards of them are sorted into Burrows-Wheeler
transforms, which are merged by refining their interleaving, one symbol deeper
each time. Suffixes that are still together at the full depth are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.membership import BITS, bitmap, may_be_in, slots_held
from cohortlab.llm.near_duplicates import mix
from cohortlab.llm.tables import kept, read_table, texts

LENGTH, GRAM = 400, 272
# In surroundings the hash of the anchor, written twice to fill a symbol, stands for the anchor.
SYMBOL = 16
REST = LENGTH - GRAM
DEPTH = (REST + SYMBOL) // SYMBOL

# Bytes hashed at a time, surroundings merged at a time, those in a shard, and those of one anchor that a task may meet.
CHUNK, MERGED, SHARD, CROWD = 1 << 20, 4096, 512, 4096

_PLACE = np.uint64((1 << 21) - 1)

PIECES = "doc_id bigint, text_key bigint, start bigint, windows int, gram bigint, around binary"
SPANS = "gram bigint, around_key bigint, low int, high int"


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2^64, and of its inverse."""
    base, found = 0x5851F42D4C957F2D, []
    for factor in (base, pow(base, -1, 2**64)):
        factors = np.full(CHUNK + LENGTH, factor, dtype=np.uint64)
        factors[0] = 1
        found.append(np.multiply.accumulate(factors))
    return found[0], found[1]


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :])


def find_anchors(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Start, number of windows, place of the anchor and its hash, for all runs of windows with one anchor.

    A window is a string of LENGTH bytes, known by its start; `offsets` are
    where texts start and end in `data`, and no window crosses them.
    """
    up, down = _powers()
    for low in range(0, len(data) - LENGTH + 1, CHUNK):
        n = min(CHUNK, len(data) - LENGTH + 1 - low)
        part = data[low : low + n + LENGTH - 1]
        total = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[: len(part)], dtype=np.uint64)))
        grams = mix((total[GRAM:] - total[:-GRAM]) * down[: n + REST])
        # Of equal hashes in a window the last one is its anchor.
        ranked = (grams & ~_PLACE) | (_PLACE - np.arange(len(grams), dtype=np.uint64))
        anchor = (_PLACE - (_least_of(ranked, REST + 1) & _PLACE)).astype(np.int64)
        crossing = np.zeros(n + 1, dtype=np.int32)
        np.add.at(crossing, np.clip(np.maximum(offsets[1:] - LENGTH + 1, offsets[:-1]) - low, 0, n), 1)
        np.add.at(crossing, np.clip(offsets[1:] - low, 0, n), -1)
        anchor[np.cumsum(crossing[:-1]) > 0] = -1
        edges = np.flatnonzero(np.diff(anchor, prepend=-2))
        windows = np.diff(edges, append=n)
        inside = anchor[edges] >= 0
        starts, windows = edges[inside], windows[inside]
        yield starts + low, windows, anchor[starts] + low, grams[anchor[starts]]


def _bytes_of(column: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column, and where each text starts and ends in them."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data or b"", dtype=np.uint8)[: offsets[-1]], offsets


def _repeated_grams(docs: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, grams in find_anchors(*_bytes_of(batch["text"])):
                found, n = np.unique(grams.view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["gram", "n"])

    return docs.select("text").mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n")).where("n > 1")


def _surroundings(docs: DataFrame) -> DataFrame:
    """For anchors that occur more than once, the bytes of all their windows, where the anchor's hash stands for it."""
    repeated = docs.sparkSession.sparkContext.broadcast(bitmap(_repeated_grams(docs), F.col("gram").bitwiseAND(F.lit(BITS - 1))))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _bytes_of(batch["text"])
            raw = data.tobytes()
            for starts, windows, anchors, grams in find_anchors(data, offsets):
                slot = (grams & np.uint64(BITS - 1)).astype(np.int64)
                chosen = np.flatnonzero(slots_held(repeated.value, slot))
                starts, windows, anchors, grams = starts[chosen], windows[chosen], anchors[chosen], grams[chosen]
                marks = np.repeat(grams, 2).tobytes()
                around = [
                    raw[s:a] + marks[i * SYMBOL : (i + 1) * SYMBOL] + raw[a + GRAM : s + n - 1 + LENGTH]
                    for i, (s, n, a) in enumerate(zip(starts.tolist(), windows.tolist(), anchors.tolist(), strict=True))
                ]
                doc = np.searchsorted(offsets, starts, "right") - 1
                columns = [batch["doc_id"].take(pa.array(doc)), batch["text_key"].take(pa.array(doc)), pa.array(starts - offsets[doc])]
                columns += [pa.array(windows.astype(np.int32)), pa.array(grams.view(np.int64)), pa.array(around, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "start", "windows", "gram", "around"])

    return docs.mapInArrow(cut, PIECES).withColumn("around_key", F.xxhash64("around"))


def stable_order(codes: np.ndarray) -> np.ndarray:
    """The order that sorts whole numbers below 2^32, equal ones as they stand."""
    order = np.argsort(codes.astype(np.uint16), kind="stable")
    high = codes >> 16
    return order[np.argsort(high[order].astype(np.uint16), kind="stable")] if high.any() else order


def transform(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array and Burrows-Wheeler transform of strings that end in 0 each; of equal suffixes the earlier string's comes first."""
    ends = np.flatnonzero(symbols == 0)
    rank = symbols.astype(np.int64) + len(ends)
    rank[ends] = np.arange(len(ends))
    reach, longest = 1, int(np.diff(ends, prepend=-1).max())
    while True:
        both = rank * (int(rank.max()) + 1) + np.concatenate((rank[reach:], np.zeros(reach, dtype=np.int64)))[: len(rank)]
        order = np.argsort(both, kind="stable")
        if reach * 2 >= longest:
            break
        rank = np.empty_like(order)
        rank[order] = np.cumsum(np.diff(both[order], prepend=both[order[0]]) != 0)
        reach *= 2
    # Before the first symbol of a string stands its end.
    before = np.concatenate((symbols[-1:], symbols[:-1]))
    return order, before[order]


def merge(transforms: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave transforms: the place of each suffix among all, shard by shard, and the symbols each place shares with the one before.

    The shard of each place is refined `depth` times. Each time, the symbols
    before all suffixes, taken in the present order, are sorted stably, which
    orders the suffixes one symbol deeper. Places that a pass parts share one
    symbol less than its number; `depth` stands for that many or more.
    """
    kind = np.min_scalar_type(len(transforms))
    shard = np.repeat(np.arange(len(transforms), dtype=kind), [len(t) for t in transforms])
    all_before, ends = np.concatenate(transforms), [int((t == 0).sum()) for t in transforms]
    # Ends of strings come first, in the order of their strings, and differ from each other.
    last, n = np.repeat(np.arange(len(transforms), dtype=kind), ends), sum(ends)
    shared, before = np.full(len(shard), depth, dtype=np.int32), np.empty_like(all_before)
    block = np.zeros(len(shard), dtype=np.int32)
    shared[: n + 1] = 0
    for done in range(depth):
        before[np.argsort(shard, kind="stable")] = all_before
        order = stable_order(before)
        shard, block, sorted_before = shard[order], block[order], before[order]
        shard[:n] = last
        parted = np.concatenate(([True], (sorted_before[1:] != sorted_before[:-1]) | (block[1:] != block[:-1])))
        parted[: n + 1] = True
        shared[parted & (shared == depth)] = done
        block = np.cumsum(parted, dtype=np.int32)
    return np.argsort(shard, kind="stable"), shared


def repeated_windows(around: list[bytes], copies: np.ndarray) -> list[np.ndarray]:
    """Which windows of each of the surroundings occur more than once in all of them; each counts as `copies`."""
    sizes = np.array([len(a) for a in around])
    first = np.concatenate(([0], np.cumsum(sizes)))
    joined = b"".join(around) + bytes(SYMBOL)
    halves = np.empty(len(joined) - SYMBOL // 2, dtype=np.uint64)
    for shift in range(8):
        halves[shift::8] = np.frombuffer(joined, "<u8", len(halves[shift::8]), shift)
    units = mix(mix(halves[: first[-1]]) + halves[8 : first[-1] + 8])
    # Each is read in whole symbols from each of its first bytes, so that every window starts with a symbol of one string.
    owner = np.repeat(np.arange(len(around)), sizes)
    place = np.arange(len(units)) - first[owner]
    whole = np.flatnonzero(place + SYMBOL <= sizes[owner])
    _, codes = np.unique(units[whole], return_inverse=True)
    string, step = owner[whole] * SYMBOL + place[whole] % SYMBOL, place[whole] // SYMBOL
    strings = len(around) * SYMBOL
    order = np.lexsort((np.concatenate((step, np.full(strings, len(units)))), np.concatenate((string, np.arange(strings)))))
    symbols = np.concatenate((codes + 1, np.zeros(strings, dtype=np.int64))).astype(np.uint32)[order]
    at = np.concatenate((whole, np.full(strings, -1)))[order]

    ends = np.flatnonzero(symbols == 0) + 1
    cuts = np.concatenate(([0], ends[SHARD * SYMBOL - 1 : -1 : SHARD * SYMBOL], [len(symbols)]))
    shards = [transform(symbols[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    places, shared = merge([t for _, t in shards], DEPTH)
    suffix = np.empty(len(symbols), dtype=np.int64)
    suffix[places] = at[np.concatenate([order + a for (order, _), a in zip(shards, cuts[:-1], strict=True)])]

    interval = np.cumsum(shared < DEPTH) - 1
    is_window = suffix >= 0
    is_window[is_window] = place[suffix[is_window]] + REST + SYMBOL <= sizes[owner[suffix[is_window]]]
    weight = np.bincount(interval[is_window], copies[owner[suffix[is_window]]], minlength=interval[-1] + 1)
    found = np.sort(suffix[is_window & (weight[interval] > 1)])
    return np.split(place[found], np.searchsorted(found, first[1:-1]))


def repeated_parts(grams: np.ndarray, around: list[bytes], copies: np.ndarray) -> list[tuple[int, int] | None]:
    """Where the repeated part of each of the surroundings starts and ends, if it has one; those of one anchor stand together.

    Surroundings alone at their anchor have nothing to be merged with: they
    are repeated whole if they have copies, and not at all otherwise.
    """
    new = np.concatenate(([True], grams[1:] != grams[:-1], [True]))
    alone = new[:-1] & new[1:]
    parts = [(0, len(a) - SYMBOL + GRAM) if one and n > 1 else None for a, one, n in zip(around, alone.tolist(), copies.tolist(), strict=True)]
    together = np.flatnonzero(~alone)
    if len(together):
        found = repeated_windows([around[i] for i in together], copies[together])
        for i, windows in zip(together.tolist(), found, strict=True):
            parts[i] = (int(windows[0]), int(windows[-1]) + LENGTH) if len(windows) else None
    return parts


def _merged(distinct: DataFrame) -> DataFrame:
    """The repeated part of surroundings, from the first repeated window to the last; those of one anchor meet in one task.

    Windows of one anchor overlap, so the part has no gaps.
    """
    ordered = distinct.repartition("gram").sortWithinPartitions("gram")

    def solve(rows: list[tuple]) -> pa.RecordBatch:
        found = repeated_parts(np.array([r[0] for r in rows]), [r[2] for r in rows], np.array([r[3] for r in rows]))
        hits = [(r[0], r[1], *part) for r, part in zip(rows, found, strict=True) if part]
        columns = zip(*hits, strict=True) if hits else ((), (), (), ())
        types = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["gram", "around_key", "low", "high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("gram", "around_key", "around", "copies")), strict=True):
                if len(rows) >= MERGED and row[0] != rows[-1][0]:
                    yield solve(rows)
                    rows = []
                rows.append(row)
        if rows:
            yield solve(rows)

    return ordered.mapInArrow(run, SPANS)


def _counted(crowded: DataFrame) -> DataFrame:
    """The same for surroundings whose anchor has too many for one task: each window is counted by itself."""
    window = F.explode(F.sequence(F.lit(0), F.length("around") - REST - SYMBOL)).alias("window")
    each = crowded.select("gram", "around_key", "copies", "around", window)
    each = each.select("gram", "around_key", "copies", "window", F.xxhash64(F.substring("around", F.col("window") + 1, F.lit(REST + SYMBOL))).alias("content"))
    repeated = each.groupBy("gram", "content").agg(F.sum("copies").alias("n")).where("n > 1").select("gram", "content")
    return each.join(repeated, ["gram", "content"]).groupBy("gram", "around_key").agg(F.min("window").alias("low"), (F.max("window") + LENGTH).alias("high"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """doc_id, text_key and the spans (low and high) of bytes in strings of LENGTH bytes that start anywhere else too."""
    pieces = kept(_surroundings(docs), "surroundings")
    distinct = kept(pieces.groupBy("gram", "around_key").agg(F.count("*").alias("copies"), F.min("around").alias("around")), "distinct-surroundings")
    crowds = kept(distinct.groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") > CROWD).select("gram"), "crowds")
    spans = _merged(distinct.join(crowds, "gram", "left_anti")).union(_counted(distinct.join(crowds, "gram")))
    placed = pieces.select("doc_id", "text_key", "start", "gram", "around_key").join(spans, ["gram", "around_key"])
    span = F.array(F.col("start") + F.col("low"), F.col("start") + F.col("high"))
    return placed.groupBy("doc_id", "text_key").agg(F.flatten(F.collect_set(span)).alias("spans"))


def _without(data: bytes, spans: list[int]) -> tuple[int, int, bytes]:
    """Bytes removed, in how many runs, and what is left."""
    pairs = np.array(spans, dtype=np.int64).reshape(-1, 2)
    pairs = pairs[np.argsort(pairs[:, 0])]
    reach = np.maximum.accumulate(pairs[:, 1])
    first = np.flatnonzero(np.concatenate(([True], pairs[1:, 0] > reach[:-1])))
    starts, ends = pairs[first, 0], reach[np.concatenate((first[1:] - 1, [-1]))]
    left = b"".join(data[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(data)], strict=True))
    return int((ends - starts).sum()), len(starts), left


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every byte that lies in a string of LENGTH bytes which starts anywhere else too, in the same text or another.

    Returns doc_id, n_bytes, n_removed, n_spans (runs of bytes removed) and
    kept, the bytes that are left, for every row; they may split a character.
    All copies of a passage go, the first one too. Missing texts count as
    empty. Repeated rows count as copies of each other, those without a doc_id
    too. Other columns are ignored; an empty table gives an empty result.
    """
    rows = texts(docs, F.col("doc_id").cast("long").alias("doc_id")).withColumn("text_key", F.xxhash64("text"))
    found = kept(repeated_spans(rows), "repeated-spans").select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = batch["text"].cast(pa.binary()).to_pylist()
            results = [_without(t, spans) if spans else (0, 0, t) for t, spans in zip(data, batch["spans"].to_pylist(), strict=True)]
            columns = [batch["doc_id"], pa.array([len(t) for t in data], pa.int64()), *(pa.array([r[i] for r in results], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.binary())))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    suspects = may_be_in("text_key", found, "key")
    joined = rows.where(suspects).join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")
    mended = joined.select("doc_id", "text", "spans").mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    none = F.lit(0).cast("long")
    unique = rows.where(~suspects).select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"), F.col("text").cast("binary").alias("kept"))
    return mended.union(unique)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its repeated passages, as counts and a digest."""
    rest = remove_repeats(read_table(spark, data_dir, "documents"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
