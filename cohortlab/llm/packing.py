"""Packing documents into sequences of one length, next to documents that read alike.

Whole windows of a document are sequences of their own. What remains of each
document is indexed by its tokens, in shards of documents that share rare
tokens. Within a shard, an inverted index with BM25 weights returns the unused
neighbours of a seed document, which fill the seed's sequence; the one that
does not fit is cut, and what is left of it is the next seed.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.tables import in_parts, kept, read_table, texts
from cohortlab.llm.word_tokens import TextIds

TOKENIZER = "byte_bpe_50k.json"
WINDOW, END = 1024, 0
# Documents in a shard's index, terms of a seed that are looked up, and neighbours ranked at a time.
SHARD, TERMS, NEIGHBOURS = 4096, 12, 16
K1, B = 1.2, 0.75
# More than any vocabulary has tokens; three places fit a 64-bit number.
PLACES = 2**21

PIECES = "doc_id bigint, start bigint, doc_tokens bigint, ids binary"


@lru_cache(maxsize=1)
def _encoder(path: str) -> TextIds:
    return TextIds(path)


def _cut(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of every document and the id that ends it, in pieces of a window at most."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in in_parts(batches):
            rows: tuple[list, ...] = ([], [], [], [])
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = encoder.encode(text)
                ids.append(END)
                ids = np.frombuffer(ids, dtype=np.uint32)
                for start in range(0, len(ids), WINDOW):
                    for column, value in zip(rows, (doc_id, start, len(ids), ids[start : start + WINDOW].tobytes()), strict=True):
                        column.append(value)
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            names = ["doc_id", "start", "doc_tokens", "ids"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, types, strict=True)], names=names)

    return docs.mapInArrow(encode, PIECES)


def _document_frequencies(pieces: DataFrame) -> np.ndarray:
    """In how many pieces each token occurs; the driver receives one number per token of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                tokens = np.unique(np.frombuffer(ids.as_buffer(), dtype=np.uint32))
                if tokens[-1] >= len(total):
                    total = np.concatenate((total, np.zeros(int(tokens[-1]) + 1 - len(total), dtype=np.int64)))
                total[tokens] += 1
        tokens = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(total[tokens])], names=["token", "pieces"])

    rows = pieces.select("ids").mapInArrow(count, "token bigint, pieces bigint").groupBy("token").agg(F.sum("pieces").alias("pieces")).toArrow()
    frequencies = np.zeros(max(rows["token"].to_pylist(), default=0) + 1, dtype=np.int64)
    frequencies[rows["token"].to_numpy()] = rows["pieces"].to_numpy()
    return frequencies


def _token_order(frequencies: np.ndarray, total: int) -> np.ndarray:
    """The place of each token in a random order that favours rare ones.

    The more of their rare tokens two documents share, the likelier the same
    token comes first in both. Tokens of a single piece, and END, come last.
    """
    rarity = np.log((max(total, 1) + 1) / np.maximum(frequencies, 1))
    draws = np.random.default_rng(7).exponential(size=len(frequencies)) / rarity**2
    draws[frequencies < 2] = np.inf
    draws[END] = np.inf
    order = np.empty(len(draws), dtype=np.int64)
    order[np.argsort(draws, kind="stable")] = np.arange(len(draws))
    return order


def content_key(ids: np.ndarray, order: np.ndarray) -> int:
    """The places of a piece's first three tokens in the order, as one number that sorts by the first, then the others."""
    places, key = order[ids], 0
    for _ in range(3):
        least = int(places.min()) if len(places) else PLACES - 1
        key, places = key * PLACES + least, places[places > least]
    return key


def _with_keys(pieces: DataFrame, order) -> DataFrame:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [content_key(np.frombuffer(ids.as_buffer(), dtype=np.uint32), order.value) for ids in batch["ids"]]
            yield batch.append_column("key", pa.array(keys, pa.int64()))

    return pieces.mapInArrow(add, f"{PIECES}, key bigint")


class Index:
    """An inverted index over the token ids of some pieces, with BM25 weights."""

    def __init__(self, pieces: list[np.ndarray], frequencies: np.ndarray, total: int):
        found = [np.unique(p, return_counts=True) for p in pieces]
        tokens, counts = np.concatenate([t for t, _ in found]), np.concatenate([n.astype(np.float32) for _, n in found])
        owner = np.repeat(np.arange(len(pieces), dtype=np.int32), [len(t) for t, _ in found])
        length = np.array([len(p) for p in pieces], dtype=np.float32)
        rarity = np.log1p((total - frequencies + 0.5) / (frequencies + 0.5)).astype(np.float32)[tokens]
        weights = rarity * counts * (K1 + 1) / (counts + K1 * (1 - B + B * length[owner] / length.mean()))
        bounds = np.concatenate(([0], np.cumsum([len(t) for t, _ in found])))
        best = [a + np.argsort(-weights[a:b], kind="stable")[:TERMS] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        self.terms = [tokens[i] for i in best]
        order = np.argsort(tokens, kind="stable").astype(np.int32)
        self.tokens, self.owner, self.weights = tokens[order], owner[order], weights[order]
        self.size = len(pieces)

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """The unused pieces that score best for the seed's rarest terms, best first."""
        scores = np.zeros(self.size)
        for start, end in zip(np.searchsorted(self.tokens, self.terms[seed]), np.searchsorted(self.tokens, self.terms[seed], "right"), strict=True):
            scores[self.owner[start:end]] += self.weights[start:end]
        scores *= unused
        best = np.argpartition(-scores, min(NEIGHBOURS, self.size - 1))[:NEIGHBOURS]
        best = best[np.argsort(-scores[best], kind="stable")]
        return best[scores[best] > 0]


def fill_windows(pieces: list[np.ndarray], index: Index) -> Iterator[tuple[int, int, int, int, int]]:
    """Place every token: (piece, first token, number of tokens, window, offset in it); only the last window may have room."""
    unused, next_one = np.ones(len(pieces), dtype=bool), 0
    window, room, queue = 0, WINDOW, []
    seed, at = 0, 0
    unused[0] = False
    while True:
        n = min(room, len(pieces[seed]) - at)
        yield seed, at, n, window, WINDOW - room
        at, room = at + n, room - n
        if not room:
            window, room, queue = window + 1, WINDOW, []
        if at < len(pieces[seed]):
            continue
        if not queue:
            queue = index.neighbours(seed, unused).tolist()[::-1]
        while queue and not unused[queue[-1]]:
            queue.pop()
        if queue:
            seed = queue.pop()
        else:
            while next_one < len(pieces) and not unused[next_one]:
                next_one += 1
            if next_one == len(pieces):
                return
            seed = next_one
        unused[seed], at = False, 0


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Pack all documents into sequences of WINDOW tokens at most.

    One row per piece: doc_id, start (tokens of its document before it),
    doc_tokens, ids (little-endian unsigned 32-bit), sequence_id and offset.
    Each document's ids, followed by an END id, lie in exactly one piece each.
    A missing text counts as empty, and is packed as its END id. Rows that
    repeat an id are packed each on its own; other columns are ignored.
    """
    pieces = kept(_cut(texts(docs, F.col("doc_id").cast("long").alias("doc_id")), tokenizer), "token-pieces")
    is_whole = F.length("ids") == 4 * WINDOW
    whole = pieces.where(is_whole).withColumn("sequence_id", F.monotonically_increasing_id() * 2).withColumn("offset", F.lit(0).cast("long"))

    rest, context = pieces.where(~is_whole), docs.sparkSession.sparkContext
    total = rest.count()
    frequencies = context.broadcast(_document_frequencies(rest))
    keyed = _with_keys(rest, context.broadcast(_token_order(frequencies.value, total)))
    shards = keyed.repartitionByRange(max(1, math.ceil(total / SHARD)), "key", "doc_id", "start").sortWithinPartitions("key", "doc_id", "start")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        for shard in _slices(batches, SHARD + SHARD // 4):
            ids = [np.frombuffer(x.as_buffer(), dtype=np.uint32) for x in shard["ids"]]
            piece, at, n, window, offset = (np.array(c) for c in zip(*fill_windows(ids, Index(ids, frequencies.value, total)), strict=True))
            columns = {
                "doc_id": shard["doc_id"].take(pa.array(piece)),
                "start": pa.array(shard["start"].to_numpy()[piece] + at),
                "doc_tokens": shard["doc_tokens"].take(pa.array(piece)),
                "ids": pa.array([ids[p][a : a + k].tobytes() for p, a, k in zip(piece, at, n, strict=True)], pa.binary()),
                "sequence_id": pa.array((first + window) * 2 + 1),
                "offset": pa.array(offset),
            }
            first += int(window[-1]) + 1
            yield from pa.table(columns).combine_chunks().to_batches()

    return whole.unionByName(shards.mapInArrow(pack, f"{PIECES}, sequence_id bigint, offset bigint"))


def _slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows of all batches in tables of `size` rows, the last one shorter."""
    held, rows = [], 0
    for batch in batches:
        while rows + batch.num_rows >= size:
            yield pa.Table.from_batches([*held, batch.slice(0, size - rows)])
            batch, held, rows = batch.slice(size - rows), [], 0
        if batch.num_rows:
            held, rows = [*held, batch], rows + batch.num_rows
    if rows:
        yield pa.Table.from_batches(held)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, as pieces with a checksum of their ids."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return packed.select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
