"""Exact top-k search by inner product, with one threshold for all parts of the vectors.

The dimensions are cut into parts, each giving a local score list per query.
First the best entries of every local list are gathered, and only those are
scored in full; the k-th best of them is a safe cutoff. An entry that reaches
it must reach an equal share of it in some part, so only such entries are
collected, and then scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.llm.tables import kept, read_table
from cohortlab.llm.vectors import is_usable, meet, pack, to_matrix

PARTS = 2
# Vectors in a block. Each block of queries meets each block of vectors once in each phase.
QUERY_BLOCK, VECTOR_BLOCK = 512, 4096
SCALE = 64


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The `k` highest scores of each query, or all if there are fewer: query_id, rank from 1, vec_id and score.

    `vectors` has vec_id and x, whole numbers; `is_query` is a condition on
    vec_id. A query is no candidate of its own, nor are vectors of another
    length than the query's. Ties go to the smaller vec_id. Of rows that
    repeat an id one is taken; rows without an id or with an empty or missing
    vector take no part.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & (F.size("x") > 0))
    rows = kept(usable.groupBy("vec_id").agg(F.min("x").alias("x")), "vectors")
    candidates = kept(pack(rows, VECTOR_BLOCK, _block), "vector-blocks")
    queries = rows.where(is_query)

    gathered = meet(candidates, pack(queries, QUERY_BLOCK, _block), lambda v, q: _gather(q, v, k), "vec_id bigint, cutoff double")
    cutoffs = kept(gathered.groupBy("vec_id").agg(F.max("cutoff").alias("cutoff")), "cutoffs")

    known = queries.join(cutoffs, "vec_id")
    entries = meet(candidates, pack(known, QUERY_BLOCK, _block), lambda v, q: _collect(q, v, k), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return entries.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _block(table: pa.Table) -> dict[str, np.ndarray]:
    found = {"ids": table["vec_id"].to_numpy(), "x": to_matrix(table["x"].chunk(0))}
    return found | ({"cutoff": table["cutoff"].to_numpy()} if "cutoff" in table.column_names else {})


def _local_scores(queries: dict, vectors: dict) -> list[np.ndarray]:
    """The share of every score that each part of the vectors gives; a query has none with itself."""
    q, x = queries["x"], vectors["x"]
    scores = [q[:, c] @ x[:, c].T for c in np.array_split(np.arange(q.shape[1]), min(PARTS, q.shape[1]))]
    for share in scores:
        share[queries["ids"][:, None] == vectors["ids"][None, :]] = -np.inf
    return scores


def _gather(queries: dict, vectors: dict, k: int) -> pa.RecordBatch:
    """Per query, the k-th best full score among the best entries of the local lists."""
    cutoffs = np.full(len(queries["ids"]), -np.inf)
    if len(vectors["ids"]) > k:
        scores = _local_scores(queries, vectors)
        best = np.concatenate([np.argpartition(-s, k, axis=1)[:, : k + 1] for s in scores], axis=1)
        best.sort(axis=1)
        found = sum(np.take_along_axis(s, best, axis=1) for s in scores)
        found[:, 1:][best[:, 1:] == best[:, :-1]] = -np.inf
        cutoffs = -np.partition(-found, k - 1, axis=1)[:, k - 1]
    return pa.RecordBatch.from_arrays([pa.array(queries["ids"]), pa.array(cutoffs)], names=["vec_id", "cutoff"])


def _collect(queries: dict, vectors: dict, k: int) -> pa.RecordBatch:
    """The best k of the entries that reach a query's cutoff, ties to the smaller id."""
    scores, cutoff = _local_scores(queries, vectors), queries["cutoff"][:, None]
    q, v = np.nonzero(np.logical_or.reduce([s >= cutoff / len(scores) for s in scores]))
    total = sum(s[q, v] for s in scores)
    reached = (total >= cutoff[q, 0]) & np.isfinite(total)
    q, v, total = q[reached], v[reached], total[reached]
    order = np.lexsort((vectors["ids"][v], -total, q))
    q, v, total = q[order], v[order], total[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    q, v, total = q[place < k], v[place < k], total[place < k]
    columns = [queries["ids"][q], vectors["ids"][v], total.astype(np.int64)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])


def embedding_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 closest embeddings, by whole-number inner product, of every twentieth one."""
    rows = read_table(spark, data_dir, "embeddings")
    x = F.col("embedding").cast("array<double>")
    whole = rows.where(is_usable(x)).select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v * SCALE)).alias("x"))
    return top_k(whole, F.col("vec_id") % 20 == 0)
