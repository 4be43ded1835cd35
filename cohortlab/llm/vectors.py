"""Vectors as matrices: packing table rows into blocks that tasks multiply."""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """Whether a vector is present and has components, all of them finite."""
    return vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))


def to_matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column whose lists have one length."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def pack(rows: DataFrame, size: int, build: Callable[[pa.Table], dict[str, np.ndarray]]) -> DataFrame:
    """Blocks of about `size` rows as one value each, `content`, and `part`, the number of the task that packed them.

    `rows` has vec_id, x and what else `build` needs to turn a table into
    arrays. Vectors of different lengths go to different blocks.
    """
    parts = max(1, math.ceil(rows.count() / size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        lengths = pa.compute.list_value_length(table["x"]).to_numpy()
        for length in np.unique(lengths):
            same = table.filter(pa.array(lengths == length))
            for start in range(0, same.num_rows, 2 * size):
                file = io.BytesIO()
                np.savez(file, **build(same.slice(start, 2 * size).combine_chunks()))
                yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([file.getvalue()], pa.binary())], names=["part", "content"])

    return rows.repartition(parts, "vec_id").mapInArrow(run, "part bigint, content binary")


def meet(held: DataFrame, passing: DataFrame, search: Callable[[dict, dict], pa.RecordBatch], schema: str) -> DataFrame:
    """What `search` finds for each block of `held` and each block of `passing` with vectors `x` of the same length.

    Each task holds the blocks of one part and takes the passing ones in turn.
    """
    last = held.agg(F.max("part")).first()[0]
    if last is None:
        return held.sparkSession.createDataFrame([], schema)
    everywhere = passing.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(last))))
    both = held.withColumn("passes", F.lit(False)).unionByName(everywhere.withColumn("passes", F.lit(True)))
    dealt = both.repartitionByRange(last + 1, "part").sortWithinPartitions("part", "passes")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, blocks = None, []
        for batch in batches:
            for at, content, passes in zip(batch["part"].to_pylist(), batch["content"], batch["passes"].to_pylist(), strict=True):
                with np.load(io.BytesIO(content.as_buffer())) as file:
                    arrays = dict(file)
                if at != part:
                    part, blocks = at, []
                if passes:
                    yield from (search(block, arrays) for block in blocks if block["x"].shape[1] == arrays["x"].shape[1])
                else:
                    blocks.append(arrays)

    return dealt.mapInArrow(run, schema)
