"""Matching whole numbers with ranges by joins on equal keys.

A range is cut into aligned intervals: blocks of 2^level numbers that start at
a multiple of their length. Any range is covered exactly by at most two blocks
of each level. A number lies in one block of each level, so it meets a range
where one of its blocks equals one of the range's, and no pair has to be
compared and dropped again. Each number meets each range at most once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVELS = 63
_BLOCKS = "array<struct<level: int, block: bigint>>"


def aligned_blocks(low: Column, high: Column) -> Column:
    """The blocks (level and number) that together hold exactly the numbers from `low` to `high`, both included.

    An empty range has none. Both ends must be more than 2^62 from the limits of bigint.
    """

    def cut(state: Column, level: Column) -> Column:
        a, b = state["a"], state["b"]  # in blocks of this level; b is the first beyond the range
        first, last = (a < b) & (F.pmod(a, F.lit(2)) == 1), F.pmod(b, F.lit(2)) == 1
        a_next = F.when(first, a + 1).otherwise(a)
        last = (a_next < b) & last
        b_next = F.when(last, b - 1).otherwise(b)
        block = lambda at: F.struct(level.cast("int").alias("level"), at.cast("long").alias("block"))
        own = F.filter(F.array(F.when(first, block(a)), F.when(last, block(b - 1))), lambda x: x.isNotNull())
        return F.struct(F.shiftright(a_next, 1).alias("a"), F.shiftright(b_next, 1).alias("b"), F.concat(state["found"], own).alias("found"))

    start = F.struct(low.cast("long").alias("a"), (high.cast("long") + 1).alias("b"), F.array().cast(_BLOCKS).alias("found"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(LEVELS - 1)), start, cut, lambda state: state["found"])


def blocks_holding(value: Column, levels: Iterable[int]) -> Column:
    """The block of each level that holds a number."""
    return F.array(*[F.struct(F.lit(level).alias("level"), F.shiftright(value.cast("long"), level).alias("block")) for level in levels])


def levels_of(blocks: DataFrame) -> list[int]:
    """The levels that occur in a column `level`; there are 63 at most."""
    return sorted(r["level"] for r in blocks.select("level").distinct().collect())
