"""Ranges as aligned intervals, and loads that open only the files that can hold their ids. All rows are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cohortlab.operators.ranges import aligned_blocks, blocks_holding, levels_of
from cohortlab.schema import SAMPLES


def test_each_number_meets_exactly_the_ranges_that_hold_it(spark):
    draw = random.Random(2)
    ranges = [(i, *sorted(draw.choices(range(-300, 300), k=2))) for i in range(80)]
    ranges += [(80, 5, 4), (81, 7, 7), (82, None, 3), (83, -(2**61), 2**61)]
    numbers = [*range(-310, 310, 3), 2**61, 2**61 + 1, None]
    blocks = spark.createDataFrame(ranges, "id long, low long, high long").select("id", F.inline(aligned_blocks(F.col("low"), F.col("high")))).persist()
    points = spark.createDataFrame([(n,) for n in numbers], "n long").select("n", F.inline(blocks_holding(F.col("n"), levels_of(blocks))))
    met = [tuple(r) for r in points.join(blocks, ["level", "block"]).select("id", "n").collect()]
    assert len(met) == len(set(met))
    assert set(met) == {(i, n) for i, low, high in ranges for n in numbers if None not in (low, n) and low <= n <= high}


def sample_rows(spark, ids):
    return spark.createDataFrame([(i, i, f"sample{i}", "PBMC", 0, 1.0, 1.0, 1.0, 1.0, 1.0) for i in ids], SAMPLES)
