"""Hard negatives against a brute-force version on small vectors, odd rows included."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.llm import hard_negatives

SCHEMA = "vec_id long, label int, x array<long>, score long, part string"


def brute_force(ids, labels, x, anchors, positives=5, negatives=5):
    rows = set()
    for a in anchors:
        scores = x @ x[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            hard = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            rows |= {(ids[a], ids[p], rank + 1, ids[i], scores[p], scores[i]) for rank, i in enumerate(hard[:negatives])}
    return rows


@pytest.mark.parametrize("shard", [16384, 40])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(hard_negatives, "SHARD", shard)
    monkeypatch.setattr(hard_negatives, "STEP", 20)
    random = np.random.default_rng(5)
    centres = random.normal(0, 40, (6, 9))
    x = np.floor(centres[random.integers(0, 6, 400)] + random.normal(0, 12, (400, 9))).astype(int)
    x[50:60] = x[50]  # ties
    x[60] = 0
    labels = random.integers(0, 4, 400)
    rows = [(i, int(labels[i]), v.tolist(), 0, "") for i, v in enumerate(x)]
    # A repeated row, and rows that take no part.
    rows += [rows[7], (400, None, [1] * 9, 0, ""), (None, 1, [1] * 9, 0, ""), (401, 1, None, 0, ""), (402, 1, [], 0, ""), (410, 1, [5, 5], 0, "")]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == brute_force(np.arange(400), labels, x, range(0, 400, 10))


def test_only_cells_that_can_matter_are_scored():
    random = np.random.default_rng(6)
    x = np.repeat(random.normal(0, 100, (50, 8)), 100, axis=0) + random.normal(0, 1, (5000, 8))
    index = hard_negatives.build_index(np.arange(5000), np.zeros(5000), x)
    seen = 0

    def count(rows):
        nonlocal seen
        seen += len(rows)
        return np.ones(len(rows), dtype=bool)

    (ids, scores), = hard_negatives.search(index, x[0], count, [(-np.inf, np.inf)], 5)
    assert scores.tolist() == pytest.approx(np.sort(x @ x[0])[::-1][:5].tolist()) and seen < 2500


def test_hard_negatives_of_an_empty_table(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
