"""Box statistics against small vectors and a brute-force version of the same rules."""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlab.operators import boxstats


def brute_force(values: list[float]) -> tuple:
    xs = sorted(values)
    n = len(xs)

    def q(p: float) -> float:
        h = min(max(n * p - 0.5, 0.0), n - 1)
        lo, hi = math.floor(h), math.ceil(h)
        return xs[lo] + (h - lo) * (xs[hi] - xs[lo])

    q1, med, q3 = q(0.25), q(0.5), q(0.75)
    iqr = q3 - q1
    lower = min(q1, min(x for x in xs if x >= q1 - 1.5 * iqr))
    upper = max(q3, max(x for x in xs if x <= q3 + 1.5 * iqr))
    outliers = sum(1 for x in xs if x < lower or x > upper)
    return n, q1, med, q3, lower, upper, outliers


def _stats(spark, groups: dict[str, list[float]]):
    rows = [(g, v) for g, values in groups.items() for v in values]
    df = spark.createDataFrame(rows, "g string, percentage double")
    return {r.g: tuple(r)[1:] for r in boxstats.box_stats(df, ["g"]).collect()}


@pytest.mark.parametrize(
    "values, expected",
    [
        ([5.0], (1, 5.0, 5.0, 5.0, 5.0, 5.0, 0)),
        ([1.0, 2.0, 3.0, 4.0], (4, 1.5, 2.5, 3.5, 1.0, 4.0, 0)),
        ([1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 100.0], (8, 2.5, 4.5, 6.5, 1.0, 7.0, 1)),
    ],
)
def test_small_vectors(spark, values, expected):
    assert _stats(spark, {"a": values})["a"] == pytest.approx(expected)


def test_nulls_are_left_out(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), (None, 3.0), ("a", 2.0)], "g string, percentage double")
    got = {r.g: r.n for r in boxstats.box_stats(df, ["g"]).collect()}
    assert got == {"a": 2}


@settings(max_examples=15, deadline=None)
@given(
    st.dictionaries(
        st.sampled_from(["a", "b", "c"]),
        st.lists(st.integers(min_value=-500, max_value=10500), min_size=1, max_size=60),
        min_size=1,
    )
)
def test_matches_brute_force(spark, groups):
    values = {g: [v / 100 for v in vs] for g, vs in groups.items()}
    got = _stats(spark, values)
    assert set(got) == set(values)
    for g, vs in values.items():
        assert got[g] == pytest.approx(brute_force(vs)), g


def test_outlier_rows_match_outlier_count(spark):
    rng = random.Random(7)
    rows = [(g, i, rng.choice([rng.gauss(30, 3), rng.uniform(0, 100)])) for g in "xyz" for i in range(200)]
    df = spark.createDataFrame([(g, i, round(v, 2)) for g, i, v in rows], "g string, sample long, percentage double")
    counts = {r.g: r.outlier_count for r in boxstats.box_stats(df, ["g"]).collect()}
    outliers = boxstats.box_outliers(df, ["g"], ["g", "sample"]).groupBy("g").count().collect()
    assert {r.g: r["count"] for r in outliers} == {g: c for g, c in counts.items() if c}


def test_median_trend_and_deltas(spark):
    trend = spark.createDataFrame(
        [("s", 0, 29.81), ("s", 7, 30.69), ("s", 14, 31.52), ("t", 0, 29.81), ("t", 7, 29.31), ("t", 14, 30.01)],
        "k string, time_from_treatment_start long, median double",
    )
    got = {(r.k, r.time_from_treatment_start): (r.step, r.since_first) for r in boxstats.trend_deltas(trend, ["k"]).collect()}
    assert got[("s", 0)] == (None, 0.0)
    assert got[("s", 7)] == (0.88, 0.88) and got[("s", 14)] == (0.83, 1.71)
    assert got[("t", 7)] == (-0.5, -0.5) and got[("t", 14)] == (0.7, 0.2)
