"""Frequency rows, paging figures and laws that hold on any input."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortlab.operators.frequencies import frequencies, indexed_page, page, page_after, page_info, rank_index, with_total
from cohortlab.operators.summary import population_summary
from cohortlab.plans.frequency_reports import store_pages
from cohortlab.schema import POPULATIONS
from cohortlab.session import run_dir

WIDE = "sample long, b_cell double, cd8_t_cell double, cd4_t_cell double, nk_cell double, monocyte double"


def _long(spark, n_rows: int):
    samples = (n_rows + 4) // 5
    wide = spark.createDataFrame([(i, 1.0, 2.0, 3.0, 4.0, 5.0) for i in range(1, samples + 1)], WIDE)
    return frequencies(with_total(wide)).limit(n_rows) if n_rows % 5 else frequencies(with_total(wide))


@pytest.mark.parametrize("rows, pages, first, last", [(0, 1, 1, 0), (100, 1, 1, 100), (105, 2, 101, 105)])
def test_page_info(spark, rows, pages, first, last):
    number = 1 if rows <= 100 else 2
    info = page_info(_long(spark, rows), number).first()
    assert (info.row_count, info.total_pages, info.first_row, info.last_row) == (rows, pages, first, last)


def test_pages_concatenate_to_display_order(spark):
    long = _long(spark, 105)
    rows = page(long, 1).collect() + page(long, 2).collect()
    assert [r.row_number for r in rows] == list(range(1, 106))
    keys = [(r.sample, r.population) for r in rows]
    assert keys == sorted(keys)
    assert page(long, 3).count() == 0


def test_indexed_pages_equal_numbered_ones_and_read_their_range_only(spark):
    wide = spark.range(0, 200_000, 97).selectExpr("id AS sample", *[f"{i}.0D AS {p}" for i, p in enumerate(POPULATIONS)])
    path = run_dir(spark, "pages")
    store_pages(frequencies(with_total(wide)), path)
    rows, index = spark.read.parquet(f"{path}/rows"), spark.read.parquet(f"{path}/index")
    last = -(-rows.count() // 100)
    for number in (1, 2, 57, last, last + 1):
        assert indexed_page(rows, index, number).collect() == page(rows, number).collect()
    plan = indexed_page(rows, index, 57)._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(sample," in plan and "LessThanOrEqual(sample," in plan
    assert indexed_page(rows.limit(0), index.limit(0), 1).count() == 0


def test_keyset_pages_follow_numbered_pages(spark):
    long = _long(spark, 105)
    first = page_after(long, None, 40).collect()
    second = page_after(long, (first[-1].sample, first[-1].population), 40).collect()
    numbered = page(long, 2, 40).collect()
    assert [tuple(r)[1:] for r in numbered] == [tuple(r) for r in second]
    last = page_after(long, (second[-1].sample, second[-1].population), 40).collect()
    assert len(last) == 25


counts = st.one_of(st.none(), st.integers(min_value=0, max_value=50000).map(float))


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(*[counts] * 5), min_size=1, max_size=30))
def test_five_rows_per_sample_and_percentages_sum_to_100(spark, samples):
    wide = spark.createDataFrame([(i, *c) for i, c in enumerate(samples)], WIDE)
    rows = frequencies(with_total(wide)).collect()
    assert len(rows) == 5 * len(samples)
    by_sample: dict[int, list] = {}
    for r in rows:
        by_sample.setdefault(r.sample, []).append(r)
    for i, c in enumerate(samples):
        assert sorted(r.population for r in by_sample[i]) == sorted(POPULATIONS)
        pcts = [r.percentage for r in by_sample[i] if r.percentage is not None]
        if pcts:
            assert abs(sum(pcts) - 100) <= 0.025


def test_summary_does_not_depend_on_partitioning(spark):
    wide = spark.createDataFrame(
        [(i, float(i % 97), float(i % 13 + 1), float(i % 31), float(i % 7), float(i % 5 + 3)) for i in range(2000)], WIDE
    )
    long = frequencies(with_total(wide))
    one = sorted(population_summary(long.coalesce(1)).collect())
    many = sorted(population_summary(long.repartition(13, F.rand(3))).collect())
    assert one == many


def test_summary_of_nothing_is_empty(spark):
    wide = spark.createDataFrame([], WIDE)
    assert population_summary(frequencies(with_total(wide))).count() == 0


def test_summary_cube_merges_exactly(spark):
    from cohortlab.operators.summary import summary_cube

    rows = [
        (i, c, t, float(i % 11 + 1), float(i % 7), float(i % 5 + 2), float(i % 3), float(i % 13))
        for i, (c, t) in enumerate([("melanoma", "a"), ("melanoma", "b"), ("healthy", None), (None, "a")] * 25)
    ]
    schema = "sample long, condition string, treatment string, " + WIDE.split(", ", 1)[1]
    long = frequencies(with_total(spark.createDataFrame(rows, schema)), ("condition", "treatment"))
    cube = summary_cube(long, ["condition", "treatment"])
    stats = ["avg_count", "mean_pct", "std_pct", "min_pct", "max_pct"]

    everything = {r.population: tuple(r[s] for s in stats) for r in cube.where("all_mask = 3").collect()}
    assert everything == {r.population: tuple(r[s] for s in stats) for r in population_summary(long).collect()}

    exact = {(r.condition, r.treatment, r.population): tuple(r[s] for s in stats) for r in cube.where("all_mask = 0").collect()}
    per_group = population_summary(long, ["condition", "treatment"]).collect()
    assert exact == {(r.condition, r.treatment, r.population): tuple(r[s] for s in stats) for r in per_group}
    assert cube.where("all_mask = 1").select("treatment").distinct().first()[0] is None
