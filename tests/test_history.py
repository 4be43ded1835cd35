"""Melanoma figures kept current from load to load, against full computations."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlab.operators import boxstats
from cohortlab.plans import distributions, history
from cohortlab.plans.load import LoadOutputs, landed_table, load_landed
from cohortlab.session import run_dir
from cohortlab.sources.model import ModelStore

COLUMNS = [*distributions.OVER_TIME_KEYS, *boxstats.BOX_COLUMNS]


def rows_of(df) -> set[tuple]:
    rows = [tuple(r) for r in df.select(*COLUMNS).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.fixture(scope="module")
def recorded(spark, sf_small):
    """The rows of three months, loaded month by month."""
    root, month = run_dir(spark, "history-test"), history.utc_month(F.col("received_at"))
    landed = landed_table(spark, sf_small)
    months = [r[0] for r in landed.select(month).distinct().orderBy(month).limit(3).collect()]
    store = ModelStore.over_tables(spark, f"{root}/model", sf_small, ranged=True)
    store.ensure()
    report = history.ReportHistory(store, f"{root}/report")
    landed = landed.where(month.isin(months))
    history.load_by_month(landed, store, report, f"{root}/quarantine")
    return landed, months, store, report


def test_figures_after_each_load_equal_a_full_computation(spark, sf_small, recorded):
    landed, months, store, report = recorded
    assert list(report.loads()) == [m.isoformat() for m in months]
    for last in months:
        whole = ModelStore.over_tables(spark, run_dir(spark, "whole"), sf_small)
        whole.ensure()
        load_landed(spark, landed.where(history.utc_month(F.col("received_at")) <= F.lit(last)), whole, LoadOutputs(quarantine=run_dir(spark, "aside")))
        expected = boxstats.box_stats(distributions.condition_points(whole.model()), distributions.OVER_TIME_KEYS)
        found = report.figures().where(F.col("load") == last.isoformat())
        assert rows_of(found) == rows_of(expected) != set()


def test_a_repeated_or_stopped_load_counts_once(spark, recorded):
    landed, months, store, report = recorded
    before = {tuple(r) for r in report.figures().collect()}
    report.record(months[-1].isoformat(), store.read("samples").select("sample_id"))
    assert {tuple(r) for r in report.figures().collect()} == before
    # All stored samples come again in a load of their own: none is counted twice.
    report.record("again", store.read("samples").select("sample_id"))
    assert rows_of(report.figures().where("load = 'again'")) == rows_of(report.figures().where(F.col("load") == months[-1].isoformat()))
