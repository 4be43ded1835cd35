"""A bucketed snapshot of the model joins samples to subjects without a shuffle."""

from __future__ import annotations

import contextlib
import io

from cohortlab.plans.frequency_reports import model_frequencies
from cohortlab.session import run_dir
from cohortlab.sources.model import read_catalog_model, read_model, save_bucketed_model


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_bucketed_join_has_no_exchange(spark, sf_small):
    model = read_model(spark, sf_small)
    save_bucketed_model(model, "cohortlab_snapshot", 4, run_dir(spark, "bucketed"))
    snapshot = read_catalog_model(spark, "cohortlab_snapshot")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        freq = model_frequencies(snapshot)
        plan = _plan(freq)
        assert "SortMergeJoin" in plan
        assert "Exchange" not in plan
        assert sorted(freq.collect()) == sorted(model_frequencies(model).collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
