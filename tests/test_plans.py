"""Physical plans: filters reach the scans, columns are pruned, no Python runs per row."""

from __future__ import annotations

import contextlib
import io

import pytest

from cohortlab.plans import cohorts, distributions, frequency_reports, ingest, responder_reports


def _plan(df, mode: str = "simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        ingest.first_sample_rows,
        ingest.build_subjects,
        cohorts.cohort_by_attributes,
        frequency_reports.cell_frequencies,
        frequency_reports.population_summary,
        distributions.melanoma_box_stats_over_time,
        responder_reports.cohort_responder_counts,
    ],
)
def test_no_python_in_plan(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert operator not in plan


def test_cohort_filter_reaches_the_scans(spark, sf_small):
    plan = _plan(cohorts.cohort_by_attributes(spark, sf_small), "formatted")
    for pushed in (
        "EqualTo(condition,melanoma)",
        "EqualTo(treatment,miraclib)",
        "EqualTo(response,yes)",
        "EqualTo(sex,M)",
        "GreaterThanOrEqual(age,50)",
        "LessThanOrEqual(age,79)",
        "EqualTo(sample_type,PBMC)",
        "EqualTo(time_from_treatment_start,0)",
    ):
        assert pushed in plan, pushed


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(responder_reports.melanoma_responder_counts(spark, sf_small))
    subjects_scan = [line for line in plan.splitlines() if "subjects.parquet" in line or "ReadSchema: struct<subject_id" in line]
    assert subjects_scan
    assert all("age" not in line and "sex" not in line for line in subjects_scan if "ReadSchema" in line)


def test_box_statistics_shuffle_only_histogram_rows(spark, sf_small):
    plan = _plan(distributions.cohort_box_stats(spark, sf_small))
    above_unpivot = plan[: plan.find("Expand")]
    # Rows are combined map-side into (group, value, count) before any shuffle;
    # the windows then need one more exchange of histogram rows, and no other.
    assert "partial_count" in plan
    assert above_unpivot.count("Exchange hashpartitioning") == 2


def test_first_row_uses_aggregation_not_window(spark, sf_small):
    plan = _plan(ingest.build_projects(spark, sf_small))
    # A partial min before the exchange combines a hot study's rows map-side.
    assert "partial_min" in plan
    assert plan.index("partial_min") > plan.index("Exchange hashpartitioning(project_id")
    assert "Window" not in plan


def test_responder_subtotals_do_not_rescan(spark, sf_small):
    plan = _plan(responder_reports.cohort_responder_counts(spark, sf_small))
    assert plan.count("samples.parquet") == 1
    approx = _plan(responder_reports.approx_cohort_subject_counts(spark, sf_small))
    assert approx.count("samples.parquet") == 1


def _read_only_jobs():
    jobs = []
    for module in (ingest, cohorts, frequency_reports, distributions, responder_reports):
        for name in sorted(dir(module)):
            fn = getattr(module, name)
            if (
                callable(fn)
                and getattr(fn, "__module__", None) == module.__name__
                and not name.startswith("_")
                and fn.__code__.co_varnames[:2] == ("spark", "data_dir")
                and not name.startswith("export_")
            ):
                jobs.append(fn)
    return jobs


@pytest.mark.parametrize("job", _read_only_jobs(), ids=lambda fn: fn.__name__)
def test_no_python_and_no_cross_join(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in plan, operator


def test_typing_landed_rows_shuffles_nothing(spark, sf_small):
    from cohortlab.sources.landed import read_landed, typed_rows

    assert "Exchange" not in _plan(typed_rows(read_landed(spark, f"{sf_small}/cell_count_rows.parquet")))
