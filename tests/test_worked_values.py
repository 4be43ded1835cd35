"""Whole queries over a few stored rows, with results worked out by hand."""

from __future__ import annotations

import pytest

from cohortlab.plans import cohorts, distributions, frequency_reports, responder_reports
from cohortlab.session import run_dir

# Every total is 100, so a count is also its percentage.
SAMPLES = [
    (1, 1, "PBMC", 0, (10, 20, 30, 25, 15)),
    (2, 1, "PBMC", 7, (14, 20, 30, 25, 11)),
    (3, 2, "PBMC", 0, (20, 20, 30, 15, 15)),
    (4, 3, "tumor", 0, (30, 20, 30, 5, 15)),
    (5, 4, "PBMC", 0, (40, 10, 20, 15, 15)),
    (6, 99, "PBMC", 0, (50, 10, 10, 15, 15)),  # its subject is missing
]
SUBJECTS = [
    (1, 1, "melanoma", 50, "M", "miraclib", "yes"),
    (2, 1, "melanoma", 60, "M", "miraclib", "yes"),
    (3, 2, "melanoma", 79, "F", "miraclib", "no"),
    (4, 2, "healthy", 80, "F", "none", None),
]


@pytest.fixture(scope="module")
def stored(spark) -> str:
    root = run_dir(spark, "worked-values")
    spark.createDataFrame([(1, "prj1"), (2, "prj2")], "project_id long, project_name string").write.parquet(f"{root}/projects.parquet")
    columns = "subject_id long, project_id long, condition string, age long, sex string, treatment string, response string, subject_name string"
    spark.createDataFrame([(*row, f"sbj{row[0]}") for row in SUBJECTS], columns).write.parquet(f"{root}/subjects.parquet")
    columns = (
        "sample_id long, subject_id long, sample_type string, time_from_treatment_start long, "
        "b_cell double, cd8_t_cell double, cd4_t_cell double, nk_cell double, monocyte double, sample_name string"
    )
    rows = [(i, subject, kind, time, *map(float, counts), f"sample{i}") for i, subject, kind, time, counts in SAMPLES]
    spark.createDataFrame(rows, columns).write.parquet(f"{root}/samples.parquet")
    return root


def ids(df) -> list[int]:
    return sorted(r["sample"] for r in df.select("sample").distinct().collect())


def test_samples_of_each_query(spark, stored):
    assert ids(frequency_reports.cell_frequencies(spark, stored)) == [1, 2, 3, 4, 5]
    assert ids(cohorts.denormalized_samples(spark, stored)) == [1, 2, 3, 4, 5]
    assert ids(cohorts.sample_counts(spark, stored)) == [1, 2, 3, 4]
    assert ids(cohorts.cohort_by_attributes(spark, stored)) == [1, 3]
    assert ids(cohorts.cohort_age_range(spark, stored)) == [3]
    assert ids(cohorts.cohort_missing_response(spark, stored)) == []
    assert ids(distributions.melanoma_box_outliers(spark, stored)) == []


def test_summaries(spark, stored):
    b = {r["population"]: r for r in frequency_reports.population_summary(spark, stored).collect()}["b_cell"]
    # 10, 14, 20, 30: mean 18.5, squared deviations 72.25 + 20.25 + 2.25 + 132.25 = 227, over 3, root 8.70
    assert (b["avg_count"], b["mean_pct"], b["std_pct"], b["min_pct"], b["max_pct"]) == (18.5, 18.5, 8.7, 10.0, 30.0)
    mean = cohorts.readme_subset_mean(spark, stored).first()
    assert sorted(mean.asDict().values()) == [2, 15.0]


def test_box_statistics(spark, stored):
    rows = distributions.melanoma_box_stats_by_project(spark, stored).where("population = 'b_cell' AND response = 'yes'").collect()
    assert len(rows) == 1
    # 10, 14, 20: positions 0.25, 1 and 1.75 between the values
    assert [rows[0][c] for c in ("n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outlier_count")] == [3, 11.0, 14.0, 18.5, 10.0, 20.0, 0]


def test_responder_counts(spark, stored):
    expected = {("yes", "prj1", 2), ("no", "prj2", 1), ("yes", "All Studies", 2), ("no", "All Studies", 1)}
    for query in (responder_reports.melanoma_responder_counts, responder_reports.cohort_responder_counts):
        assert {(r["response"], r["project_name"], r["subject_count"]) for r in query(spark, stored).collect()} == expected


def test_very_large_counts_are_summarised(spark):
    from cohortlab.operators.summary import population_summary

    long = spark.createDataFrame([("b_cell", 1e40, 50.0), ("b_cell", 2.0, 1e30)], "population string, count double, percentage double")
    row = population_summary(long).first()
    assert row["avg_count"] == pytest.approx(5e39) and row["max_pct"] == pytest.approx(1e30)


def rows(df, *columns) -> set[tuple]:
    return {tuple(r) for r in df.select(*columns).collect()}


def test_wide_tables_and_pages(spark, stored):
    totals = cohorts.sample_totals(spark, stored)
    assert rows(totals, "sample", "total_count", "b_cell", "cd8_t_cell", "monocyte") == {
        (1, 100, 10, 20, 15),
        (2, 100, 14, 20, 11),
        (3, 100, 20, 20, 15),
        (4, 100, 30, 20, 15),
        (5, 100, 40, 10, 15),
    }
    assert frequency_reports.frequency_page(spark, stored).count() == 0  # four samples fill a fifth of the first page
    assert rows(frequency_reports.frequency_page_info(spark, stored), "row_count", "total_pages", "last_row") == {(20, 1, 20)}
    last = frequency_reports.last_frequency_page(spark, stored)
    assert rows(last.where("row_number > 18"), "row_number", "sample", "population", "count") == {(19, 4, "monocyte", 15), (20, 4, "nk_cell", 5)}
    exported = frequency_reports.export_cohort_frequencies(spark, stored)
    assert rows(exported.where("sample = 2"), "population", "percentage") == {("b_cell", 14), ("cd8_t_cell", 20), ("cd4_t_cell", 30), ("nk_cell", 25), ("monocyte", 11)}
    assert ids(frequency_reports.cohort_cell_frequencies(spark, stored)) == ids(frequency_reports.melanoma_chart_points(spark, stored)) == [1, 2, 3, 4]


def test_summaries_of_groups(spark, stored):
    b = "population = 'b_cell'"
    whole = frequency_reports.population_summary_all(spark, stored).where(b)
    assert rows(whole, "avg_count", "min_pct", "max_pct") == {(22.8, 10, 40)}
    subset = frequency_reports.readme_subset_summary(spark, stored).where(b)
    # 10 and 20: both 5 from the mean of 15, so the deviation is the root of 50
    assert rows(subset, "avg_count", "mean_pct", "std_pct") == {(15, 15, 7.07)}
    groups = frequency_reports.summary_per_cohort(spark, stored).where(b)
    columns = ("response", "sample_type", "time_from_treatment_start", "n_samples", "mean_pct")
    assert rows(groups, *columns) == {("yes", "PBMC", 0, 2, 15), ("yes", "PBMC", 7, 1, 14), ("no", "tumor", 0, 1, 30)}


def test_medians_over_time(spark, stored):
    b, time = "population = 'b_cell'", "time_from_treatment_start"
    trend = distributions.melanoma_median_trend(spark, stored).where(b)
    assert rows(trend, "project_name", "response", time, "n", "median") == {("prj1", "yes", 0, 2, 15), ("prj1", "yes", 7, 1, 14), ("prj2", "no", 0, 1, 30)}
    for job in (distributions.melanoma_trend_deltas, distributions.cohort_trend_deltas):
        assert rows(job(spark, stored).where(b), "response", time, "step", "since_first") == {("yes", 0, None, 0), ("yes", 7, -1, -1), ("no", 0, None, 0)}
    assert rows(distributions.cd4_trend_project1(spark, stored), "response", time, "median") == {("yes", 0, 30), ("yes", 7, 30)}
    changes = distributions.melanoma_baseline_changes(spark, stored).where(b)
    assert rows(changes, "project_name", time, "n", "median_change") == {("prj1", 7, 1, 4)}
    boxes = distributions.box_stats_per_condition(spark, stored).where(b)
    assert rows(boxes, "condition", "response", time, "n", "median") == {("melanoma", "yes", 0, 2, 15), ("melanoma", "yes", 7, 1, 14), ("melanoma", "no", 0, 1, 30)}


def test_responders(spark, stored):
    columns = ("project_name", "response", "subject_count")
    conditions = responder_reports.responder_counts_per_condition(spark, stored)
    assert rows(conditions.where("condition = 'melanoma'"), *columns) == {("prj1", "yes", 2), ("prj2", "no", 1), ("All Studies", "yes", 2), ("All Studies", "no", 1)}
    assert rows(conditions.where("condition = 'healthy'"), *columns) == {("prj2", None, 1)}
    batch, dashboard = responder_reports.melanoma_responder_comparison(spark, stored), responder_reports.cohort_responder_comparison(spark, stored)
    assert rows(batch, "study_order", *columns) == {(1, "prj1", "yes", 2), (2, "prj2", "no", 1), (3, "All Studies", "yes", 2), (3, "All Studies", "no", 1)}
    assert rows(dashboard, "study_order", *columns) == {(2, "prj1", "yes", 2), (3, "prj2", "no", 1), (1, "All Studies", "yes", 2), (1, "All Studies", "no", 1)}
