"""Answers for all saved selections: against a direct comparison of every sample with every selection, and laws."""

from __future__ import annotations

import duckdb
import pytest

from cohortlab.operators.selections import PROFILE, matches
from cohortlab.plans import distributions, frequency_reports, selections
from cohortlab.session import run_dir
from cohortlab.sources.model import read_model

SELECTIONS = (
    "selection_id long, projects array<string>, condition string, treatment string, response string, "
    "sample_type string, time_from_treatment_start long, sex string, min_age long, max_age long"
)

# Each sample's percentages under every selection that it meets.
SELECTED_POINTS = """
SELECT selection_id, sample_id, p.time_from_treatment_start AS time, s.response, population,
       round_even(count * 100.0 / nullif(total, 0) * 100, 0) / 100 AS percentage
FROM (SELECT sample_id, subject_id, sample_type, time_from_treatment_start,
             b_cell + cd8_t_cell + cd4_t_cell + nk_cell + monocyte AS total,
             unnest(['b_cell', 'cd8_t_cell', 'cd4_t_cell', 'nk_cell', 'monocyte']) AS population,
             unnest([b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte]) AS count FROM samples) p
JOIN subjects s USING (subject_id) JOIN projects USING (project_id)
JOIN selections c ON s.age BETWEEN c.min_age AND c.max_age
  AND (coalesce(len(c.projects), 0) = 0 OR list_contains(c.projects, project_name))
  AND (c.condition IS NULL OR c.condition = s.condition) AND (c.treatment IS NULL OR c.treatment = s.treatment)
  AND (c.response IS NULL OR CASE WHEN c.response = 'N/A' THEN s.response IS NULL ELSE c.response = s.response END)
  AND (c.sample_type IS NULL OR c.sample_type = p.sample_type) AND (c.sex IS NULL OR c.sex = s.sex)
  AND (c.time_from_treatment_start IS NULL OR c.time_from_treatment_start = p.time_from_treatment_start)
"""


def rows_of(df, *columns) -> set[tuple]:
    return {tuple(r) for r in df.select(*columns).collect()}


def test_every_selection_matches_a_direct_comparison(spark, sf_small):
    db = duckdb.connect()
    for table in ("projects", "subjects", "samples", "selections"):
        db.execute(f"CREATE VIEW {table} AS SELECT * FROM '{sf_small}/{table}.parquet'")
    db.execute(f"CREATE TABLE points AS {SELECTED_POINTS}")

    summary = db.execute(
        "SELECT selection_id, population, count(*), min(percentage), max(percentage) FROM points GROUP BY 1, 2"
    ).fetchall()
    found = selections.selection_dashboards(spark, sf_small)
    assert summary and rows_of(found, "selection_id", "population", "n_samples", "min_pct", "max_pct") == set(summary)

    boxes = db.execute(
        "SELECT selection_id, population, time, response, count(*), median(percentage) FROM points "
        "WHERE percentage IS NOT NULL AND time IS NOT NULL AND response IS NOT NULL GROUP BY 1, 2, 3, 4"
    ).fetchall()
    box = selections.box_stats_any_selection(spark, sf_small).collect()
    key = lambda r: tuple(r[:5])
    assert {key(r): pytest.approx(r[5]) for r in boxes} == {(*r[:4], r["n"]): r["median"] for r in box}

    root = found.inputFiles()[0].split("/summary/")[0]
    outliers = spark.read.parquet(f"{root}/outliers").groupBy(*selections.BOX_KEYS).count()
    assert rows_of(outliers, *selections.BOX_KEYS, "count") == {(*r[:4], r["outlier_count"]) for r in box if r["outlier_count"]}


def test_open_selection_is_the_default_view(spark, sf_small):
    root = run_dir(spark, "open-selection")
    for name in ("projects", "subjects", "samples"):
        getattr(read_model(spark, sf_small), name).write.parquet(f"{root}/{name}.parquet")
    studies = ["prj1", "prj1", "prj2"]
    rows = [(1, None, *[None] * 6, 50, 79), (2, studies, *[None] * 6, 50, 79), (3, studies[1:][::-1], *[None] * 6, 50, 79), (4, [], *[None] * 6, 79, 50)]
    spark.createDataFrame(rows, SELECTIONS).write.parquet(f"{root}/selections.parquet")

    box = selections.box_stats_any_selection(spark, root)
    expected = distributions.cohort_box_stats(spark, sf_small)
    of = lambda n: rows_of(box.where(f"selection_id = {n}"), *expected.columns)
    assert of(1) == rows_of(expected, *expected.columns)
    assert of(2) == of(3) and of(2) and not of(4)
    whole = frequency_reports.population_summary(spark, sf_small)
    assert rows_of(selections.selection_dashboards(spark, root).where("selection_id = 1"), *whole.columns) == rows_of(whole, *whole.columns)


def test_profiles_meet_selections_by_attributes_and_age(spark):
    ages = [(None, *[None] * 6, low, high) for low, high in ((18, 90), (31, 62), (50, 79), (5, 4))]
    chosen = [(i, *row) for i, row in enumerate([*ages, (["prj1", None], "melanoma", None, "N/A", *[None] * 3, 50, 60), (["prj2"], *[None] * 6, 0, 99)])]
    wanted = spark.createDataFrame(chosen, SELECTIONS)
    profiles = spark.createDataFrame(
        [("a", "prj1", "melanoma", "m", None, "PBMC", 0, "F", 55), ("b", "prj1", "melanoma", "m", "N/A", "PBMC", 0, "F", 55), ("c", "prj2", *[None] * 6, 90), ("d", "prj2", *[None] * 7)],
        "profile string, project_name string, condition string, treatment string, response string, sample_type string, time_from_treatment_start long, sex string, age long",
    )
    met = matches(profiles, wanted)
    assert sorted(map(tuple, met.collect())) == [*[("a", i) for i in (0, 1, 2, 4)], *[("b", i) for i in (0, 1, 2)], ("c", 0), ("c", 5)]


def test_sixteen_bytes_tell_profiles_apart(spark, sf_small):
    found = selections.profiled(read_model(spark, sf_small)).select("profile", *PROFILE).distinct().collect()
    assert {len(r["profile"]) for r in found} == {16}
    assert len({bytes(r["profile"]) for r in found}) == len({tuple(r)[1:] for r in found}) == len(found)
