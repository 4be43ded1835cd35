"""Validation reports and conflict audits on small made-up landed rows."""

from __future__ import annotations

import datetime as dt

from cohortlab.operators import resolve, validate
from cohortlab.schema import LANDED
from cohortlab.sources import landed as landed_rows


def _row(line, project, subject, sample, age="60", time="0", b_cell="10", day=1):
    at = dt.datetime(2025, 2, day, 9, 0, 0)
    return ("f.csv", line, at, None, project, subject, "melanoma", age, "F", "miraclib", "no", sample, "PBMC", time,
            b_cell, "1", "1", "1", "1", "note")


ROWS = [
    _row(2, "prj1", "sbj1", "sample1", b_cell="57"),
    _row(3, "prj1", "sbj1", "sample1", b_cell="57.0"),  # same typed content: one version
    _row(4, "prj1", "sbj1", "sample001", b_cell="57"),  # another name of sample 1: a second version
    _row(5, "prj07", "sbj2", "sample2"),
    _row(6, "prj7", "sbj2", "sample3"),  # another name of project 7: no conflict
    _row(7, "prj2", "sbj2", "sample4", day=2),  # subject 2 under a second project
    _row(8, "PRJ3", "sbj3", "sample5", age="61.5"),
    _row(9, "prj3", "sbjX", "", time="day 7", b_cell="1,234"),
]


def _valid(spark):
    prepared = landed_rows.prepared_rows(spark.createDataFrame(ROWS, LANDED))
    return prepared.where(landed_rows.valid_only(prepared))


def test_sample_versions(spark):
    got = {(r.sample_id, r.versions, r.winner_line) for r in resolve.sample_id_conflicts(_valid(spark)).collect()}
    assert got == {(1, 2, 2)}


def test_subject_projects(spark):
    got = [(r.subject_id, r.kept_project_id, list(r.project_ids)) for r in resolve.subject_project_conflicts(_valid(spark)).collect()]
    assert got == [(2, 7, [2, 7])]


def test_first_project_name_wins(spark):
    names = {r.project_id: r.project_name for r in resolve.build_projects(_valid(spark)).collect()}
    assert names == {1: "prj1", 7: "prj07", 2: "prj2"}


def test_validation_reports(spark):
    landed = spark.createDataFrame(ROWS, LANDED)
    problems = sorted((r.line_no, r.problem, r.value) for r in validate.invalid_rows(landed).collect())
    assert problems == [(8, "fractional_age", "61.5"), (8, "project", "PRJ3"), (9, "sample", ""), (9, "subject", "sbjX")]
    failures = sorted((r.line_no, r.column, r.value) for r in validate.coercion_failures(landed).collect())
    assert failures == [(9, "b_cell", "1,234"), (9, "time_from_treatment_start", "day 7")]
    reasons = sorted((r.line_no, r.reason) for r in validate.quarantine(landed).collect())
    assert reasons == [(8, "project"), (9, "subject")]
