"""Headed CSV reading by header name, cohort predicates and responder subtotals on small rows.

All rows are made up for these tests.
"""

from __future__ import annotations

import os

from cohortlab.operators import cohort as co
from cohortlab.session import local_path, run_dir
from cohortlab.sources.csv import read_csv, read_headed_csv, write_csv
from cohortlab.sources.model import Model
from cohortlab.schema import PROJECTS, SAMPLES, SUBJECTS


def test_headed_csv_by_name_with_quotes_and_line_breaks(spark):
    folder = os.path.join(local_path(run_dir(spark, "csv-test")), "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as f:
        f.write('a,b,c\n1,"x, y",3\n4,"line\nbreak ""quoted""",6\n')
    with open(os.path.join(folder, "b.csv"), "w", encoding="utf-8") as f:
        f.write('c,extra,a\n30,zz, 10 \n')
    rows = read_headed_csv(spark, folder, ["a", "b", "c"]).drop("_file").collect()
    got = sorted((r.a, r.b, r.c) for r in rows)
    assert got == sorted([("1", "x, y", "3"), ("4", 'line\nbreak "quoted"', "6"), (" 10 ", None, "30")])


def test_csv_round_trip_keeps_text_exactly(spark):
    df = spark.createDataFrame(
        [(1, 2, " padded ", "PBMC ", 0, 1.0e7, None, 3.5, 0.0, -1.0), (2, 2, 'q"uote', None, None, None, None, None, None, None)],
        SAMPLES,
    )
    path = run_dir(spark, "csv-round-trip")
    write_csv(df, path, order_by=["sample_id"])
    back = read_csv(spark, path, SAMPLES)
    assert sorted(back.collect()) == sorted(df.collect())


def _model(spark) -> Model:
    projects = spark.createDataFrame([(1, "prj1"), (7, "prj07")], PROJECTS)
    subjects = spark.createDataFrame(
        [
            (1, 1, "sbj1", "melanoma", 50, "M", "miraclib", "yes"),
            (2, 1, "sbj2", "Melanoma", 79, "F", "miraclib", None),
            (3, 7, "sbj3", "melanoma", None, "M", "none", "no"),
            (4, 9, "sbj4", "melanoma", 60, "M", "miraclib", "yes"),  # study not stored
            (5, 7, "sbj5", "melanoma", 65, "m", "miraclib", "Yes"),
        ],
        SUBJECTS,
    )
    samples = spark.createDataFrame(
        [
            (10, 1, "sample10", "PBMC", 0, 1.0, 1.0, 1.0, 1.0, 1.0),
            (11, 1, "sample11", "PBMC ", 7, 1.0, 1.0, 1.0, 1.0, 1.0),
            (20, 2, "sample20", "PBMC", 0, 1.0, None, 1.0, 1.0, 1.0),
            (30, 3, "sample30", "WB", 0, 1.0, 1.0, 1.0, 1.0, 1.0),
            (40, 4, "sample40", "PBMC", 0, 1.0, 1.0, 1.0, 1.0, 1.0),
            (50, 5, "sample50", "PBMC", 0, 1.0, 1.0, 1.0, 1.0, 1.0),
            (60, 6, "sample60", "PBMC", 0, 1.0, 1.0, 1.0, 1.0, 1.0),  # subject not stored
        ],
        SAMPLES,
    )
    return Model(projects, subjects, samples)


def _selected(model, cohort) -> set[int]:
    return {r.sample for r in co.select_cohort(model, cohort).select("sample").collect()}


def test_cohort_predicates(spark):
    model = _model(spark)
    assert _selected(model, co.EVERYONE) == {10, 11, 20, 30, 50}
    assert _selected(model, co.DEFAULT_COHORT) == {10, 11, 20, 50}
    assert _selected(model, co.Cohort(condition="melanoma", sample_type="PBMC")) == {10, 50}
    assert _selected(model, co.Cohort(response=co.MISSING)) == {20}
    assert _selected(model, co.Cohort(projects=("prj07",), min_age=None, max_age=None)) == {30, 50}
    assert _selected(model, co.Cohort(projects=("prj7",))) == set()
    assert _selected(model, co.Cohort(min_age=70, max_age=60)) == set()
    assert _selected(model, co.Cohort(sex="M", time=0)) == {10}


def test_orphans_and_facets(spark):
    model = _model(spark)
    orphans = {(r.sample_id, r.missing) for r in co.orphan_samples(model).collect()}
    assert orphans == {(40, "project"), (60, "subject")}
    facets = {(r.facet, r.value): r.sort_order for r in co.facet_values(model).collect()}
    assert facets[("response", "N/A")] and ("response", None) not in facets
    assert [v for (f, v), _ in sorted(facets.items(), key=lambda kv: kv[1]) if f == "time"] == ["0", "7"]
    assert facets[("condition", "Melanoma")] < facets[("condition", "melanoma")]
