"""A ten-line lab file with conflicts, junk and zero totals, landed as CSV and loaded.

The file is made up for this test: the names, counts and dates are invented.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cohortlab.operators import boxstats
from cohortlab.operators import cohort as co
from cohortlab.operators.summary import population_summary
from cohortlab.plans.frequency_reports import cohort_frequencies, model_frequencies
from cohortlab.plans.load import LoadOutputs, load_landed
from cohortlab.session import local_path, run_dir
from cohortlab.sources.landed import read_landed_csv
from cohortlab.sources.model import ModelStore

HEADER = (
    "project,subject,condition,age,sex,treatment,response,sample,sample_type,time_from_treatment_start,"
    "b_cell,cd8_t_cell,cd4_t_cell,nk_cell,monocyte"
)
LINES = [
    "prj1,sbj001,melanoma,50,M,miraclib,yes,sample001,PBMC,0,100,200,300,150,250",
    "prj1,sbj001,melanoma,50,M,miraclib,yes,sample002,PBMC,7,100,200,320,130,250",
    "prj1,sbj001,melanoma,50,M,miraclib,yes,sample003,PBMC,14,100,200,350,100,250",
    "prj1,sbj002,melanoma,79,F,miraclib,no,sample004,PBMC,0,1,199,200,200,200",
    "prj1,sbj002,melanoma,79,F,miraclib,yes,sample005,PBMC,7,0,0,0,0,0",
    "prj2,sbj003,melanoma,60,M,miraclib,N/A,sample006,PBMC,0,100,bad,300,150,250",
    "prj2,sbj004,melanoma,unknown,M,miraclib,yes,sample007,PBMC,0,200,200,200,200,200",
    "prj2,sbj005,control,80,F,untreated,,sample008,other,0,203,4797,5000,5000,5000",
    "prj3,sbj006,melanoma,65,M,miraclib,no,sample1,PBMC,0,9,9,9,9,9",
    "prj1,sbj001,melanoma,50,M,miraclib,yes,sample001,PBMC,0,100,200,300,150,250",
]


def _write_landing(folder: str, lines: list[str]) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, "site01_counts_00001.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("source_file,line_no,received_at," + HEADER + ",notes\n")
        for i, line in enumerate(lines, start=2):
            f.write(f"site01/counts_00001.csv,{i},2025-03-01T08:00:00Z,{line},\"a note, with a comma\"\n")
    return path


@pytest.fixture(scope="module")
def loaded(spark):
    root = run_dir(spark, "edge-test")
    landing = _write_landing(os.path.join(local_path(root), "landing"), LINES)
    store = ModelStore(spark, f"{root}/model")
    store.ensure()
    landed = read_landed_csv(spark, landing)
    outputs = LoadOutputs(quarantine=f"{root}/quarantine")
    load_landed(spark, landed, store, outputs)
    return store, landed, outputs


def test_table_sizes_and_reload_adds_nothing(spark, loaded):
    store, landed, outputs = loaded
    sizes = [store.read(t).count() for t in ("projects", "subjects", "samples")]
    assert sizes == [3, 6, 8]
    load_landed(spark, landed, store, outputs)
    assert [store.read(t).count() for t in ("projects", "subjects", "samples")] == sizes


def test_first_row_wins(loaded):
    store = loaded[0]
    subjects = {r.subject_id: r for r in store.read("subjects").collect()}
    samples = {r.sample_id: r for r in store.read("samples").collect()}
    assert subjects[2].response == "no"
    assert samples[1].b_cell == 100 and samples[1].subject_id == 1
    assert 6 in subjects and all(s.subject_id != 6 for s in samples.values())


def test_coercion(loaded):
    store = loaded[0]
    subjects = {r.subject_id: r for r in store.read("subjects").collect()}
    samples = {r.sample_id: r for r in store.read("samples").collect()}
    assert subjects[3].response is None and subjects[5].response is None
    assert subjects[4].age is None
    assert samples[6].cd8_t_cell is None


def test_frequencies(loaded):
    freq = model_frequencies(loaded[0].model())
    rows = freq.collect()
    assert len(rows) == 40
    assert sum(r["count"] is None for r in rows) == 1
    nulls = {r.sample for r in rows if r.percentage is None}
    assert sum(r.percentage is None for r in rows) == 10 and nulls == {5, 6}
    pct = {(r.sample, r.population): r.percentage for r in rows}
    assert pct[(4, "b_cell")] == 0.12
    assert pct[(8, "b_cell")] == 1.01


def test_default_cohort_and_summary(loaded):
    model = loaded[0].model()
    long = cohort_frequencies(model)
    assert long.count() == 30
    assert {r.sample for r in long.select("sample").distinct().collect()} == {1, 2, 3, 4, 5, 6}
    b = population_summary(long).where(F.col("population") == "b_cell").first()
    assert (b.avg_count, b.mean_pct, b.std_pct, b.min_pct, b.max_pct) == (66.83, 7.53, 4.94, 0.12, 10.0)


def test_cd4_trend_of_responders(loaded):
    model = loaded[0].model()
    points = cohort_frequencies(
        model, co.Cohort(condition="melanoma", min_age=None, max_age=None), ("project_name", "response", "time_from_treatment_start")
    )
    trend = boxstats.median_trend(points, ["project_name", "population", "response"])
    deltas = boxstats.trend_deltas(trend, ["project_name", "population", "response"]).where(
        (F.col("project_name") == "prj1") & (F.col("population") == "cd4_t_cell") & (F.col("response") == "yes")
    )
    rows = sorted((r.time_from_treatment_start, r.median, r.step, r.since_first) for r in deltas.collect())
    assert rows == [(0, 30.0, None, 0.0), (7, 32.0, 2.0, 2.0), (14, 35.0, 3.0, 5.0)]


def test_bad_names_are_quarantined_before_any_write(spark):
    root = run_dir(spark, "edge-bad")
    landing = _write_landing(os.path.join(local_path(root), "landing"), LINES + ["prj1,sbjX,melanoma,50,M,miraclib,yes,,PBMC,0,1,1,1,1,1"])
    store = ModelStore(spark, f"{root}/model")
    store.ensure()
    outputs = LoadOutputs(quarantine=f"{root}/quarantine")
    load_landed(spark, read_landed_csv(spark, landing), store, outputs)
    quarantined = spark.read.parquet(outputs.quarantine).collect()
    assert [(r.subject, r.sample, r.reason) for r in quarantined] == [("sbjX", None, "subject")]
    assert store.read("samples").count() == 8


def test_plain_lab_file_loads_in_file_order(spark):
    # The same made-up lines as a plain lab file: no landing columns at all.
    root = run_dir(spark, "edge-plain")
    folder = os.path.join(local_path(root), "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "cell-count.csv"), "w", encoding="utf-8") as f:
        f.write(HEADER + "\n" + "\n".join(LINES) + "\n")
    store = ModelStore(spark, f"{root}/model")
    store.ensure()
    load_landed(spark, read_landed_csv(spark, folder), store, LoadOutputs(quarantine=f"{root}/quarantine"))
    assert [store.read(t).count() for t in ("projects", "subjects", "samples")] == [3, 6, 8]
    subjects = {r.subject_id: r for r in store.read("subjects").collect()}
    samples = {r.sample_id: r for r in store.read("samples").collect()}
    assert subjects[2].response == "no"
    assert samples[1].b_cell == 100 and samples[1].sample_name == "sample001"
