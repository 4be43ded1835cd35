"""The command line: load a made-up landed CSV, then the batch report and a dashboard view."""

from __future__ import annotations

import os

from cohortlab.__main__ import main
from cohortlab.schema import FREQUENCIES
from cohortlab.session import local_path, run_dir
from cohortlab.sources.csv import read_csv
from cohortlab.sources.model import ModelStore

HEADER = (
    "source_file,line_no,received_at,project,subject,condition,age,sex,treatment,response,sample,sample_type,"
    "time_from_treatment_start,b_cell,cd8_t_cell,cd4_t_cell,nk_cell,monocyte"
)
LINES = [
    "a.csv,2,2025-05-01T10:00:00Z,prj1,sbj1,melanoma,55,M,miraclib,yes,sample1,PBMC,0,10,20,30,20,20",
    "a.csv,3,2025-05-01T10:00:00Z,prj1,sbj1,melanoma,55,M,miraclib,yes,sample2,PBMC,7,20,20,20,20,20",
    "a.csv,4,2025-05-01T10:00:00Z,prj2,sbj2,melanoma,,F,miraclib,no,sample3,PBMC,0,5,5,5,5,80",
]


def test_load_report_and_dashboard(spark):
    root = run_dir(spark, "cli-test")
    landing = os.path.join(local_path(root), "landing")
    os.makedirs(landing)
    with open(os.path.join(landing, "a.csv"), "w", encoding="utf-8") as f:
        f.write(HEADER + "\n" + "\n".join(LINES) + "\n")
    store = f"{root}/store"
    main(["load", "--store", store, "--landing", os.path.join(landing, "*.csv"), "--quarantine", f"{root}/q"])
    assert ModelStore(spark, store).read("samples").count() == 3

    main(["batch-report", "--store", store, "--out", f"{root}/reports"])
    freq = read_csv(spark, f"{root}/reports/cell_frequencies.csv", FREQUENCIES)
    assert freq.count() == 15

    main(["dashboard", "--store", store, "--out", f"{root}/view", "--condition", "melanoma", "--any-age"])
    summary = {r.population: r.mean_pct for r in spark.read.parquet(f"{root}/view/population_summary").collect()}
    assert summary["monocyte"] == round((20 + 20 + 80) / 3, 2)
