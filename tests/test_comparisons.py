"""Rank tests, changes from baseline, corrections, late files and outlier points on small rows."""

from __future__ import annotations

import math
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from cohortlab.operators.comparisons import baseline_changes, every_subgroup, rank_tests, subgroup_counts, two_sided_p, with_q_values
from cohortlab.plans.corrections import apply_corrections, stream_late_rows
from cohortlab.schema import LANDED_TEXT_FIELDS, NUMERIC_FIELDS, SAMPLES, SUBJECTS
from cohortlab.session import run_dir

TIME = "time_from_treatment_start"
LONG = f"subject_id long, g string, {TIME} long, response string, percentage double"


def test_rank_test_counts_pairs(spark):
    yes, no = [3.0, 5.0, 5.0, 8.0], [1.0, 3.0, 5.0]
    rows = [(i, "a", 0, r, v) for r, vs in (("yes", yes), ("no", no), ("Yes", [99.0])) for i, v in enumerate(vs)]
    rows += [(1, "equal", 0, r, 2.0) for r in ("yes", "no")] + [(1, "one side", 0, "yes", 2.0), (1, "a", 0, "no", None)]
    found = {r["g"]: r for r in rank_tests(spark.createDataFrame(rows, LONG), ["g"]).collect()}
    assert set(found) == {"a", "equal"}
    a = found["a"]
    u = sum((x > y) + (x == y) / 2 for x, y in product(yes, no))
    assert (a["n_yes"], a["n_no"], a["median_yes"], a["median_no"], a["u"]) == (4, 3, 5.0, 3.0, u)
    # Ties of 2 and 3 values: s^2 = 12/12 * (8 - 30/42), z = (9.5 - 6) / s = 1.29668
    assert a["p_value"] == pytest.approx(0.194742, abs=1e-6)
    assert found["equal"]["u"] == 0.5 and found["equal"]["p_value"] is None


def test_subgroups_too_small_are_left_out_before_their_values_are_summed(spark):
    rows = [("x", "m", 0, 1, 2, 1), ("x", None, 0, 1, 1, 1), ("y", "m", 0, 1, 1, 0), ("y", "m", 0, 2, 0, 1)]
    counted = spark.createDataFrame(rows, "g string, sex string, t long, v long, a long, b long")
    subgroups = every_subgroup(counted, ["g", "sex"], ["t"], least=2).withColumn("id", F.concat_ws("/", F.coalesce("g", F.lit("-")), F.coalesce("sex", F.lit("-"))))
    assert {r["id"] for r in subgroups.collect()} == {"-/-", "x/-", "-/m"}
    found = {tuple(r) for r in subgroup_counts(counted, subgroups, ["g", "sex"], ["t"]).select("id", "v", "a", "b").collect()}
    assert found == {("-/-", 1, 4, 2), ("-/-", 2, 0, 1), ("x/-", 1, 3, 2), ("-/m", 1, 3, 1), ("-/m", 2, 0, 1)}


def test_q_values_take_one_pass(spark):
    adjusted = with_q_values(spark.createDataFrame([(p,) for p in (0.01, 0.04, 0.03, 0.04, None, 0.5)], "p_value double"))
    assert {r["p_value"]: r["q_value"] and round(r["q_value"], 6) for r in adjusted.collect()} == {0.01: 0.05, 0.03: 0.05, 0.04: 0.05, 0.5: 0.5, None: None}
    assert "currentrow$(), unboundedfollowing" not in adjusted._jdf.queryExecution().optimizedPlan().toString().lower()


def test_normal_chances(spark):
    values = [0.0, 0.1, -1.0, 1.96, 3.0, -5.0, 5.99, 7.0, 1e9]
    rows = spark.createDataFrame([(v,) for v in [*values, None]], "z double").select("z", two_sided_p(F.col("z")).alias("p")).collect()
    for r in rows:
        assert r["p"] is None if r["z"] is None else r["p"] == pytest.approx(math.erfc(abs(r["z"]) / math.sqrt(2)), abs=1e-8)


def test_changes_from_own_baseline(spark):
    pairs = [(1, 30.0, 31.0), (2, 28.0, 28.5), (3, 35.0, 33.0)]
    rows = [(s, "a", t, "yes", v) for s, before, after in pairs for t, v in ((0, before), (7, after))]
    rows += [(4, "a", 7, "yes", 90.0), (5, "a", 0, "yes", 10.0), (5, "a", 0, "yes", 20.0), (5, "a", -7, "yes", 14.0)]
    found = baseline_changes(spark.createDataFrame(rows, LONG), ["g"]).collect()
    assert {(r[TIME], r["n"], r["median_change"]) for r in found} == {(7, 3, 0.5), (-7, 1, -1.0)}


@pytest.fixture(scope="module")
def landing(spark) -> str:
    """Stored sample 1 of subject 1, and made-up landed lines: three files, of which `b` reached the stream last."""
    root = run_dir(spark, "landing")
    spark.createDataFrame([(1, "prj1")], "project_id long, project_name string").write.parquet(f"{root}/projects.parquet")
    subject = {"subject_id": 1, "project_id": 1, "subject_name": "sbj1", "condition": "melanoma", "age": 50}
    sample = {"sample_id": 1, "subject_id": 1, "sample_name": "sample1", "b_cell": 5.0}
    for name, row, schema in (("subjects", subject, SUBJECTS), ("samples", sample, SAMPLES)):
        spark.createDataFrame([tuple(row.get(f) for f in schema.names)], schema).write.parquet(f"{root}/{name}.parquet")
    names = list(dict.fromkeys([*LANDED_TEXT_FIELDS, *NUMERIC_FIELDS]))
    lines = [("a", 2, 1, "sample1", "6"), ("b", 2, 2, "sample2", "7"), ("c", 2, 3, "sample2", "8"), ("c", 2, 3, "sample2", "8"), ("c", 3, 3, "junk", "9")]
    rows = []
    for file, line, day, name, count in lines:
        fields = {"project": "prj1", "subject": "sbj1", "sample": name, "b_cell": count}
        rows.append((file, line, datetime(2026, 1, day), *(fields.get(n) for n in names)))
    schema = "source_file string, line_no long, received_at timestamp, " + ", ".join(f"`{n}` string" for n in names)
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/cell_count_rows.parquet")
    arrivals = [("a", datetime(2026, 1, 1)), ("b", datetime(2026, 1, 9)), ("c", datetime(2026, 1, 3))]
    spark.createDataFrame(arrivals, "source_file string, reached_at timestamp").write.parquet(f"{root}/file_arrivals.parquet")
    return root


def test_latest_rows_correct_the_model(spark, landing):
    found = apply_corrections(spark, landing)
    assert {(r["sample_id"], r["b_cell"]) for r in found.collect()} == {(1, 6.0), (2, 8.0)}
    root = found.inputFiles()[0].split("/model/")[0]
    log = spark.read.parquet(f"{root}/change_log").collect()
    assert [(r["sample_id"], r["old"]["b_cell"], r["new"]["b_cell"]) for r in log] == [(1, 5.0, 6.0)]
    assert spark.read.parquet(f"{root}/quarantine").count() == 1
    assert spark.read.parquet(f"{root}/frequencies").count() == 10


def test_late_file_would_have_won(spark, landing):
    rows = stream_late_rows(spark, landing).collect()
    assert [(r["source_file"], r["line_no"], r["entity"], r["id"], r["kept_file"], r["kept_line"]) for r in rows] == [("b", 2, "sample", 2, "c", 2)]
