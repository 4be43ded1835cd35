"""Spellings, corrections, withdrawals, subgroup tests and predictions: laws, and rows worked out by hand. All names are made up."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cohortlab.operators import comparisons
from cohortlab.plans import corrections, distributions, harmonize, predictions
from cohortlab.plans.load import landed_table
from cohortlab.plans.withdrawals import load_consented, withdraw
from cohortlab.schema import POPULATIONS
from cohortlab.session import run_dir
from cohortlab.sources.landed import parsed_ids
from cohortlab.sources.model import ModelStore


def test_each_value_gets_its_most_frequent_spelling(spark):
    texts = ["Melanoma"] * 2 + ["melanoma ", "melanoma", " melanoma ", "MELANOMA", "Mélanoma", " \t", "b b", "B b", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, condition string")
    found = harmonize.spellings(rows, ["condition"])
    fixed = [r[1] for r in harmonize.respelled(rows, found, ["condition"]).orderBy("id").collect()]
    assert fixed == ["melanoma"] * 6 + ["Mélanoma", None, "B b", "B b", None]


def test_harmonising_twice_changes_nothing(spark, sf_small):
    once = harmonize.harmonize_attributes(spark, sf_small)
    again = harmonize.respelled(once, harmonize.spellings(once, harmonize.SUBJECT_ATTRIBUTES), harmonize.SUBJECT_ATTRIBUTES)
    assert once.exceptAll(again).count() == 0


def test_trend_changes(spark):
    schema = "project_name string, population string, response string, time_from_treatment_start long, n long, median double"
    before = spark.createDataFrame([("p", "b_cell", "yes", 0, 3, 10.005), ("p", "b_cell", "no", 0, 1, 5.0)], schema)
    after = spark.createDataFrame([("p", "b_cell", "yes", 0, 4, 10.25), ("q", "b_cell", "no", 0, 2, 7.5)], schema)
    rows = {tuple(r) for r in corrections.trend_changes(before, after).collect()}
    assert rows == {("p", "b_cell", "yes", 0, 3, 4, 10.005, 10.25, 0.245), ("p", "b_cell", "no", 0, 1, 0, 5.0, None, None), ("q", "b_cell", "no", 0, 0, 2, None, 7.5, None)}


def test_withdrawn_subjects_stay_out(spark, sf_small):
    root, landed = run_dir(spark, "withdrawal-test"), landed_table(spark, sf_small)
    store = ModelStore.over_tables(spark, f"{root}/old", sf_small)
    store.ensure()
    withdrawn = store.read("subjects").select("subject_id").where("subject_id % 10 = 3")
    gone = {r[0] for r in withdrawn.collect()}
    erased = withdraw(spark, store, landed, withdrawn, f"{root}/new").samples
    for after in (ModelStore(spark, f"{root}/new/model"), load_consented(spark, landed, f"{root}/new")):
        for table in ("subjects", "samples"):
            assert after.read(table).where(F.col("subject_id").isin(gone)).count() == 0 < after.read(table).count()
        assert after.read("samples").join(erased, "sample_id").count() == 0 < erased.count()
    left = parsed_ids(spark.read.parquet(f"{root}/new/landed"))
    assert left.where(F.col("subject_id").isin(gone)).count() == left.join(erased, "sample_id").count() == 0 < left.count()


def test_subgroup_tests_hold_the_study_tests(spark, sf_medium):
    scan = distributions.responder_difference_scan(spark, sf_medium).persist()
    columns = ["project_name", "population", distributions.TIME, "n_yes", "n_no", "median_yes", "median_no", "u", "p_value"]
    own = scan.where("project_name IS NOT NULL AND condition = 'melanoma' AND treatment IS NULL AND sample_type IS NULL AND sex IS NULL")
    tests = distributions.melanoma_responder_tests(spark, sf_medium).where("n_yes >= 20 AND n_no >= 20")
    assert {tuple(r) for r in own.select(columns).collect()} == {tuple(r) for r in tests.select(columns).collect()} != set()


def test_q_values(spark):
    chances = [0.01, 0.04, 0.03, 0.005, 0.03, 0.9, None]
    found = comparisons.with_q_values(spark.createDataFrame([(i, p) for i, p in enumerate(chances)], "i int, p_value double")).orderBy("i").collect()
    present = sorted(p for p in chances if p is not None)
    adjusted = lambda p: min(6 * q / (j + 1) for j, q in enumerate(present) if q >= p)
    assert [r["q_value"] for r in found] == [p if p is None else pytest.approx(adjusted(p)) for p in chances]


def test_chances_far_out(spark):
    z = [0.0, 1.5, 5.9, 6.1, 9.0, -12.0]
    rows = spark.createDataFrame([(x,) for x in z], "z double").select(comparisons.two_sided_p(F.col("z"))).collect()
    assert [r[0] for r in rows] == [pytest.approx(math.erfc(abs(x) / math.sqrt(2)), rel=1e-4) for x in z]


def test_predicted_chances_minimise_the_penalised_loss(spark):
    """A gradient of zero shows the minimum; it is unique."""
    rows = [(i, "yes" if (i * 7) % 5 < 2 else "no", *[math.sin(i * (k + 1)) * (k + 1) for k in range(10)]) for i in range(60)]
    schema = "subject_id long, response string, " + ", ".join(f"{c} double" for c in predictions.FEATURES)
    table = spark.createDataFrame(rows, schema)
    known = predictions.scaled(table, table)
    model = predictions.fit(known)
    found = predictions.with_chance(model, known).collect()
    for k, weight in enumerate(model.coefficients):
        gradient = sum((r["probability"] - (r["response"] == "yes")) * float(r["features"][k]) for r in found) / len(found) + 0.01 * weight
        assert abs(gradient) < 1e-4
    assert predictions.quality(known).first()["n"] > 0


def test_patient_features(spark):
    wide = [(s, i, r, t, *counts, float(sum(counts))) for s, (i, r, t, *counts) in enumerate([(1, "yes", 0, 10, 20, 30, 20, 20), (1, "yes", 0, 30, 20, 10, 20, 20), (1, "yes", 7, 1, 1, 1, 1, 96), (1, "yes", 14, 50, 10, 20, 10, 10), (2, None, 0, 10, 20, 30, 20, 20), (3, "no", 7, 10, 20, 30, 20, 20)])]
    schema = "sample long, subject_id long, response string, time_from_treatment_start long, " + ", ".join(f"{p} double" for p in POPULATIONS) + ", total_count double"
    found = predictions.patient_features(spark.createDataFrame([(*r[:4], *map(float, r[4:])) for r in wide], schema)).collect()
    assert [(r["subject_id"], r["b_cell_start"], r["b_cell_change"], r["monocyte_change"]) for r in found] == [(1, 20.0, 30.0, -10.0)]
