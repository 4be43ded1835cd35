"""The streaming load over small made-up landing files, with a stop and a restart, and compaction."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cohortlab.plans.load import LoadOutputs, append_new_frequencies, load_landed
from cohortlab.schema import FREQUENCIES, LANDED, POPULATIONS, PROJECTS, SAMPLES, SUBJECTS
from cohortlab.session import checkpoint_dir, local_path, run_dir
from cohortlab.sources.model import Model, ModelStore, compact_store
from cohortlab.streaming.corrections import LOG, ROW, newly_kept
from cohortlab.streaming.stream_load import read_quarantine, start_stream_load


def _row(file, line, day, project, subject, sample, b_cell, response="yes"):
    at = dt.datetime(2025, 1, day, 8, 0, 0)
    return (
        file, line, at, None, project, subject, "melanoma", "60", "M", "miraclib", response, sample, "PBMC", "0",
        b_cell, "1", "1", "1", "1", None,
    )


# Four landed files in arrival order; sample 2 is re-sent with other counts, a
# line lands twice, subject 1's response changes later, and one name is bad.
FILES = [
    [_row("f1.csv", 2, 1, "prj1", "sbj1", "sample1", "10"), _row("f1.csv", 3, 1, "prj1", "sbj1", "sample2", "20")],
    [_row("f2.csv", 2, 2, "prj2", "sbj2", "sample3", "30"), _row("f2.csv", 2, 2, "prj2", "sbj2", "sample3", "30")],
    [_row("f3.csv", 2, 3, "prj1", "sbj1", "sample002", "99", response="no"), _row("f3.csv", 3, 3, "prj1", "sbjX", "sample4", "1")],
    [_row("f4.csv", 2, 4, "prj07", "sbj3", "sample5", "50")],
]


def _land(spark, landing: str, index: int) -> None:
    spark.createDataFrame(FILES[index], LANDED).coalesce(1).write.mode("overwrite").parquet(f"{landing}/part{index}")
    for name in os.listdir(os.path.join(local_path(landing), f"part{index}")):
        os.utime(os.path.join(local_path(landing), f"part{index}", name), (1_700_000_000 + index, 1_700_000_000 + index))


@pytest.mark.parametrize("files_per_batch", [1, 4])
def test_stream_equals_batch_load_after_restart(spark, files_per_batch):
    root = run_dir(spark, "stream-test")
    landing = f"{root}/landing"
    store = ModelStore(spark, f"{root}/stream")
    store.ensure()

    def run():
        query = start_stream_load(
            spark,
            f"{landing}/*/*.parquet",
            store,
            f"{root}/checkpoint",
            f"{root}/quarantine",
            max_files_per_trigger=files_per_batch,
        )
        query.awaitTermination()

    _land(spark, landing, 0)
    _land(spark, landing, 1)
    run()
    _land(spark, landing, 2)
    _land(spark, landing, 3)
    run()
    run()

    batch = ModelStore(spark, f"{root}/batch")
    batch.ensure()
    all_rows = spark.createDataFrame([r for f in FILES for r in f], LANDED)
    load_landed(spark, all_rows, batch, LoadOutputs(quarantine=f"{root}/batch_quarantine"))

    for table in ("projects", "subjects", "samples"):
        assert sorted(store.read(table).collect()) == sorted(batch.read(table).collect()), table
    samples = {r.sample_id: r for r in store.read("samples").collect()}
    assert samples[2].b_cell == 20.0 and samples[2].sample_name == "sample2"
    assert {r.subject_id: r.response for r in store.read("subjects").collect()}[1] == "yes"
    assert [(r.subject, r.reason) for r in read_quarantine(spark, f"{root}/quarantine").collect()] == [("sbjX", "subject")]


def test_compaction_keeps_every_row(spark):
    root = run_dir(spark, "compact-test")
    store = ModelStore(spark, f"{root}/store")
    store.ensure()
    for i in range(len(FILES)):
        load_landed(spark, spark.createDataFrame(FILES[i], LANDED), store, LoadOutputs(quarantine=f"{root}/q{i}"))
    compacted = compact_store(store, f"{root}/compacted")
    for table in ("projects", "subjects", "samples"):
        assert sorted(compacted.read(table).collect()) == sorted(store.read(table).collect()), table


def test_a_shared_output_gains_exactly_the_missing_rows(spark):
    from cohortlab.sources.model import append_missing

    path = f"{run_dir(spark, 'append-missing')}/rows"
    rows = spark.createDataFrame([(1, None), (1, None), (2, "a"), (3, "b")], "x long, y string")
    rows.where("x = 2").write.parquet(path)  # what a commit that was stopped half-way left behind
    append_missing(rows, path)
    append_missing(rows, path)
    append_missing(spark.createDataFrame([(4, "c")], rows.schema), path)
    assert sorted(r["x"] for r in spark.read.parquet(path).collect()) == [1, 1, 2, 3, 4]


def test_small_files_are_taken_up_together(spark):
    root = run_dir(spark, "small-files")
    store = ModelStore(spark, f"{root}/store")
    store.ensure()
    for i in range(len(FILES)):
        _land(spark, f"{root}/landing", i)
    start_stream_load(spark, f"{root}/landing/*/*.parquet", store, f"{root}/checkpoint", f"{root}/quarantine", max_bytes_per_trigger=2**20).awaitTermination()
    assert os.listdir(local_path(f"{root}/quarantine")) == ["epoch=0"]
    assert {r.sample_id: r.b_cell for r in store.read("samples").collect()}[2] == 20.0


def test_late_rows_replace_kept_ones_once(spark):
    def rows(*found):
        return spark.createDataFrame([("samples", 1, at, day, "f", line, text) for at, day, line, text in found], f"entity string, id long, {ROW}")

    first = newly_kept(rows((1, 5, 1, "a"), (1, 4, 1, "b"), (2, 4, 2, "c"), (3, 3, 1, "d")), spark.createDataFrame([], LOG))
    assert [(r.reached_at, r.received_at, r.old_line, r.is_correction) for r in first.orderBy("reached_at").collect()] == [(1, 4, None, False), (3, 3, 1, True)]
    then = newly_kept(rows((4, 3, 2, "e"), (5, 2, 7, "d"), (6, 1, 8, "f")), first).orderBy("reached_at").collect()
    assert [(r.reached_at, r.old_line, r.is_correction) for r in then] == [(5, 1, False), (6, 7, True)]


def test_frequencies_follow_new_samples_and_subjects_that_come_later(spark):
    counts = (1.0, 2.0, 3.0, 4.0, 0.0)
    subjects = [(s, 1, f"sbj{s}", None, None, None, None, None) for s in (1, 2, 3)]
    samples = [(i, s, f"sample{i}", None, None, *counts) for i, s in ((10, 1), (11, 2), (12, 1), (13, 3), (14, 4))]
    model = Model(spark.createDataFrame([], PROJECTS), spark.createDataFrame(subjects, SUBJECTS), spark.createDataFrame(samples, SAMPLES))
    path = f"{run_dir(spark, 'frequencies')}/rows"
    spark.createDataFrame([(10, 10.0, p, c, c * 10) for p, c in zip(POPULATIONS, counts)], FREQUENCIES).write.parquet(path)
    # The load brought sample 12 and subject 2, whose sample 11 was stored before; it has no row of subject 3.
    valid = spark.createDataFrame([(12, 1), (10, 2), (12, 1)], "sample_id long, subject_id long")
    for _ in range(2):
        append_new_frequencies(spark, model, valid, path)
    found = sorted((r["sample"], r["percentage"]) for r in spark.read.parquet(path).collect())
    assert found == sorted((i, c * 10) for i in (10, 11, 12) for c in counts)


def test_a_load_parses_its_rows_once_and_leaves_no_copy_of_them(spark):
    root = run_dir(spark, "load-once")
    store = ModelStore(spark, f"{root}/store")
    store.ensure()
    calls = spark.sparkContext.accumulator(0)

    def counted(name: str) -> str:
        calls.add(1)
        return name

    rows = [r for f in FILES for r in f] + [_row("f5.csv", 2, 5, "N/A", "sbj9", "sample9", "1")]
    landed = spark.createDataFrame(rows, LANDED).withColumn("project", F.udf(counted)("project"))
    load_landed(spark, landed, store, LoadOutputs(quarantine=f"{root}/quarantine"))
    assert calls.value == len(rows)
    # A name that is a missing token is set aside as it landed.
    assert {(r.project, r.reason) for r in spark.read.parquet(f"{root}/quarantine").collect()} == {("N/A", "project"), ("prj1", "subject")}
    assert not [name for name in os.listdir(local_path(checkpoint_dir(spark))) if name.startswith("landed-rows")]
