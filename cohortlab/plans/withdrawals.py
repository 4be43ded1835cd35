"""Erasing patients who withdrew their consent, and keeping them out of later loads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.validate import quarantine
from cohortlab.plans.frequency_reports import model_frequencies
from cohortlab.plans.load import LoadOutputs, load_landed
from cohortlab.session import written_once
from cohortlab.sources import landed as landed_rows
from cohortlab.sources.model import Model, ModelStore, write_model


@dataclass(frozen=True)
class Erasure:
    """Ids of withdrawn subjects (subject_id), and of every sample that any row ties to one of them (sample_id)."""

    subjects: DataFrame
    samples: DataFrame

    @classmethod
    def of(cls, withdrawn: DataFrame, samples: DataFrame, landed: DataFrame) -> "Erasure":
        """Samples are tied to a subject by a stored row or any landed one, even if other rows name someone else."""
        subjects = written_once(withdrawn.select("subject_id").distinct(), "withdrawn-subjects")
        ties = samples.select("sample_id", "subject_id").union(landed_rows.parsed_ids(landed).select("sample_id", "subject_id"))
        tied = ties.join(subjects, "subject_id", "left_semi").where("sample_id IS NOT NULL").select("sample_id").distinct()
        return cls(subjects, written_once(tied, "erased-samples"))

    def landed(self, rows: DataFrame) -> DataFrame:
        """Landed rows that name neither a withdrawn subject nor an erased sample."""
        ids = landed_rows.with_ids(rows.select("*")).drop("project_id")
        return ids.join(self.subjects, "subject_id", "left_anti").join(self.samples, "sample_id", "left_anti").select(rows.columns)

    def model(self, model: Model) -> Model:
        """The model without withdrawn subjects and erased samples; projects stay."""
        samples = model.samples.join(self.samples, "sample_id", "left_anti").join(self.subjects, "subject_id", "left_anti")
        return Model(model.projects, model.subjects.join(self.subjects, "subject_id", "left_anti"), samples)


def withdraw(spark: SparkSession, store: ModelStore, landed: DataFrame, withdrawn: DataFrame, root: str) -> Erasure:
    """Write a new version of all that is kept, free of the withdrawn subjects, under `root`; retire the old one after it.

    It has the model, the frequency table, the landed rows and those set
    aside. `withdrawn_subjects` and `erased_samples` hold ids only, for
    `load_consented` to keep them out of later loads.
    """
    erasure = Erasure.of(withdrawn, store.read("samples"), landed)
    erasure.subjects.write.parquet(f"{root}/withdrawn_subjects")
    erasure.samples.write.parquet(f"{root}/erased_samples")
    write_model(erasure.model(store.model()), f"{root}/model")
    model_frequencies(ModelStore(spark, f"{root}/model").model()).write.parquet(f"{root}/frequencies")
    erasure.landed(landed).write.parquet(f"{root}/landed")
    quarantine(spark.read.parquet(f"{root}/landed")).write.parquet(f"{root}/quarantine")
    return erasure


def load_consented(spark: SparkSession, landed: DataFrame, root: str) -> ModelStore:
    """Load landed rows into the version under `root` without bringing a withdrawn subject back."""
    store = ModelStore(spark, f"{root}/model")
    erasure = Erasure.of(spark.read.parquet(f"{root}/withdrawn_subjects"), store.read("samples"), landed)
    erasure = Erasure(erasure.subjects, erasure.samples.union(spark.read.parquet(f"{root}/erased_samples")))
    load_landed(spark, erasure.landed(landed), store, LoadOutputs(quarantine=f"{root}/quarantine"))
    return store
