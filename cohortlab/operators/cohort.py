"""Cohorts: joins of the stored model and filters on clinical attributes.

`denormalize` joins samples to subjects to projects, the rows every cohort
filter selects from. A `Cohort` turns the dashboard's selections into one
predicate, which Catalyst pushes below the joins into the Parquet scans of
subjects and samples.

The projects table holds one row per study, so Spark's size-checked
automatic broadcast (and adaptive execution at run time) turns its join into
a broadcast hash join; subjects grow with the data and are shuffle-joined.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.frequencies import with_total
from cohortlab.schema import POPULATIONS
from cohortlab.sources.model import Model


class _Missing:
    """Selects rows where the attribute is not recorded (shown as 'N/A')."""

    def __repr__(self) -> str:
        return "MISSING"


MISSING: Any = _Missing()

# Label the dashboard shows for a subject with no recorded response.
MISSING_LABEL = "N/A"

# Age bounds the dashboard always applies.
DEFAULT_MIN_AGE = 50
DEFAULT_MAX_AGE = 79

# Columns of the cohort selections, in output order.
COHORT_COLUMNS: tuple[str, ...] = (
    "sample",
    "project_name",
    "response",
    "condition",
    "sample_type",
    "time_from_treatment_start",
    "total_count",
) + POPULATIONS

DENORMALIZED_COLUMNS: tuple[str, ...] = (
    "sample",
    "project_name",
    "response",
    "condition",
    "age",
    "sex",
    "sample_type",
    "time_from_treatment_start",
    "total_count",
) + POPULATIONS


@dataclass(frozen=True)
class Cohort:
    """A conjunction of optional filters on the denormalized samples.

    An attribute left as None is not tested ("All"); MISSING selects NULLs;
    any other value is an exact, case-sensitive equality. An empty project
    list means every project. Age bounds are inclusive; None removes a bound,
    and a NULL age is outside any bound.
    """

    projects: tuple[str, ...] = ()
    condition: Any = None
    treatment: Any = None
    response: Any = None
    sample_type: Any = None
    time: Any = None
    sex: Any = None
    min_age: int | None = DEFAULT_MIN_AGE
    max_age: int | None = DEFAULT_MAX_AGE

    def predicate(self) -> Column:
        tests: list[Column] = []
        if self.projects:
            tests.append(F.col("project_name").isin(*self.projects))
        for column, value in (
            ("condition", self.condition),
            ("treatment", self.treatment),
            ("response", self.response),
            ("sample_type", self.sample_type),
            ("time_from_treatment_start", self.time),
            ("sex", self.sex),
        ):
            if value is MISSING:
                tests.append(F.col(column).isNull())
            elif value is not None:
                tests.append(F.col(column) == F.lit(value))
        if self.min_age is not None:
            tests.append(F.col("age") >= F.lit(self.min_age))
        if self.max_age is not None:
            tests.append(F.col("age") <= F.lit(self.max_age))
        return reduce(lambda a, b: a & b, tests, F.lit(True))


# The dashboard's state before any selection: all attributes, ages 50 to 79.
DEFAULT_COHORT = Cohort()
# No filter at all, as the batch reports use.
EVERYONE = Cohort(min_age=None, max_age=None)


def samples_with_subjects(model: Model) -> DataFrame:
    """Samples joined to their subjects; samples without a subject are dropped."""
    return model.samples.join(model.subjects.drop("project_id", "subject_name"), "subject_id")


def subjects_with_projects(model: Model) -> DataFrame:
    """Subjects joined to their project; subjects whose project is unknown are dropped."""
    return model.subjects.join(model.projects, "project_id").select(
        "subject_id", "subject_name", "project_name", "condition", "age", "sex", "treatment", "response"
    )


def denormalize(model: Model) -> DataFrame:
    """One row per sample with a known subject and project, with its full context."""
    subjects = model.subjects.join(model.projects, "project_id")
    return with_total(
        model.samples.withColumnRenamed("sample_id", "sample").join(subjects.drop("subject_name"), "subject_id")
    )


def select_cohort(model: Model, cohort: Cohort = DEFAULT_COHORT) -> DataFrame:
    """The cohort's samples with their context, totals and raw counts."""
    return denormalize(model).where(cohort.predicate())


def select_samples(model: Model, cohort: Cohort) -> DataFrame:
    """Like `select_cohort` for a cohort that names no studies; samples of subjects in unknown studies are kept."""
    return with_total(samples_with_subjects(model).withColumnRenamed("sample_id", "sample")).where(cohort.predicate())


def cohort_subjects(model: Model, cohort: Cohort = DEFAULT_COHORT) -> DataFrame:
    """Subjects with at least one cohort sample, their study, response and sample count."""
    return (
        select_cohort(model, cohort)
        .groupBy("subject_id", "project_name", "response")
        .agg(F.count("*").alias("cohort_samples"))
    )


def orphan_samples(model: Model) -> DataFrame:
    """Stored samples dropped by every analysis: their subject or its project is missing."""
    subjects = model.subjects.select("subject_id", "project_id")
    projects = model.projects.select("project_id", F.lit(True).alias("_project_known"))
    context = subjects.join(projects, "project_id", "left").select(
        "subject_id", F.col("_project_known").isNotNull().alias("_project_known")
    )
    return (
        model.samples.select("sample_id", "subject_id")
        .join(context, "subject_id", "left")
        .select(
            "sample_id",
            "subject_id",
            F.when(F.col("_project_known").isNull(), F.lit("subject"))
            .when(~F.col("_project_known"), F.lit("project"))
            .alias("missing"),
        )
        .where(F.col("missing").isNotNull())
    )


def facet_values(model: Model) -> DataFrame:
    """Distinct values offered for each cohort filter, over the unfiltered tables.

    A NULL response reads 'N/A'; a NULL in another facet is one NULL value.
    `sort_order` ranks values within a facet: times numerically, other values
    by code point, NULL last. Each table is scanned once: its facet columns
    become (facet, value) rows, made distinct by an aggregate that combines
    map-side, so each facet's ranking window holds distinct values only.
    """

    def facet(name: str, value: Column, number: Column | None = None) -> Column:
        return F.struct(
            F.lit(name).alias("facet"),
            value.cast("string").alias("value"),
            (number if number is not None else F.lit(None)).cast("long").alias("_num"),
        )

    time = F.col("time_from_treatment_start")
    per_table = [
        model.projects.select(F.inline(F.array(facet("project", F.col("project_name"))))),
        model.subjects.select(
            F.inline(
                F.array(
                    facet("condition", F.col("condition")),
                    facet("treatment", F.col("treatment")),
                    facet("response", F.coalesce(F.col("response"), F.lit(MISSING_LABEL))),
                    facet("sex", F.col("sex")),
                )
            )
        ),
        model.samples.select(F.inline(F.array(facet("sample_type", F.col("sample_type")), facet("time", time, time)))),
    ]
    distinct = reduce(DataFrame.unionByName, per_table).distinct()
    order = Window.partitionBy("facet").orderBy(F.col("_num").asc_nulls_last(), F.col("value").asc_nulls_last())
    return distinct.select("facet", "value", F.row_number().over(order).cast("long").alias("sort_order"))
