"""Resolution of repeated and conflicting landed rows: the first row wins whole.

For each key the earliest valid row in arrival order (received_at,
source_file, line_no) supplies every field, NULLs included. The winner is
found with an aggregate, `min` over a struct led by the arrival key, rather
than a window: the aggregate combines map-side, so a key that holds a large
share of all rows (a hot project) never sends its rows to a single task.
Rows equal in source_file and line_no are copies, so the winner is unique.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.schema import POPULATIONS
from cohortlab.sources.landed import ARRIVAL_ORDER, typed_numbers

# Typed fields whose distinct contents make different versions of a sample.
VERSION_FIELDS: tuple[str, ...] = (
    "project",
    "subject",
    "condition",
    "age",
    "sex",
    "treatment",
    "response",
    "sample",
    "sample_type",
    "time_from_treatment_start",
) + POPULATIONS

FIRST_ROW_FIELDS: tuple[str, ...] = (
    "project_id",
    "subject_id",
    "source_file",
    "line_no",
    "project",
    "subject",
    "condition",
    "age",
    "sex",
    "treatment",
    "response",
    "sample",
    "sample_type",
    "time_from_treatment_start",
) + POPULATIONS


def first_by_arrival(rows: DataFrame, key: str, fields: Sequence[str], latest: bool = False) -> DataFrame:
    """Per key, `fields` taken from the key's earliest (or latest) row in arrival order, numeric ones typed."""
    carried = [f for f in fields if f not in ARRIVAL_ORDER and f != key]
    pick = F.max if latest else F.min
    winner = pick(F.struct(*[F.col(c) for c in ARRIVAL_ORDER], *[F.col(c) for c in carried]))
    first = rows.groupBy(key).agg(winner.alias("_w")).select(key, *[F.col(f"_w.{c}").alias(c) for c in fields if c != key])
    return typed_numbers(first)


def first_sample_rows(valid: DataFrame) -> DataFrame:
    """Per sample id, its first valid landed row, every field from that row."""
    return first_by_arrival(valid, "sample_id", FIRST_ROW_FIELDS)


def build_projects(valid: DataFrame) -> DataFrame:
    """Projects of the landed rows: the first name seen for each id."""
    return first_by_arrival(valid, "project_id", ("project",)).select(
        "project_id", F.col("project").alias("project_name")
    )


def build_subjects(valid: DataFrame, latest: bool = False) -> DataFrame:
    """Subjects of the landed rows, each taken whole from its first (or latest) valid row."""
    fields = ("project_id", "subject", "condition", "age", "sex", "treatment", "response")
    return first_by_arrival(valid, "subject_id", fields, latest).select(
        "subject_id",
        "project_id",
        F.col("subject").alias("subject_name"),
        "condition",
        "age",
        "sex",
        "treatment",
        "response",
    )


def build_samples(valid: DataFrame, latest: bool = False) -> DataFrame:
    """Samples of the landed rows, each taken whole from its first (or latest) valid row."""
    fields = ("subject_id", "sample", "sample_type", "time_from_treatment_start") + POPULATIONS
    return first_by_arrival(valid, "sample_id", fields, latest).select(
        "sample_id",
        "subject_id",
        F.col("sample").alias("sample_name"),
        "sample_type",
        "time_from_treatment_start",
        *POPULATIONS,
    )


def sample_id_conflicts(valid: DataFrame) -> DataFrame:
    """Sample ids whose valid rows disagree: number of versions and the winning line.

    A version is a distinct content of the typed fields; NULL equals NULL and
    text is compared exactly. One aggregate over the rows gives both the
    number of versions and the winner.
    """
    return (
        typed_numbers(valid)
        .groupBy("sample_id")
        .agg(
            F.count_distinct(F.struct(*VERSION_FIELDS)).alias("versions"),
            F.min(F.struct(*ARRIVAL_ORDER)).alias("_w"),
        )
        .where(F.col("versions") >= 2)
        .select(
            "sample_id",
            F.col("versions").cast("long").alias("versions"),
            F.col("_w.source_file").alias("winner_file"),
            F.col("_w.line_no").alias("winner_line"),
        )
    )


def subject_project_conflicts(valid: DataFrame) -> DataFrame:
    """Subjects whose valid rows name two or more projects, and the project kept."""
    return (
        valid.groupBy("subject_id")
        .agg(
            F.array_sort(F.collect_set("project_id")).alias("project_ids"),
            F.min(F.struct(*ARRIVAL_ORDER, "project_id")).alias("_w"),
        )
        .where(F.size("project_ids") >= 2)
        .select("subject_id", F.col("_w.project_id").alias("kept_project_id"), "project_ids")
    )
