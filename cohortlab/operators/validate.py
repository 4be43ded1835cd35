"""Validation of landed rows before anything is written.

A row whose project, subject or sample id cannot be derived feeds no table
and is set aside (quarantined) with a reason. Reports also list values that
load as NULL although the field held text: junk numbers, and ages or times
that are numbers but not whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions import ids
from cohortlab.functions.text import is_fractional, is_unparsable
from cohortlab.schema import NUMERIC_FIELDS
from cohortlab.sources.landed import ID_NAMES, with_ids

_ID_CHECKS: tuple[tuple[str, str], ...] = (
    ("project", ids.PROJECT_PREFIX),
    ("subject", ids.SUBJECT_PREFIX),
    ("sample", ids.SAMPLE_PREFIX),
)


def invalid_rows(landed: DataFrame) -> DataFrame:
    """One row per (landed row, problem): an underivable id or a fractional age or time.

    `problem` is 'project', 'subject', 'sample', 'fractional_age' or
    'fractional_time'; `value` is the exact landed text of that field.
    """
    problems = [
        F.when(ids.parse_id(F.col(name), prefix).isNull(), F.struct(F.lit(name).alias("problem"), F.col(name).alias("value")))
        for name, prefix in _ID_CHECKS
    ]
    problems += [
        F.when(is_fractional(F.col(field)), F.struct(F.lit(label).alias("problem"), F.col(field).alias("value")))
        for field, label in (("age", "fractional_age"), ("time_from_treatment_start", "fractional_time"))
    ]
    rows = landed.select("source_file", "line_no", "project", "subject", "sample", "age", "time_from_treatment_start")
    return (
        rows.select(
            "source_file",
            "line_no",
            F.explode(F.filter(F.array(*problems), lambda p: p.isNotNull())).alias("p"),
        )
        .select("source_file", "line_no", "p.problem", "p.value")
    )


def coercion_failures(landed: DataFrame) -> DataFrame:
    """One row per (landed row, numeric field) whose text is neither missing nor a number."""
    failures = [
        F.when(is_unparsable(F.col(c)), F.struct(F.lit(c).alias("column"), F.col(c).alias("value")))
        for c in NUMERIC_FIELDS
    ]
    rows = landed.select("source_file", "line_no", *NUMERIC_FIELDS)
    return (
        rows.select(
            "source_file",
            "line_no",
            F.explode(F.filter(F.array(*failures), lambda p: p.isNotNull())).alias("p"),
        )
        .select("source_file", "line_no", "p.column", "p.value")
    )


def quarantine(landed: DataFrame) -> DataFrame:
    """Landed rows whose project, subject or sample id cannot be derived.

    `reason` names the first failing id in the order project, subject, sample.
    Repeated lines are kept, one quarantine row each.
    """
    return set_aside(with_ids(landed))


def set_aside(identified: DataFrame) -> DataFrame:
    """The quarantine of rows that have their ids already, and their names as they landed."""
    reason = F.coalesce(*[F.when(F.col(f"{name}_id").isNull(), F.lit(name)) for name in ID_NAMES])
    return identified.select(
        "source_file",
        "line_no",
        "received_at",
        "project",
        "subject",
        "sample",
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())
