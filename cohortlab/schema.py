"""Schemas of the stored model, the landed rows and the analysis outputs."""

from __future__ import annotations

from pyspark.sql import types as T

# The five cell populations counted in every sample, in their column order.
POPULATIONS: tuple[str, ...] = ("b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte")

# Numeric fields of a landed row: two whole numbers and the five counts.
WHOLE_FIELDS: tuple[str, ...] = ("age", "time_from_treatment_start")
NUMERIC_FIELDS: tuple[str, ...] = WHOLE_FIELDS + POPULATIONS

# Label of the subtotal row that sums every study.
ALL_STUDIES = "All Studies"

PROJECTS = T.StructType(
    [
        T.StructField("project_id", T.LongType(), False),
        T.StructField("project_name", T.StringType(), False),
    ]
)

SUBJECTS = T.StructType(
    [
        T.StructField("subject_id", T.LongType(), False),
        T.StructField("project_id", T.LongType(), False),
        T.StructField("subject_name", T.StringType(), False),
        T.StructField("condition", T.StringType(), True),
        T.StructField("age", T.LongType(), True),
        T.StructField("sex", T.StringType(), True),
        T.StructField("treatment", T.StringType(), True),
        T.StructField("response", T.StringType(), True),
    ]
)

SAMPLES = T.StructType(
    [
        T.StructField("sample_id", T.LongType(), False),
        T.StructField("subject_id", T.LongType(), False),
        T.StructField("sample_name", T.StringType(), False),
        T.StructField("sample_type", T.StringType(), True),
        T.StructField("time_from_treatment_start", T.LongType(), True),
    ]
    + [T.StructField(p, T.DoubleType(), True) for p in POPULATIONS]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "projects": PROJECTS,
    "subjects": SUBJECTS,
    "samples": SAMPLES,
}

TABLE_KEYS: dict[str, str] = {
    "projects": "project_id",
    "subjects": "subject_id",
    "samples": "sample_id",
}

# Text columns of a landed row besides the numeric ones, in file order.
LANDED_TEXT_FIELDS: tuple[str, ...] = (
    "project",
    "subject",
    "condition",
    "sex",
    "treatment",
    "response",
    "sample",
    "sample_type",
)

# Every column of a landed row as it arrives, all text except the landing metadata.
LANDED_COLUMNS: tuple[str, ...] = (
    "source_file",
    "line_no",
    "received_at",
    "exported_at",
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
    "b_cell",
    "cd8_t_cell",
    "cd4_t_cell",
    "nk_cell",
    "monocyte",
    "notes",
)

LANDED = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("exported_at", T.TimestampType(), True),
    ]
    + [T.StructField(c, T.StringType(), True) for c in LANDED_COLUMNS[4:]]
)

# Columns of a typed landed row, in output order.
TYPED_COLUMNS: tuple[str, ...] = (
    "source_file",
    "line_no",
    "received_at",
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

FREQUENCY_COLUMNS: tuple[str, ...] = ("sample", "total_count", "population", "count", "percentage")

FREQUENCIES = T.StructType(
    [
        T.StructField("sample", T.LongType(), True),
        T.StructField("total_count", T.DoubleType(), True),
        T.StructField("population", T.StringType(), True),
        T.StructField("count", T.DoubleType(), True),
        T.StructField("percentage", T.DoubleType(), True),
    ]
)
