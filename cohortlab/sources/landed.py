"""Landed count rows: one row per line of the lab's flat sample files.

Rows arrive as text with landing metadata (`source_file`, `line_no`,
`received_at`). `typed_rows` applies the missing-token rule and makes the
seven numeric fields numbers; `with_ids` adds the three keys derived from the
names. Arrival order, which decides which row wins when rows repeat or
conflict, is `received_at`, then `source_file`, then `line_no`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions import ids
from cohortlab.functions.text import finite, nullify_missing, number_text, whole
from cohortlab.schema import LANDED_COLUMNS, LANDED_TEXT_FIELDS, NUMERIC_FIELDS, POPULATIONS, TYPED_COLUMNS, WHOLE_FIELDS
from cohortlab.sources.csv import read_headed_csv

ARRIVAL_ORDER: tuple[str, ...] = ("received_at", "source_file", "line_no")

# The fields that the three ids are derived from.
ID_NAMES: tuple[str, ...] = ("project", "subject", "sample")


def read_landed(spark: SparkSession, *paths: str) -> DataFrame:
    """Scans landed rows stored as Parquet."""
    return spark.read.parquet(*paths)


def read_landed_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Landed rows from headed CSV files, fields picked by header name, typed.

    Files may order their columns differently and carry extra ones. An empty
    field reads as NULL, like a null in Parquet landings; `received_at` is
    ISO-8601 text. A plain lab file without landing columns gets them from the
    file itself: its path, each record's line in the file and the file's
    modification time, so rows keep their file order.
    """
    raw = read_headed_csv(spark, paths, LANDED_COLUMNS)
    landed = raw.select(
        F.coalesce(F.col("source_file"), F.col("_file")).alias("source_file"),
        F.coalesce(F.col("line_no").try_cast("long"), F.col("_line")).alias("line_no"),
        F.coalesce(F.col("received_at").try_cast("timestamp"), F.col("_modified")).alias("received_at"),
        *[c for c in LANDED_COLUMNS if c not in ("source_file", "line_no", "received_at")],
    )
    return typed_rows(landed)


def typed_rows(landed: DataFrame) -> DataFrame:
    """Landed rows with missing tokens as NULL and numeric fields as numbers.

    Columns are picked by name, so their order and any extra column (such as
    the free-text notes) do not matter. Ages and times are bigint when whole,
    counts are doubles; text that is not a number becomes NULL.

    Typing runs in projections of their own (number text, double, final type) so
    that each field's pattern match and cast run once per row; Catalyst does
    not merge projections that would repeat such expressions.
    """
    return typed_numbers(_text_rows(landed)).select(*TYPED_COLUMNS)


def _text_rows(landed: DataFrame, as_landed: tuple[str, ...] = ()) -> DataFrame:
    """The columns of typed rows, the numeric fields and those of `as_landed` still as they landed."""
    return landed.select(
        F.col("source_file").cast("string").alias("source_file"),
        F.col("line_no").try_cast("long").alias("line_no"),
        F.col("received_at").try_cast("timestamp").alias("received_at"),
        *[(F.col(c).cast("string") if c in as_landed else nullify_missing(F.col(c).cast("string"))).alias(c) for c in LANDED_TEXT_FIELDS],
        *[F.col(c).cast("string").alias(c) for c in NUMERIC_FIELDS],
    )


def typed_numbers(rows: DataFrame) -> DataFrame:
    """Makes those numeric fields numbers that are still text; other columns stay as they are."""
    text = {f.name for f in rows.schema if f.name in NUMERIC_FIELDS and f.dataType.simpleString() == "string"}
    if not text:
        return rows
    steps = (number_text, lambda c: c.try_cast("double"), finite)
    for step in steps:
        rows = rows.select(*[step(F.col(c)).alias(c) if c in text else c for c in rows.columns])
    return rows.select(*[whole(F.col(c)).alias(c) if c in text and c in WHOLE_FIELDS else c for c in rows.columns])


def with_ids(typed: DataFrame) -> DataFrame:
    """Adds project_id, subject_id and sample_id parsed from the (typed) names."""
    return typed.select(
        "*",
        ids.project_id("project").alias("project_id"),
        ids.subject_id("subject").alias("subject_id"),
        ids.sample_id("sample").alias("sample_id"),
    )


def valid_only(rows: DataFrame) -> Column:
    """Predicate of rows whose three ids could be derived."""
    return F.col("project_id").isNotNull() & F.col("subject_id").isNotNull() & F.col("sample_id").isNotNull()


def identified_rows(landed: DataFrame) -> DataFrame:
    """Rows with their three ids, the numeric fields still as text and the three names as they landed.

    Jobs that keep one row of many choose it first and type the winners only.
    A name that gives an id is no missing token, so only rows without an id can differ from typed ones in a name.
    """
    return with_ids(_text_rows(landed, as_landed=ID_NAMES))


def prepared_rows(landed: DataFrame) -> DataFrame:
    """Typed rows with their three ids."""
    return with_ids(typed_rows(landed))


def parsed_ids(landed: DataFrame) -> DataFrame:
    """Per landed row: its location, the three names (missing tokens as NULL) and ids."""
    names = landed.select(
        F.col("source_file").cast("string").alias("source_file"),
        F.col("line_no").cast("long").alias("line_no"),
        *[nullify_missing(F.col(c).cast("string")).alias(c) for c in ID_NAMES],
    )
    return with_ids(names)
