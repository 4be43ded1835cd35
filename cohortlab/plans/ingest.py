"""Jobs over the landed rows of a data folder: typing, ids, validation, resolution.

Each job takes a Spark session and the folder holding the tables as
`<table>.parquet`, and returns a DataFrame. The `*_SQL` constants state the
same results in DuckDB SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators import resolve, validate
from cohortlab.plans.sqlparts import RANKED_VALID, TYPED_ROWS, missing, number, parse_id
from cohortlab.sources import landed as landed_rows


def landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_rows.read_landed(spark, f"{data_dir.rstrip('/')}/cell_count_rows.parquet")


def valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = landed_rows.identified_rows(landed(spark, data_dir))
    return rows.where(landed_rows.valid_only(rows))


def typed_cell_count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows typed by column name: missing tokens NULL, numeric fields numbers."""
    return landed_rows.typed_rows(landed(spark, data_dir))


TYPED_CELL_COUNT_ROWS_SQL = f"""
SELECT source_file, line_no, received_at, project, subject, condition, age, sex, treatment, response,
       sample, sample_type, time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte
FROM ({TYPED_ROWS}) t
"""


def parsed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project, subject and sample ids of every landed row, derived from its names."""
    return landed_rows.parsed_ids(landed(spark, data_dir))


PARSED_IDS_SQL = f"""
SELECT source_file, line_no, {missing('project')} AS project, {missing('subject')} AS subject,
       {missing('sample')} AS sample,
       {parse_id('project', 'prj')} AS project_id, {parse_id('subject', 'sbj')} AS subject_id,
       {parse_id('sample', 'sample')} AS sample_id
FROM cell_count_rows
"""


def invalid_cell_count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landed row and problem: an underivable id or a fractional age or time."""
    return validate.invalid_rows(landed(spark, data_dir))


_FRACTIONAL = "({n} IS NOT NULL AND {n} <> floor({n}))"

INVALID_CELL_COUNT_ROWS_SQL = f"""
SELECT source_file, line_no, 'project' AS problem, project AS value FROM cell_count_rows WHERE {parse_id('project', 'prj')} IS NULL
UNION ALL
SELECT source_file, line_no, 'subject', subject FROM cell_count_rows WHERE {parse_id('subject', 'sbj')} IS NULL
UNION ALL
SELECT source_file, line_no, 'sample', sample FROM cell_count_rows WHERE {parse_id('sample', 'sample')} IS NULL
UNION ALL
SELECT source_file, line_no, 'fractional_age', age FROM cell_count_rows
WHERE {_FRACTIONAL.format(n=number('age'))}
UNION ALL
SELECT source_file, line_no, 'fractional_time', time_from_treatment_start FROM cell_count_rows
WHERE {_FRACTIONAL.format(n=number('time_from_treatment_start'))}
"""


def numeric_coercion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric fields whose text is neither a missing token nor a number."""
    return validate.coercion_failures(landed(spark, data_dir))


def _coercion_sql() -> str:
    parts = [
        f"SELECT source_file, line_no, '{c}' AS column, {c} AS value FROM cell_count_rows "
        f"WHERE {missing(c)} IS NOT NULL AND {number(c)} IS NULL"
        for c in ("age", "time_from_treatment_start", "b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte")
    ]
    return "\nUNION ALL\n".join(parts)


NUMERIC_COERCION_FAILURES_SQL = _coercion_sql()


def load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows set aside because a project, subject or sample id cannot be derived."""
    return validate.quarantine(landed(spark, data_dir))


LOAD_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT source_file, line_no, received_at, project, subject, sample,
    CASE WHEN {parse_id('project', 'prj')} IS NULL THEN 'project'
         WHEN {parse_id('subject', 'sbj')} IS NULL THEN 'subject'
         WHEN {parse_id('sample', 'sample')} IS NULL THEN 'sample' END AS reason
  FROM cell_count_rows
) q WHERE reason IS NOT NULL
"""


def first_sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample id, the earliest valid landed row, whole."""
    return resolve.first_sample_rows(valid_rows(spark, data_dir))


FIRST_SAMPLE_ROWS_SQL = f"""
SELECT sample_id, project_id, subject_id, source_file, line_no, project, subject, condition, age, sex,
       treatment, response, sample, sample_type, time_from_treatment_start,
       b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte
FROM ({RANKED_VALID}) r WHERE sample_rank = 1
"""


def build_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projects of the landed rows alone; the first name seen for an id wins."""
    return resolve.build_projects(valid_rows(spark, data_dir))


BUILD_PROJECTS_SQL = f"""
SELECT project_id, project AS project_name FROM ({RANKED_VALID}) r WHERE project_rank = 1
"""


def build_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects of the landed rows alone, each from its first valid row."""
    return resolve.build_subjects(valid_rows(spark, data_dir))


BUILD_SUBJECTS_SQL = f"""
SELECT subject_id, project_id, subject AS subject_name, condition, age, sex, treatment, response
FROM ({RANKED_VALID}) r WHERE subject_rank = 1
"""


def build_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples of the landed rows alone, each from its first valid row."""
    return resolve.build_samples(valid_rows(spark, data_dir))


BUILD_SAMPLES_SQL = f"""
SELECT sample_id, subject_id, sample AS sample_name, sample_type, time_from_treatment_start,
       b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte
FROM ({RANKED_VALID}) r WHERE sample_rank = 1
"""


def sample_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ids whose valid rows disagree: version count and winning line."""
    return resolve.sample_id_conflicts(valid_rows(spark, data_dir))


SAMPLE_ID_CONFLICTS_SQL = f"""
WITH r AS ({RANKED_VALID}),
v AS (
  SELECT sample_id, count(*) AS versions FROM (
    SELECT DISTINCT sample_id, project, subject, condition, age, sex, treatment, response, sample,
           sample_type, time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte
    FROM r) d
  GROUP BY sample_id HAVING count(*) >= 2
)
SELECT v.sample_id, CAST(v.versions AS BIGINT) AS versions, r.source_file AS winner_file, r.line_no AS winner_line
FROM v JOIN r ON r.sample_id = v.sample_id AND r.sample_rank = 1
"""


def subject_project_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects whose valid rows name two or more projects, and the project kept."""
    return resolve.subject_project_conflicts(valid_rows(spark, data_dir))


SUBJECT_PROJECT_CONFLICTS_SQL = f"""
WITH r AS ({RANKED_VALID})
SELECT subject_id,
       max(CASE WHEN subject_rank = 1 THEN project_id END) AS kept_project_id,
       list_sort(list(DISTINCT project_id)) AS project_ids
FROM r GROUP BY subject_id HAVING count(DISTINCT project_id) >= 2
"""
