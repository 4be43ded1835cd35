"""Jobs over the stored model: cohort selections, joins and integrity checks.

Each job takes a Spark session and the folder holding the tables as
`<table>.parquet`. The `*_SQL` constants state the same results in DuckDB SQL
over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators import cohort as co
from cohortlab.operators.frequencies import WIDE_COLUMNS, with_total
from cohortlab.operators.summary import subset_mean
from cohortlab.schema import POPULATIONS
from cohortlab.sources.model import read_model

# The published subset: male melanoma responders on miraclib, baseline PBMC samples.
README_SUBSET = co.Cohort(
    condition="melanoma", treatment="miraclib", response="yes", sample_type="PBMC", time=0, sex="M"
)

# Studies chosen in the by-project selection, as stored names.
CHOSEN_PROJECTS: tuple[str, ...] = ("prj1", "prj07")

# The chosen age range of the by-age selection.
CHOSEN_AGES = co.Cohort(min_age=60, max_age=69)


def _cohort(spark: SparkSession, data_dir: str, cohort: co.Cohort) -> DataFrame:
    return co.select_cohort(read_model(spark, data_dir), cohort).select(*co.COHORT_COLUMNS)


def denormalized_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample with a known subject and study, with its context and total."""
    return co.denormalize(read_model(spark, data_dir)).select(*co.DENORMALIZED_COLUMNS)


def cohort_by_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples matching six clinical attributes exactly, within the dashboard's age bounds."""
    return _cohort(spark, data_dir, README_SUBSET)


README_SUBSET_WHERE = (
    "condition = 'melanoma' AND treatment = 'miraclib' AND response = 'yes' AND sample_type = 'PBMC' "
    "AND time_from_treatment_start = 0 AND sex = 'M' AND age BETWEEN 50 AND 79"
)


def cohort_by_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples of chosen studies by exact stored name, within the default age bounds."""
    return _cohort(spark, data_dir, co.Cohort(projects=CHOSEN_PROJECTS))


def cohort_missing_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples of subjects with no recorded response, within the default age bounds."""
    return _cohort(spark, data_dir, co.Cohort(response=co.MISSING))


def cohort_age_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples of subjects aged 60 to 69 inclusive."""
    return _cohort(spark, data_dir, CHOSEN_AGES)


def cohort_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects with a sample in the default cohort, with their study, response and sample count."""
    return co.cohort_subjects(read_model(spark, data_dir)).select(
        "subject_id", "project_name", "response", "cohort_samples"
    )


def subjects_with_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored subject whose study is known, with or without samples."""
    return co.subjects_with_projects(read_model(spark, data_dir))


SUBJECTS_WITH_PROJECTS_SQL = """
SELECT s.subject_id, s.subject_name, p.project_name, s.condition, s.age, s.sex, s.treatment, s.response
FROM subjects s JOIN projects p ON s.project_id = p.project_id
"""


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The values offered by each cohort filter, ranked within the filter."""
    return co.facet_values(read_model(spark, data_dir))


FACET_VALUES_SQL = """
WITH v AS (
  SELECT DISTINCT 'project' AS facet, project_name AS value, CAST(NULL AS BIGINT) AS num FROM projects
  UNION ALL SELECT DISTINCT 'condition', condition, NULL FROM subjects
  UNION ALL SELECT DISTINCT 'treatment', treatment, NULL FROM subjects
  UNION ALL SELECT DISTINCT 'response', coalesce(response, 'N/A'), NULL FROM subjects
  UNION ALL SELECT DISTINCT 'sex', sex, NULL FROM subjects
  UNION ALL SELECT DISTINCT 'sample_type', sample_type, NULL FROM samples
  UNION ALL SELECT DISTINCT 'time', CAST(time_from_treatment_start AS VARCHAR), time_from_treatment_start FROM samples
)
SELECT facet, value,
       CAST(row_number() OVER (PARTITION BY facet ORDER BY num ASC NULLS LAST, value ASC NULLS LAST) AS BIGINT) AS sort_order
FROM (SELECT DISTINCT facet, value, num FROM v) d
"""


def orphan_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored samples that every analysis drops: missing subject or missing study."""
    return co.orphan_samples(read_model(spark, data_dir))


ORPHAN_SAMPLES_SQL = """
SELECT sa.sample_id, sa.subject_id,
       CASE WHEN s.subject_id IS NULL THEN 'subject' ELSE 'project' END AS missing
FROM samples sa
LEFT JOIN subjects s ON sa.subject_id = s.subject_id
LEFT JOIN projects p ON s.project_id = p.project_id
WHERE s.subject_id IS NULL OR p.project_id IS NULL
"""


def sample_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals and raw counts of every sample that has a subject; no cohort filter."""
    return with_total(co.samples_with_subjects(read_model(spark, data_dir)).withColumnRenamed("sample_id", "sample")).select(
        *WIDE_COLUMNS
    )


def sample_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide table of the default cohort: one row per sample with its total and counts."""
    return co.select_cohort(read_model(spark, data_dir)).select(*WIDE_COLUMNS)


def readme_subset_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample count and mean B-cell count of the published subset; one row."""
    return subset_mean(co.select_cohort(read_model(spark, data_dir), README_SUBSET), POPULATIONS[0])
