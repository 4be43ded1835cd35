"""Jobs producing frequency tables, their pages, exports and summaries.

Each job takes a Spark session and the folder holding the tables as
`<table>.parquet`. The `*_SQL` constants state the same results in DuckDB SQL
over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import cohort as co
from cohortlab.operators.frequencies import (
    DEFAULT_PAGE_SIZE,
    DISPLAY_ORDER,
    frequencies,
    indexed_page,
    page,
    page_info,
    rank_index,
    with_total,
)
from cohortlab.operators.summary import population_summary as summarize
from cohortlab.operators.summary import summary_aggregates, summary_columns
from cohortlab.operators.summary import summary_cube as merge_selections
from cohortlab.plans.cohorts import README_SUBSET
from cohortlab.schema import FREQUENCIES, FREQUENCY_COLUMNS
from cohortlab.session import run_dir
from cohortlab.sources.csv import read_csv, write_csv
from cohortlab.sources.model import Model, read_model

# Columns that define a dashboard cohort besides age and study.
COHORT_ATTRIBUTES: tuple[str, ...] = (
    "condition",
    "treatment",
    "response",
    "sex",
    "sample_type",
    "time_from_treatment_start",
)

# The page of the frequency table the dashboard shows after two page turns.
SHOWN_PAGE = 3


def model_frequencies(model: Model) -> DataFrame:
    """Frequency rows of every stored sample that has a subject."""
    wide = with_total(co.samples_with_subjects(model).withColumnRenamed("sample_id", "sample"))
    return frequencies(wide)


def cohort_frequencies(model: Model, cohort: co.Cohort = co.DEFAULT_COHORT, context: tuple[str, ...] = ()) -> DataFrame:
    """Frequency rows of a cohort's samples, optionally with per-sample context columns."""
    return frequencies(co.select_cohort(model, cohort), context)


def cell_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative frequency of each cell population in every stored sample with a subject."""
    return model_frequencies(read_model(spark, data_dir))


def cohort_cell_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency table of the dashboard's default cohort (ages 50 to 79)."""
    return cohort_frequencies(read_model(spark, data_dir))


def melanoma_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every melanoma frequency row with its study, response and time point."""
    long = cohort_frequencies(
        read_model(spark, data_dir),
        co.Cohort(condition="melanoma", min_age=None, max_age=None),
        ("project_name", "response", "time_from_treatment_start"),
    )
    return long.select(
        "sample", "project_name", "response", "time_from_treatment_start", "total_count", "population", "count", "percentage"
    )


def frequency_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page 3 (rows 201 to 300) of the default cohort's frequency table in display order."""
    return page(cohort_frequencies(read_model(spark, data_dir)), SHOWN_PAGE)


def store_pages(long: DataFrame, path: str) -> None:
    """Stores a frequency table sorted for paging as `<path>/rows`, and its rank index as `<path>/index`."""
    long.select(*FREQUENCY_COLUMNS).repartitionByRange("sample").sortWithinPartitions(*DISPLAY_ORDER).write.parquet(f"{path}/rows")
    rank_index(long.sparkSession.read.parquet(f"{path}/rows")).write.parquet(f"{path}/index")


def last_frequency_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last page of the default cohort's frequency table, found through its rank index."""
    path = run_dir(spark, "frequency-pages")
    store_pages(cohort_frequencies(read_model(spark, data_dir)), path)
    rows, index = spark.read.parquet(f"{path}/rows"), spark.read.parquet(f"{path}/index")
    total = index.agg(F.sum("rows")).first()[0] or 0
    return indexed_page(rows, index, max(1, -(-total // DEFAULT_PAGE_SIZE)))


def frequency_page_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and paging figures of the default cohort's frequency table, page 3."""
    return page_info(cohort_frequencies(read_model(spark, data_dir)), SHOWN_PAGE)


def export_frequencies(long: DataFrame, path: str) -> None:
    """Writes a frequency table as headed CSV ordered by sample, then population."""
    write_csv(long.select(*FREQUENCY_COLUMNS), path, order_by=DISPLAY_ORDER)


def export_cohort_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download of the default cohort's frequency table as headed CSV, read back."""
    path = f"{run_dir(spark, 'cohort-frequencies')}/frequencies.csv"
    export_frequencies(cohort_frequencies(read_model(spark, data_dir)), path)
    return read_csv(spark, path, FREQUENCIES)


def population_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per population: mean count and the spread of percentages in the default cohort."""
    return summarize(cohort_frequencies(read_model(spark, data_dir)))


def population_summary_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per population summary over every stored sample with a subject."""
    return summarize(model_frequencies(read_model(spark, data_dir)))


def readme_subset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per population summary of the published subset."""
    return summarize(cohort_frequencies(read_model(spark, data_dir), README_SUBSET))


def summary_per_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population summaries for every combination of the six cohort attributes, ages 50 to 79.

    One pass groups by all six attributes at once, so any dashboard selection
    of exact values reads a precomputed row instead of rescanning samples. A
    sample has exactly one row per population, so the row count of a group is
    its number of distinct samples; no distinct aggregation is needed.
    """
    long = cohort_frequencies(read_model(spark, data_dir), co.DEFAULT_COHORT, COHORT_ATTRIBUTES)
    groups = [*COHORT_ATTRIBUTES, "population"]
    return (
        long.groupBy(*groups)
        .agg(F.count("*").alias("n_samples"), *summary_aggregates())
        .select(*groups, F.col("n_samples").cast("long").alias("n_samples"), *summary_columns())
    )


def summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population summaries for every dashboard selection of the six attributes, ages 50 to 79.

    Each attribute is either one exact value or "All" (`all_mask` bits, the
    first attribute the highest); any such selection reads one precomputed row.
    """
    long = cohort_frequencies(read_model(spark, data_dir), co.DEFAULT_COHORT, COHORT_ATTRIBUTES)
    return merge_selections(long, COHORT_ATTRIBUTES)


LAST_FREQUENCY_PAGE_SQL = """
WITH long AS (
  SELECT * FROM (SELECT * FROM samples SEMI JOIN (SELECT * FROM subjects SEMI JOIN projects USING (project_id) WHERE age BETWEEN 50 AND 79) USING (subject_id))
  UNPIVOT INCLUDE NULLS (amount FOR population IN (b_cell, cd4_t_cell, cd8_t_cell, monocyte, nk_cell))
),
summed AS (
  SELECT sample_id, population, amount, CASE WHEN count(amount) OVER same = 5 THEN sum(amount) OVER same END AS total,
         row_number() OVER (ORDER BY sample_id, population) AS place, count(*) OVER () AS rows
  FROM long WINDOW same AS (PARTITION BY sample_id)
)
SELECT place AS row_number, sample_id AS sample, total AS total_count, population, amount AS count,
       round_even(amount * 100.0 / nullif(total, 0), 2) AS percentage
FROM summed WHERE place > (rows - 1) // 100 * 100
"""
