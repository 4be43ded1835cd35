"""Jobs counting responders and non-responders per study.

Each job takes a Spark session and the folder holding the tables as
`<table>.parquet`. The `*_SQL` constants state the same results in DuckDB SQL
over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators import cohort as co
from cohortlab.operators import responders as rs
from cohortlab.sources.model import read_model

REPORT_CONDITION = "melanoma"


def melanoma_responder_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct melanoma subjects per study and response, with All Studies subtotals."""
    return rs.condition_responder_counts(read_model(spark, data_dir), REPORT_CONDITION)


def responder_counts_per_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """The responder count report for every stored condition at once."""
    return rs.condition_responder_counts(read_model(spark, data_dir), None)


def cohort_responder_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct subjects with a default-cohort sample per study and response, with subtotals."""
    return rs.cohort_responder_counts(read_model(spark, data_dir))


def melanoma_responder_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch bar-chart rows: every melanoma count, studies by name, All Studies last."""
    counts = rs.condition_responder_counts(read_model(spark, data_dir), REPORT_CONDITION)
    return rs.comparison(counts, total_first=False)


def cohort_responder_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard bar-chart rows: yes and no counts, All Studies first."""
    counts = rs.cohort_responder_counts(read_model(spark, data_dir))
    return rs.comparison(counts, total_first=True, responses=rs.CHART_RESPONSES)


def approx_cohort_subject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct subjects per study and response in the default cohort, with subtotals."""
    members = co.select_cohort(read_model(spark, data_dir)).select("subject_id", "project_name", "response")
    return rs.approx_responder_counts(members)
