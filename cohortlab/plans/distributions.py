"""Jobs producing box-plot statistics, outliers and median trends.

Each job takes a Spark session and the folder holding the tables as
`<table>.parquet`. The `*_SQL` constants state the same results in DuckDB SQL
over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import boxstats, comparisons
from cohortlab.operators import cohort as co
from cohortlab.plans.frequency_reports import cohort_frequencies
from cohortlab.session import written_once
from cohortlab.sources.model import Model, read_model

TIME = "time_from_treatment_start"

# The condition the batch reports study.
REPORT_CONDITION = "melanoma"

BY_PROJECT_KEYS: tuple[str, ...] = ("project_name", "population", "response")
OVER_TIME_KEYS: tuple[str, ...] = ("project_name", "population", TIME, "response")
COHORT_KEYS: tuple[str, ...] = ("population", TIME, "response")
TREND_KEYS: tuple[str, ...] = ("project_name", "population", "response")

# What sets a subgroup of patients apart in the search for differences, and the fewest values of a response that count.
SUBGROUP_ATTRIBUTES: tuple[str, ...] = ("project_name", "condition", "treatment", "sample_type", "sex")
LEAST_VALUES = 20

# The published comparison: CD4 T-cell medians of responders and non-responders in study prj1.
PUBLISHED_PROJECT = "prj1"
PUBLISHED_POPULATION = "cd4_t_cell"
PUBLISHED_RESPONSES: tuple[str, ...] = ("yes", "no")


def condition_points(model: Model, condition: str | None = REPORT_CONDITION) -> DataFrame:
    """Frequency rows of one condition's samples (every condition when None), with context."""
    cohort = co.Cohort(condition=condition, min_age=None, max_age=None)
    return cohort_frequencies(model, cohort, ("project_name", "response", TIME, "condition"))


def melanoma_box_stats_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of melanoma percentages per study, population and response, times pooled."""
    return boxstats.box_stats(condition_points(read_model(spark, data_dir)), BY_PROJECT_KEYS)


def melanoma_box_stats_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of melanoma percentages per study, population, time point and response."""
    return boxstats.box_stats(condition_points(read_model(spark, data_dir)), OVER_TIME_KEYS)


def box_stats_per_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics over time for every stored condition at once, one shuffle for all."""
    points = condition_points(read_model(spark, data_dir), None).where(F.col("condition").isNotNull())
    return boxstats.box_stats(points, ("condition", *OVER_TIME_KEYS))


def cohort_box_points(model: Model) -> DataFrame:
    return cohort_frequencies(model, co.DEFAULT_COHORT, ("response", TIME))


def cohort_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of the default cohort per population, time point and response."""
    return boxstats.box_stats(cohort_box_points(read_model(spark, data_dir)), COHORT_KEYS)


def melanoma_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The melanoma frequency rows beyond their by-study box's whiskers."""
    return boxstats.box_outliers(
        condition_points(read_model(spark, data_dir)),
        BY_PROJECT_KEYS,
        ("sample", "project_name", "population", "response", "percentage"),
    )


def cohort_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default cohort's frequency rows beyond their box's whiskers."""
    return boxstats.box_outliers(
        cohort_box_points(read_model(spark, data_dir)),
        COHORT_KEYS,
        ("sample", "population", TIME, "response", "percentage"),
    )


def median_trend(model: Model) -> DataFrame:
    return boxstats.median_trend(condition_points(model), TREND_KEYS)


def melanoma_median_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median melanoma percentage per study, population, response and time point."""
    return median_trend(read_model(spark, data_dir)).select(*TREND_KEYS, TIME, "n", "median")


def melanoma_trend_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each melanoma median since the previous time point and since the first."""
    deltas = boxstats.trend_deltas(median_trend(read_model(spark, data_dir)), TREND_KEYS)
    return deltas.select(*TREND_KEYS, TIME, "median", "step", "since_first")


def cd4_trend_project1(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published CD4 T-cell median trend of responders and non-responders in prj1.

    The study and population filters sit on the grouping keys, so Catalyst
    pushes them below the aggregation into the scans.
    """
    deltas = boxstats.trend_deltas(median_trend(read_model(spark, data_dir)), TREND_KEYS)
    return deltas.where(
        (F.col("project_name") == F.lit(PUBLISHED_PROJECT))
        & (F.col("population") == F.lit(PUBLISHED_POPULATION))
        & F.col("response").isin(*PUBLISHED_RESPONSES)
    ).select("response", TIME, "median", "step", "since_first")


def cohort_trend_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median percentage of the default cohort per population, response and time point, with changes.

    The dashboard's counterpart of the published trend analysis: studies and
    conditions pooled, ages 50 to 79.
    """
    points = cohort_box_points(read_model(spark, data_dir))
    trend = boxstats.median_trend(points, ("population", "response"))
    deltas = boxstats.trend_deltas(trend, ("population", "response"))
    return deltas.select("population", "response", TIME, "n", "median", "step", "since_first")


def approx_melanoma_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate melanoma quartiles over time from mergeable quantile sketches; n exact."""
    return boxstats.approx_quartiles(condition_points(read_model(spark, data_dir)), OVER_TIME_KEYS)


def melanoma_responder_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether melanoma responders and non-responders differ, per study, population and time point."""
    return comparisons.rank_tests(condition_points(read_model(spark, data_dir)), ("project_name", "population", TIME))


def responder_difference_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tests of responders and non-responders in every subgroup of patients, adjusted for their number.

    A subgroup sets study, condition, treatment, sample type and sex to a
    value or to all, shown as NULL. Groups with fewer than 20 values of either
    response are left out. The samples are read once, for the counts of their
    percentages; subgroups large enough are summed up from these.
    """
    points = cohort_frequencies(read_model(spark, data_dir), co.EVERYONE, (*SUBGROUP_ATTRIBUTES, "response", TIME)).dropna(subset=[TIME])
    keys = [TIME, "population"]
    counted = written_once(comparisons.response_counts(points, [*SUBGROUP_ATTRIBUTES, *keys]), "response-counts")
    subgroups = comparisons.every_subgroup(counted, SUBGROUP_ATTRIBUTES, keys, LEAST_VALUES)
    subgroups = written_once(subgroups.withColumn("id", F.monotonically_increasing_id()), "subgroups")
    tests = comparisons.tests_of_counts(comparisons.subgroup_counts(counted, subgroups, SUBGROUP_ATTRIBUTES, keys), ["id"], least=LEAST_VALUES)
    tested = written_once(subgroups.drop("groups").join(tests, "id").drop("id"), "subgroup-tests")
    return comparisons.with_q_values(tested).withColumns({name: F.round(name, 6) for name in ("p_value", "q_value")})


def melanoma_baseline_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median change of melanoma patients' percentages since their own treatment start."""
    melanoma = co.Cohort(condition=REPORT_CONDITION, min_age=None, max_age=None)
    points = cohort_frequencies(read_model(spark, data_dir), melanoma, ("subject_id", "project_name", "response", TIME))
    return comparisons.baseline_changes(points, TREND_KEYS).select(*TREND_KEYS, TIME, "n", "median_change")
