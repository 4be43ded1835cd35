"""Jobs over all saved dashboard selections at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import boxstats, responders
from cohortlab.operators.cohort import EVERYONE, select_cohort
from cohortlab.operators.frequencies import frequencies
from cohortlab.operators.selections import PROFILE, TIME, matches, selected_subjects, subject_groups
from cohortlab.operators.summary import merged_summary_aggregates, summary_aggregates, summary_columns
from cohortlab.session import run_dir, written_once
from cohortlab.sources.model import Model, read_model

BOX_KEYS: tuple[str, ...] = ("selection_id", "population", TIME, "response")


def read_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/selections.parquet")


def profiled(model: Model) -> DataFrame:
    """All samples with their context and the digest of their profile."""
    digest = F.sha2(F.to_json(F.struct(*PROFILE), {"ignoreNullFields": "false"}), 256)
    # Every row that is shuffled carries it; 16 bytes of it tell any number of profiles apart.
    profile = F.unhex(F.substring(digest, 1, 32))
    return select_cohort(model, EVERYONE).withColumn("profile", profile)


def value_counts(samples: DataFrame) -> DataFrame:
    """How often each percentage occurs per profile and population: all that box statistics need."""
    long = frequencies(samples, ("profile", TIME, "response")).dropna(subset=["percentage", TIME, "response"])
    return long.groupBy("profile", TIME, "response", "population", "percentage").agg(F.count("*").alias("samples"))


def selection_box_stats(counts: DataFrame, met: DataFrame) -> DataFrame:
    """Box statistics of each selection from stored value counts and the profiles it meets; the samples are not read."""
    values = counts.join(met, "profile").select(*BOX_KEYS, "percentage", "samples")
    return boxstats.box_stats(values, BOX_KEYS, weight="samples")


def box_stats_any_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics per population, time point and response for every saved selection."""
    samples = profiled(read_model(spark, data_dir))
    counts = written_once(value_counts(samples), "value-counts")
    profiles = written_once(samples.select("profile", *PROFILE).distinct(), "profiles")
    met = written_once(matches(profiles, read_selections(spark, data_dir)), "matches")
    return selection_box_stats(counts, met)


def selection_outliers(samples: DataFrame, counts: DataFrame, met: DataFrame, stats: DataFrame) -> DataFrame:
    """The points beyond the whiskers of each selection's boxes.

    The values beyond them are found among the value counts. Samples are
    then looked up by profile, population and value, so that only outliers
    are ever paired with selections.
    """
    beyond = boxstats.box_outliers(counts.join(met, "profile"), BOX_KEYS, ("profile", *BOX_KEYS, "percentage"), stats=stats)
    points = frequencies(samples, ("profile",)).select("sample", "profile", "population", "percentage")
    return points.join(beyond, ["profile", "population", "percentage"]).select("sample", *BOX_KEYS, "percentage")


def selection_responder_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct subjects per saved selection, study and response, with All Studies; counted once, for any selection."""
    samples = profiled(read_model(spark, data_dir))
    groups = written_once(subject_groups(samples), "subject-groups")
    profiles = written_once(samples.select("profile", *PROFILE).distinct(), "profiles")
    met = matches(profiles, read_selections(spark, data_dir))
    counts = responders.with_all_studies(selected_subjects(groups, met), ["selection_id"])
    return counts.select("selection_id", "response", "project_name", "subject_count")


def selection_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard of every saved selection: summary (returned), box statistics, outlier points, responder counts.

    Samples are reduced to partial results per profile before selections
    multiply them; only outlier points are looked up among the samples again.
    """
    out_dir, selections = run_dir(spark, "selection-dashboards"), read_selections(spark, data_dir)
    samples = written_once(profiled(read_model(spark, data_dir)), "profiled-samples")
    profiles = written_once(samples.select("profile", *PROFILE).distinct(), "profiles")
    met = written_once(matches(profiles, selections), "matches")

    counts = written_once(value_counts(samples), "value-counts")
    selection_box_stats(counts, met).write.parquet(f"{out_dir}/box_stats")
    stats = spark.read.parquet(f"{out_dir}/box_stats")
    selection_outliers(samples, counts, met, stats).write.parquet(f"{out_dir}/outliers")
    members = selected_subjects(subject_groups(samples), met)
    responders.with_all_studies(members, ["selection_id"]).write.parquet(f"{out_dir}/responder_counts")

    partial = frequencies(samples, ("profile",)).groupBy("profile", "population").agg(F.count("*").alias("n"), *summary_aggregates())
    merged = partial.join(met, "profile").groupBy("selection_id", "population").agg(F.sum("n").alias("n_samples"), *merged_summary_aggregates())
    merged.select("selection_id", "population", "n_samples", *summary_columns()).write.parquet(f"{out_dir}/summary")
    return spark.read.parquet(f"{out_dir}/summary")


SELECTION_RESPONDER_COUNTS_SQL = """
WITH members AS (
  SELECT DISTINCT selection_id, s.response, project_name, s.subject_id
  FROM samples p JOIN subjects s USING (subject_id) JOIN projects USING (project_id)
  JOIN selections c ON s.age BETWEEN c.min_age AND c.max_age
    AND (coalesce(len(c.projects), 0) = 0 OR list_contains(c.projects, project_name))
    AND (c.condition IS NULL OR c.condition = s.condition) AND (c.treatment IS NULL OR c.treatment = s.treatment)
    AND (c.response IS NULL OR CASE WHEN c.response = 'N/A' THEN s.response IS NULL ELSE c.response = s.response END)
    AND (c.sample_type IS NULL OR c.sample_type = p.sample_type) AND (c.sex IS NULL OR c.sex = s.sex)
    AND (c.time_from_treatment_start IS NULL OR c.time_from_treatment_start = p.time_from_treatment_start)
)
SELECT selection_id, response, project_name, count(*) AS subject_count FROM members GROUP BY ALL
UNION ALL
SELECT selection_id, response, 'All Studies', count(*) FROM members WHERE response IS NOT NULL GROUP BY ALL
"""
