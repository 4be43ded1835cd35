"""Many saved dashboard selections answered at once.

A selection fixes some attributes and leaves others open. Each combination of
attributes that samples have is looked up under every pattern of open attributes
that the selections use, at most 2^7. Age ranges are cut into aligned intervals,
in which each age that occurs is looked up once. So matching is a few joins on
equal keys, and costs the same however many selections share a pattern.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.cohort import MISSING_LABEL
from cohortlab.operators.ranges import aligned_blocks, blocks_holding, levels_of

TIME = "time_from_treatment_start"

# What a selection can fix, besides an age range.
ATTRIBUTES: tuple[str, ...] = ("project_name", "condition", "treatment", "response", "sample_type", TIME, "sex")
PROFILE: tuple[str, ...] = (*ATTRIBUTES, "age")


def _fixed(selections: DataFrame) -> DataFrame:
    """Per selection and chosen study: the pattern of fixed attributes, their values and the range of ages."""
    studies = F.array_distinct(F.filter("projects", lambda p: p.isNotNull()))
    chosen = F.when(F.size("projects") > 0, studies).otherwise(F.array(F.lit(None).cast("string")))
    rows = selections.withColumn("project_name", F.explode(chosen))
    values = F.array(*[F.col(a).cast("string") for a in ATTRIBUTES])
    pattern = F.transform(values, lambda v: v.isNotNull())
    return rows.select("selection_id", pattern.alias("pattern"), values.alias("values"), "min_age", "max_age")


def _own_value(attribute: str) -> Column:
    """A sample's value as selections name it: a missing response by its label, which no recorded one can match."""
    value = F.col(attribute).cast("string")
    if attribute != "response":
        return value
    return F.when(value.isNull(), F.lit(MISSING_LABEL)).when(value != MISSING_LABEL, value)


def matches(profiles: DataFrame, selections: DataFrame) -> DataFrame:
    """Each profile's `profile` key with the `selection_id` of every selection that it meets.

    `profiles` has the PROFILE columns and a unique `profile`. An age that is
    missing meets no selection; an empty list of studies means all of them.
    """
    fixed = _fixed(selections)
    ranges = fixed.select("min_age", "max_age").distinct().select("*", F.inline(aligned_blocks(F.col("min_age"), F.col("max_age"))))
    patterns = [r["pattern"] for r in fixed.select("pattern").distinct().collect()]  # 2^7 at most
    levels = levels_of(ranges)
    if not patterns or not levels:
        return profiles.select("profile", F.lit(None).cast("long").alias("selection_id")).limit(0)
    own = F.array(*[_own_value(a) for a in ATTRIBUTES])
    aged = profiles.where("age IS NOT NULL").select("profile", own.alias("own"), F.col("age").cast("long").alias("age"))

    each = aged.select("own").distinct().select("own", F.explode(F.array(*[F.array(*map(F.lit, p)) for p in patterns])).alias("pattern"))
    keys = each.withColumn("values", F.zip_with("own", "pattern", lambda value, on: F.when(on, value)))
    alike = keys.join(fixed, ["pattern", "values"]).select("own", "selection_id", "min_age", "max_age")
    ages = aged.select("age").distinct().select("age", F.inline(blocks_holding(F.col("age"), levels)))
    in_range = ages.join(ranges, ["level", "block"]).select("age", "min_age", "max_age")
    return aged.join(alike, "own").join(in_range, ["age", "min_age", "max_age"]).select("profile", "selection_id")


def subject_groups(samples: DataFrame) -> DataFrame:
    """How many subjects share a study, a response and the same set of profiles.

    A selection takes in a subject if it meets any profile of one of the
    subject's samples, so these few groups count the subjects of any selection
    exactly, and each subject once.
    """
    own = samples.groupBy("subject_id", "project_name", "response").agg(F.array_sort(F.collect_set("profile")).alias("profiles"))
    groups = own.groupBy("project_name", "response", "profiles").agg(F.count("*").alias("subjects"))
    return groups.withColumn("subject_group", F.sha2(F.to_json(F.struct("project_name", "response", "profiles")), 256))


def selected_subjects(groups: DataFrame, met: DataFrame) -> DataFrame:
    """Subjects per selection, study and response, from stored `subject_groups` and the profiles that selections meet."""
    columns = ["selection_id", "response", "project_name"]
    each = groups.withColumn("profile", F.explode("profiles")).join(met, "profile")
    once = each.select("subject_group", "subjects", *columns).distinct()
    return once.groupBy(*columns).agg(F.sum("subjects").alias("subject_count"))
