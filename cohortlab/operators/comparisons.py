"""Comparisons beyond box plots: a rank test between two responses, and changes from each subject's own baseline.

Both reduce a group to its distinct values and their counts before anything
is ordered, so a hot study costs no more than its number of distinct values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.rounding import hundredths


# Up to this many standard deviations so many terms of a series give the chance in full precision.
_FURTHEST, _TERMS = 6.0, 150


def two_sided_p(z: Column) -> Column:
    """The chance that a standard normal value is at least |z| away from 0.

    The chance of lying within |z| is a series of positive terms, each the one
    before times z^2 / (2n + 1), scaled by the normal density. Far out, where
    that chance is nearly 1, the rest is taken from its own expansion.
    """
    x = F.least(F.abs(z), F.lit(_FURTHEST))

    def add(state: Column, n: Column) -> Column:
        term = state["term"] * x * x / (2 * n + 1)
        return F.struct(term.alias("term"), (state["total"] + term).alias("total"))

    start = F.struct(x.alias("term"), x.alias("total"))
    series = F.aggregate(F.sequence(F.lit(1), F.lit(_TERMS)), start, add, lambda state: state["total"])
    within = series * F.exp(-x * x / 2) * math.sqrt(2 / math.pi)
    far = F.greatest(F.abs(z), F.lit(_FURTHEST))
    tail = F.exp(-far * far / 2) * math.sqrt(2 / math.pi) / far * (1 - 1 / far**2 + 3 / far**4 - 15 / far**6 + 105 / far**8)
    return F.when(F.abs(z) <= _FURTHEST, F.greatest(1 - within, F.lit(0.0))).when(z.isNotNull(), tail)


def _middle(value: Column, running: Column, n: Column) -> Column:
    """Median of a group's values, from rows of distinct values and their running counts."""
    low, high = (F.min(F.when(running > F.floor((n - k) / 2), value)) for k in (1, 0))
    return (low + high) / 2


def rank_tests(long: DataFrame, keys: Sequence[str], groups: tuple[str, str] = ("yes", "no")) -> DataFrame:
    """Mann-Whitney tests of the percentages of two responses, one row per `keys` that has both.

    u counts the pairs in which the first response's value is greater, equal
    pairs as a half. p_value is two-sided, by normal approximation corrected
    for ties, without continuity correction; NULL when all values are equal.
    """
    tested = tests_of_counts(response_counts(long.dropna(subset=list(keys)), keys, groups), keys, groups)
    return tested.withColumn("p_value", F.round("p_value", 6))


def response_counts(long: DataFrame, keys: Sequence[str], groups: tuple[str, str] = ("yes", "no")) -> DataFrame:
    """How often each percentage `v`, in hundredths, occurs with the first (a) and the second (b) response, per `keys`."""
    a, b = (F.count_if(F.col("response") == group).alias(name) for group, name in zip(groups, "ab", strict=True))
    rows = long.where(F.col("response").isin(*groups) & F.col("percentage").isNotNull())
    return rows.groupBy(*keys, hundredths("percentage").alias("v")).agg(a, b)


def tests_of_counts(counted: DataFrame, keys: Sequence[str], groups: tuple[str, str] = ("yes", "no"), least: int = 1) -> DataFrame:
    """The rank tests of `response_counts`, p_value not rounded, where both responses have `least` values or more."""
    keys, (first, second) = list(keys), groups
    group = Window.partitionBy(*keys)
    running = group.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for name in ("a", "b"):
        counted = counted.withColumn(f"n_{name}", F.sum(name).over(group)).withColumn(f"to_{name}", F.sum(name).over(running))
    ties = (F.col("a") + F.col("b")).cast("double")
    tested = (
        counted.where((F.col("n_a") >= least) & (F.col("n_b") >= least))
        .groupBy(*keys, "n_a", "n_b")
        .agg(
            (_middle(F.col("v"), F.col("to_a"), F.col("n_a")) / 100).alias(f"median_{first}"),
            (_middle(F.col("v"), F.col("to_b"), F.col("n_b")) / 100).alias(f"median_{second}"),
            F.sum(F.col("a") * (F.col("to_b") - F.col("b") / 2)).alias("u"),
            F.sum(ties * ties * ties - ties).alias("ties"),
            F.count("*").alias("values"),
        )
    )
    n, pairs = (F.col("n_a") + F.col("n_b")).cast("double"), F.col("n_a").cast("double") * F.col("n_b")
    spread = F.sqrt(pairs / 12 * (n + 1 - F.col("ties") / (n * (n - 1))))
    z = F.when(F.col("values") > 1, (F.col("u") - pairs / 2) / spread)
    return tested.select(
        *keys,
        F.col("n_a").alias(f"n_{first}"),
        F.col("n_b").alias(f"n_{second}"),
        f"median_{first}",
        f"median_{second}",
        "u",
        two_sided_p(z).alias("p_value"),
    )


def every_subgroup(counted: DataFrame, attributes: Sequence[str], keys: Sequence[str], least: int = 1) -> DataFrame:
    """Subgroups that set each attribute to one value or leave it open, as NULL, with `least` values or more of both responses.

    Rows without a value count only where the attribute is open. Each subgroup
    comes with the `groups` of `response_counts` that it consists of, as structs.
    """
    groups = counted.groupBy(*attributes, *keys).agg(F.sum("a").alias("a"), F.sum("b").alias("b")).withColumn("group", F.struct(*attributes, *keys))
    for a in attributes:
        groups = groups.withColumn(a, F.explode(F.when(F.col(a).isNotNull(), F.array(F.col(a), F.lit(None))).otherwise(F.array(F.lit(None).cast("string")))))
    found = groups.groupBy(*attributes, *keys).agg(F.sum("a").alias("a"), F.sum("b").alias("b"), F.collect_list("group").alias("groups"))
    return found.where((F.col("a") >= least) & (F.col("b") >= least)).drop("a", "b")


def subgroup_counts(counted: DataFrame, subgroups: DataFrame, attributes: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Response counts of each subgroup, by its `id`.

    Counts of one value lie together before they are repeated for the
    subgroups, so that only their sums are moved.
    """
    ids = subgroups.select("id", F.explode("groups").alias("group")).groupBy("group").agg(F.collect_list("id").alias("ids"))
    placed = counted.withColumn("group", F.struct(*attributes, *keys)).join(ids, "group").select("v", "a", "b", "ids").repartition("v")
    return placed.select("v", "a", "b", F.explode("ids").alias("id")).groupBy("id", "v").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))


def with_q_values(tested: DataFrame) -> DataFrame:
    """Adds q_value, p_value adjusted for the number of tests by Benjamini and Hochberg's method.

    The results of tests are ordered in one task; each is a row, however many samples it rests on.
    """
    has_p = F.col("p_value").isNotNull()
    order = Window.partitionBy(has_p).orderBy("p_value")
    share = F.col("p_value") * F.count("*").over(Window.partitionBy(has_p)) / F.row_number().over(order)
    # From the last test backwards: a frame that reaches to the end would be gone through anew for every row.
    onward = Window.partitionBy(has_p).orderBy(F.desc("p_value"), "_share").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return tested.withColumn("_share", share).withColumn("q_value", F.min("_share").over(onward)).drop("_share")


def baseline_changes(long: DataFrame, keys: Sequence[str], time: str = "time_from_treatment_start") -> DataFrame:
    """Median change of the subjects' percentages since time 0, per `keys` and other time.

    A subject's value at a time is the mean of its samples' percentages then.
    Subjects without a value at time 0 give no change.
    """
    keys = list(keys)
    own = ["subject_id", *keys]
    at_times = long.dropna(subset=[*own, time, "percentage"]).groupBy(*own, time).agg(F.avg(hundredths("percentage")).alias("mean"))
    start = F.max(F.when(F.col(time) == 0, F.col("mean"))).over(Window.partitionBy(*own))
    changes = at_times.withColumn("change", F.col("mean") - start).where((F.col(time) != 0) & F.col("change").isNotNull())

    counted = changes.groupBy(*keys, time, "change").agg(F.count("*").alias("c"))
    group = Window.partitionBy(*keys, time)
    running = group.orderBy("change").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = counted.withColumn("n", F.sum("c").over(group)).withColumn("upto", F.sum("c").over(running))
    middle = F.round(_middle(F.col("change"), F.col("upto"), F.col("n")) / 100, 6)
    return counted.groupBy(*keys, time, "n").agg(middle.alias("median_change"))
