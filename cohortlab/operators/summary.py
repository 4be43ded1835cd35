"""Summary statistics of a frequency table per population (or finer groups).

Percentages are already whole hundredths, so their mean and standard
deviation come from exact decimal sums of hundredths and their squares; raw
counts are summed as decimals too. What a decimal cannot hold of a value is
summed apart, as a double, so every value counts once. Every aggregate is algebraic, so Spark
combines it map-side and a group holding a large share of all rows (there
are only five populations) costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.rounding import hundredths, hundredths_ratio_round2, ratio_round2

SUMMARY_COLUMNS: tuple[str, ...] = ("avg_count", "mean_pct", "std_pct", "min_pct", "max_pct")

# Values below the limit are summed exactly at this decimal scale.
_EXACT_LIMIT, _EXACT = 1.0e15, "decimal(28,6)"


def _exact(x: Column) -> Column:
    """The part of a double that is summed as a decimal."""
    return F.when(F.abs(x) < _EXACT_LIMIT, x).otherwise(F.when(x.isNotNull(), F.lit(0.0))).cast(_EXACT)


def _exact_sum(x: Column, name: str) -> list[Column]:
    """Sums of the exact parts of a column and of what they leave."""
    return [F.sum(_exact(x)).alias(name), F.sum(x - _exact(x).cast("double")).alias(f"{name}_rest")]


def _total(name: str) -> Column:
    return F.col(name).cast("double") + F.col(f"{name}_rest")


def summary_aggregates() -> list[Column]:
    h = hundredths(F.col("percentage"))
    return [
        *_exact_sum(F.col("count"), "_count_sum"),
        F.count("count").alias("_count_n"),
        *_exact_sum(h, "_h_sum"),
        *_exact_sum(h * h, "_h_sq"),
        F.count(h).alias("_h_n"),
        F.min(h).alias("_h_min"),
        F.max(h).alias("_h_max"),
    ]


def summary_columns() -> list[Column]:
    n = F.col("_h_n")
    # Sample variance of the hundredths: exact up to the final division while all sums are exact and fit.
    whole = lambda name: F.col(name).try_cast("decimal(19,0)")
    exact = F.when((F.col("_h_sum_rest") == 0) & (F.col("_h_sq_rest") == 0), n.cast("decimal(18,0)") * whole("_h_sq") - whole("_h_sum") * whole("_h_sum"))
    numerator = F.coalesce(exact.cast("double"), n * _total("_h_sq") - _total("_h_sum") * _total("_h_sum"))
    variance = numerator / (n.cast("double") * (n - 1).cast("double"))
    return [
        F.when(F.col("_count_n") > 0, ratio_round2(_total("_count_sum"), F.col("_count_n"))).alias("avg_count"),
        F.when(n > 0, hundredths_ratio_round2(_total("_h_sum"), n)).alias("mean_pct"),
        F.when(n > 1, F.rint(F.sqrt(F.greatest(variance, F.lit(0.0)))) / 100).alias("std_pct"),
        (F.col("_h_min") / 100).alias("min_pct"),
        (F.col("_h_max") / 100).alias("max_pct"),
    ]


def population_summary(long: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per (keys, population): mean count and mean, spread and range of percentages.

    avg_count averages the non-NULL counts, so a sample with a NULL total still
    adds its other counts; the percentage statistics skip NULL percentages.
    std_pct divides by n - 1 and is NULL below two values. Each statistic is
    rounded to two decimals, halves to even.
    """
    groups = [*keys, "population"]
    return long.groupBy(*groups).agg(*summary_aggregates()).select(*groups, *summary_columns())


def subset_mean(wide: DataFrame, population: str) -> DataFrame:
    """Exactly one row: the number of samples and the mean of a population's non-NULL counts."""
    return wide.agg(
        F.count("*").alias("sample_count"),
        *_exact_sum(F.col(population), "_s"),
        F.count(population).alias("_n"),
    ).select(
        F.col("sample_count").cast("long").alias("sample_count"),
        F.when(F.col("_n") > 0, ratio_round2(_total("_s"), F.col("_n"))).alias(f"avg_{population}"),
    )


def merged_summary_aggregates() -> list[Column]:
    """Merges partial rows of `summary_aggregates` exactly: sums add, extremes combine."""
    return [
        *[F.sum(c).alias(c) for name in ("_count_sum", "_h_sum", "_h_sq") for c in (name, f"{name}_rest")],
        F.sum("_count_n").alias("_count_n"),
        F.sum("_h_n").alias("_h_n"),
        F.min("_h_min").alias("_h_min"),
        F.max("_h_max").alias("_h_max"),
    ]


def summary_cube(long: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Population summaries for every selection of exact values or "All" over `attributes`.

    The rows are first reduced to one partial row per exact combination and
    population (the only pass over the data); the selections with "All" are
    then merged from those few partial rows with grouping sets, so the data is
    never expanded. `all_mask` marks the attributes taken as "All": bit
    2^(k-1-i) for the i-th of k attributes, so 0 is an exact combination.
    A NULL attribute value is a group of its own where the bit is not set.
    """
    attributes = list(attributes)
    partial = long.groupBy(*attributes, "population").agg(F.count("*").alias("_samples"), *summary_aggregates())
    sets = [
        [a for i, a in enumerate(attributes) if not mask >> (len(attributes) - 1 - i) & 1] + ["population"]
        for mask in range(2 ** len(attributes))
    ]
    mask = sum(
        (F.grouping(a).cast("long") * F.lit(2 ** (len(attributes) - 1 - i)) for i, a in enumerate(attributes)),
        F.lit(0).cast("long"),
    )
    merged = partial.groupingSets(sets, *attributes, "population").agg(
        mask.alias("all_mask"), F.sum("_samples").alias("n_samples"), *merged_summary_aggregates()
    )
    return merged.select(
        "all_mask", *attributes, "population", F.col("n_samples").cast("long").alias("n_samples"), *summary_columns()
    )
