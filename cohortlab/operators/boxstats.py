"""Box-plot statistics, outliers, median trends and their changes over time.

Quantiles follow Hazen's rule: quantile p of n sorted values sits at the
zero-based position h = n * p - 0.5, clamped to [0, n - 1], interpolating
between neighbours. Whiskers end at the furthest value within 1.5 IQR of the
box and never inside it; values beyond are outliers.

Exact quantiles need order statistics, which usually means gathering a group's
values in one task. Percentages are whole hundredths, so instead each group is
reduced map-side to a histogram of (hundredths, count) rows: a group holds at
most one row per distinct value (10,001 for percentages from 0 to 100) however
many samples it has, so a hot study costs no more than a small one. Running
counts over the histogram locate every order statistic. Only histogram rows
are shuffled: once to combine them, once more by group for the windows, which
then all share that partitioning.
All arithmetic is on hundredths, where interpolation at quarter positions and
the 1.5 IQR fences are exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.rounding import hundredths
from cohortlab.session import written_once

QUANTILES: tuple[tuple[str, float], ...] = (("q1", 0.25), ("median", 0.5), ("q3", 0.75))

BOX_COLUMNS: tuple[str, ...] = (
    "n",
    "q1",
    "median",
    "q3",
    "lower_whisker",
    "upper_whisker",
    "outlier_count",
)

# Whisker reach as a multiple of the interquartile range.
WHISKER_REACH = 1.5


def _present(keys: Sequence[str], value: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys], F.col(value).isNotNull())


def _hazen_position(n: Column, p: float) -> Column:
    return F.least(F.greatest(n * F.lit(p) - F.lit(0.5), F.lit(0.0)), (n - 1).cast("double"))


def box_stats_hundredths(
    long: DataFrame, keys: Sequence[str], value: str = "percentage", weight: str | None = None
) -> DataFrame:
    """Per group of `keys`: n and the box statistics in hundredths (suffix `_h`).

    `weight` names a column that says how many times a row's value counts.
    """
    keys = list(keys)
    hist = (
        long.where(_present(keys, value))
        .groupBy(*keys, hundredths(F.col(value)).alias("_v"))
        .agg((F.sum(weight) if weight else F.count("*")).alias("_c"))
    )
    group = Window.partitionBy(*keys)
    running = group.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_cum", F.sum("_c").over(running)).withColumn("_n", F.sum("_c").over(group))

    # Value at zero-based sorted position i: the least value whose running count exceeds i.
    def at_position(i: Column) -> Column:
        return F.min(F.when(F.col("_cum") > i, F.col("_v"))).over(group)

    for name, p in QUANTILES:
        pos = _hazen_position(F.col("_n"), p)
        lo, hi = F.floor(pos), F.ceil(pos)
        x_lo, x_hi = at_position(lo), at_position(hi)
        hist = hist.withColumn(f"{name}_h", x_lo + (pos - lo) * (x_hi - x_lo))

    iqr = F.col("q3_h") - F.col("q1_h")
    low_fence = F.col("q1_h") - F.lit(WHISKER_REACH) * iqr
    high_fence = F.col("q3_h") + F.lit(WHISKER_REACH) * iqr
    hist = hist.withColumn(
        "lower_whisker_h",
        F.least(F.col("q1_h"), F.min(F.when(F.col("_v") >= low_fence, F.col("_v"))).over(group)),
    ).withColumn(
        "upper_whisker_h",
        F.greatest(F.col("q3_h"), F.max(F.when(F.col("_v") <= high_fence, F.col("_v"))).over(group)),
    )
    outside = (F.col("_v") < F.col("lower_whisker_h")) | (F.col("_v") > F.col("upper_whisker_h"))
    hist = hist.withColumn("outlier_count", F.sum(F.when(outside, F.col("_c")).otherwise(F.lit(0))).over(group))
    # The row holding a group's largest value is unique: keep it as the group's row.
    return hist.where(F.col("_cum") == F.col("_n")).select(
        *keys,
        F.col("_n").cast("long").alias("n"),
        "q1_h",
        "median_h",
        "q3_h",
        "lower_whisker_h",
        "upper_whisker_h",
        F.col("outlier_count").cast("long").alias("outlier_count"),
    )


def box_stats(
    long: DataFrame, keys: Sequence[str], value: str = "percentage", weight: str | None = None
) -> DataFrame:
    """Per group of `keys` with a value: n, q1, median, q3, whiskers and outlier_count.

    Rows with a NULL value or grouping key are left out.
    """
    stats = box_stats_hundredths(long, keys, value, weight)
    return stats.select(
        *keys,
        "n",
        *[(F.col(f"{c}_h") / 100).alias(c) for c in ("q1", "median", "q3", "lower_whisker", "upper_whisker")],
        "outlier_count",
    )


def box_outliers(
    long: DataFrame, keys: Sequence[str], columns: Sequence[str], value: str = "percentage", stats: DataFrame | None = None
) -> DataFrame:
    """The rows outside their group's whiskers, with `columns`.

    `stats` are the groups' box statistics as a job has stored them; without
    them they are computed and stored first. They have one row per group, and
    Spark knows the size of a stored table, so the rows are joined where they
    are and not shuffled by their few, hot groups.
    """
    keys = list(keys)
    if stats is None:
        stats = written_once(box_stats(long, keys, value), "box-stats")
    return (
        long.where(_present(keys, value))
        .join(stats.select(*keys, "lower_whisker", "upper_whisker"), keys)
        .where((F.col(value) < F.col("lower_whisker")) | (F.col(value) > F.col("upper_whisker")))
        .select(*columns)
    )


def median_trend(long: DataFrame, keys: Sequence[str], time: str = "time_from_treatment_start") -> DataFrame:
    """Per (keys, time): n and the median value (the mean of the middle two when n is even)."""
    stats = box_stats_hundredths(long, [*keys, time])
    return stats.select(*keys, time, "n", (F.col("median_h") / 100).alias("median"))


def trend_deltas(trend: DataFrame, keys: Sequence[str], time: str = "time_from_treatment_start") -> DataFrame:
    """Adds the change of the median since the previous present time point and since the first.

    A series has one row per time point, so each window partition is small.
    """
    series = Window.partitionBy(*keys).orderBy(time)
    median_h = F.rint(F.col("median") * 200)  # medians are whole half-hundredths
    previous = F.lag(median_h).over(series)
    first = F.first(median_h).over(series.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return trend.select(
        "*",
        ((median_h - previous) / 200).alias("step"),
        ((median_h - first) / 200).alias("since_first"),
    )


def approx_quartiles(long: DataFrame, keys: Sequence[str], value: str = "percentage", accuracy: int = 10000) -> DataFrame:
    """Per group: exact n and approximate q1, median and q3 for very large groups.

    Uses Spark's mergeable quantile sketch (`percentile_approx`); its rank
    error is at most n / accuracy, and the three values never decrease.
    """
    keys = list(keys)
    return (
        long.where(_present(keys, value))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx(F.col(value), [0.25, 0.5, 0.75], accuracy).alias("_q"),
        )
        .select(*keys, F.col("n").cast("long").alias("n"), *[F.col("_q")[i].alias(c) for i, (c, _) in enumerate(QUANTILES)])
    )
