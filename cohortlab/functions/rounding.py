"""Rounding to two decimals, halves to even, as the published tables do.

`round(x, 2)` in Spark rounds halves up and `bround` works on the decimal
text, and both disagree with scaling the double by 100 and rounding to the
nearest even integer. `rint(x * 100) / 100` matches it exactly.

Percentages are whole hundredths after rounding, so statistics over them are
computed on integer hundredths: sums of integers do not depend on the order in
which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlab.functions.text import as_column


def round2(x: Column | str) -> Column:
    """x rounded to two decimals, halves to even."""
    return F.rint(as_column(x) * 100) / 100


def hundredths(x: Column | str) -> Column:
    """A value already rounded to two decimals, as a whole number of hundredths.

    It stays a double, so that very large values fit too.
    """
    return F.rint(as_column(x) * 100)


def percentage(count: Column | str, total: Column | str) -> Column:
    """count as a percentage of total, rounded; NULL for a NULL or zero total."""
    return round2(F.try_divide(as_column(count) * F.lit(100.0), as_column(total)))


def ratio_round2(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded to two decimals, halves to even.

    The numerator must be exact (an integer-valued double or a decimal), so
    an exact tie stays a tie after the single correctly rounded division.
    """
    return F.rint(numerator.cast("double") * 100 / denominator.cast("double")) / 100


def hundredths_ratio_round2(sum_hundredths: Column, n: Column) -> Column:
    """Mean of whole hundredths, returned in units, rounded to two decimals."""
    return F.rint(sum_hundredths.cast("double") / n.cast("double")) / 100
