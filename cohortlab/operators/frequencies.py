"""Relative frequencies of the cell populations, paging and row counts.

The wide table has one row per sample with its five counts and their total;
`to_long` unpivots it to one row per (sample, population), keeping NULL
counts; `with_percentage` adds each count's share of the total. The unpivot
is an Expand inside the same stage, so no shuffle is added.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.rounding import percentage
from cohortlab.schema import FREQUENCY_COLUMNS, POPULATIONS

WIDE_COLUMNS: tuple[str, ...] = ("sample", "total_count") + POPULATIONS

# Display order of the frequency table: numeric sample id, then population name.
DISPLAY_ORDER: tuple[str, ...] = ("sample", "population")

DEFAULT_PAGE_SIZE = 100

# Sample ids are counted in ranges of 2^RANGE_BITS.
RANGE_BITS = 12


def with_total(df: DataFrame, populations: Sequence[str] = POPULATIONS) -> DataFrame:
    """Adds total_count, the sum of the counts; NULL when any count is NULL."""
    return df.withColumn("total_count", reduce(add, [F.col(p) for p in populations]))


def to_long(wide: DataFrame, ids: Sequence[str], populations: Sequence[str] = POPULATIONS) -> DataFrame:
    """One row per (row of `wide`, population) with its count; NULL counts kept."""
    return wide.unpivot(list(ids), list(populations), "population", "count")


def with_percentage(long: DataFrame) -> DataFrame:
    """Adds percentage = count * 100 / total_count, rounded to two decimals, halves to even."""
    return long.withColumn("percentage", percentage(F.col("count"), F.col("total_count")))


def frequencies(wide: DataFrame, context: Sequence[str] = ()) -> DataFrame:
    """Frequency rows of a wide table that has `sample`, the counts and `total_count`.

    `context` names extra per-sample columns carried into every row.
    """
    long = to_long(wide, ["sample", "total_count", *context])
    return with_percentage(long).select(*FREQUENCY_COLUMNS, *context)


def page(long: DataFrame, number: int, size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Page `number` (1-based) of the table in display order, with 1-based row numbers.

    Planned as a top-k (`TakeOrderedAndProject` with an offset), so each task
    keeps at most number * size rows and no global sort is needed.
    """
    return _numbered(long, (number - 1) * size, size, 0)


def _numbered(long: DataFrame, skip: int, size: int, before: int) -> DataFrame:
    """The `size` rows after the first `skip`, numbered as if `before` more rows stood before the table."""
    rows = long.orderBy(*DISPLAY_ORDER).offset(skip).limit(size)
    # The numbering window sees at most `size` rows.
    numbered = rows.withColumn("row_number", F.row_number().over(Window.orderBy(*DISPLAY_ORDER)) + F.lit(before + skip))
    return numbered.select(F.col("row_number").cast("long").alias("row_number"), *FREQUENCY_COLUMNS)


def rank_index(long: DataFrame) -> DataFrame:
    """Per range of 2^RANGE_BITS sample ids: its number, its rows, and how many rows stand before it in display order.

    One task adds up the ranges in order; each is one row, whatever it holds.
    """
    ranges = long.groupBy(F.shiftright("sample", RANGE_BITS).alias("id_range")).agg(F.count("*").alias("rows"))
    earlier = Window.orderBy("id_range").rowsBetween(Window.unboundedPreceding, -1)
    return ranges.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).cast("long"))


def indexed_page(long: DataFrame, index: DataFrame, number: int, size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """The same rows as `page`, from the ranges of sample ids that hold them alone.

    `index` is the table's stored `rank_index`. The condition on `sample`
    reaches the scan, so in a table sorted by sample any page costs the same.
    """
    first = (number - 1) * size
    met = index.where((F.col("before") < first + size) & (F.col("before") + F.col("rows") > first))
    found = met.agg(F.min("id_range").alias("low"), F.max("id_range").alias("high"), F.min("before").alias("before")).first()
    if found["low"] is None:
        return _numbered(long.limit(0), 0, size, 0)
    inside = F.col("sample").between(found["low"] << RANGE_BITS, ((found["high"] + 1) << RANGE_BITS) - 1)
    return _numbered(long.where(inside), first - found["before"], size, found["before"])


def page_after(long: DataFrame, after: tuple[int, str] | None = None, size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """The `size` rows that follow the key `after` = (sample, population) in display order.

    Browsing page by page from the previous page's last key keeps each task's
    top-k at `size` rows however deep the page, and the condition on `sample`
    reaches the samples scan as a pushed filter.
    """
    rows = long
    if after is not None:
        sample, population = after
        rows = rows.where(
            (F.col("sample") > F.lit(sample))
            | ((F.col("sample") == F.lit(sample)) & (F.col("population") > F.lit(population)))
        )
    return rows.orderBy(*DISPLAY_ORDER).limit(size).select(*FREQUENCY_COLUMNS)


def page_info(long: DataFrame, number: int, size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One row of paging figures: rows, page size, pages, page and its row range."""
    rows = F.col("row_count")
    return long.agg(F.count("*").alias("row_count")).select(
        rows.cast("long").alias("row_count"),
        F.lit(size).cast("long").alias("page_size"),
        F.greatest(F.lit(1), F.ceil(rows / F.lit(size))).cast("long").alias("total_pages"),
        F.lit(number).cast("long").alias("page"),
        F.lit((number - 1) * size + 1).cast("long").alias("first_row"),
        F.least(F.lit(number * size), rows).cast("long").alias("last_row"),
    )
