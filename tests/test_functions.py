"""Column expressions on small vectors, including odd texts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlab.functions import ids
from cohortlab.functions.rounding import percentage
from cohortlab.functions.text import MISSING_TOKENS, nullify_missing, to_double, to_whole


def _one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def test_missing_tokens_become_null_and_others_stay(spark):
    values = list(MISSING_TOKENS) + [None, "none", " NA", "Yes", "NA "]
    got = [r[0] for r in _one_column(spark, values).select(nullify_missing("s")).collect()]
    assert got[: len(MISSING_TOKENS) + 1] == [None] * (len(MISSING_TOKENS) + 1)
    assert got[len(MISSING_TOKENS) + 1 :] == ["none", " NA", "Yes", "NA "]


@pytest.mark.parametrize(
    "text, number",
    [
        ("57", 57.0),
        ("57.0", 57.0),
        (" 5420", 5420.0),
        ("1.2345e+04", 12345.0),
        ("-7", -7.0),
        (".5", 0.5),
        ("+3", 3.0),
        ("unknown", None),
        ("<10", None),
        ("1,234", None),
        ("inf", None),
        ("NaN", None),
        ("12O4", None),
        ("day 7", None),
        ("–", None),
        ("57.", 57.0),
        ("57.e1", 570.0),
        ("-3.", -3.0),
        (".", None),
        ("5.7.", None),
        ("1d", None),
        ("", None),
        (None, None),
    ],
)
def test_numbers(spark, text, number):
    got = _one_column(spark, [text]).select(to_double("s")).first()[0]
    assert got == number


@pytest.mark.parametrize("text, whole", [("57.0", 57), ("61.5", None), ("-7", -7), ("1.4e+01", 14), ("n.d.", None)])
def test_whole_numbers(spark, text, whole):
    assert _one_column(spark, [text]).select(to_whole("s")).first()[0] == whole


@pytest.mark.parametrize(
    "name, prefix, expected",
    [
        ("sbj007", "sbj", 7),
        ("sample1", "sample", 1),
        ("sample000000000000012", "sample", 12),
        ("12", "sbj", 12),
        ("sbj-12", "sbj", -12),
        ("SBJ12", "sbj", None),
        ("sbjX12", "sbj", None),
        ("subj12", "sbj", None),
        ("S-12", "sample", None),
        ("sample_x", "sample", None),
        ("prj 1x", "prj", None),
        ("prj", "prj", None),
        ("", "prj", None),
        ("NA", "prj", None),
        (None, "prj", None),
        ("sbj99999999999999999999", "sbj", None),
        ("prj07", "prj", 7),
        ("sbj+12", "sbj", 12),
        ("sbj\t7", "sbj", 7),
        ("sbjsbj3", "sbj", 3),
        ("sbj9223372036854775807", "sbj", 9223372036854775807),
        ("sbj9223372036854775808", "sbj", None),
        ("sbj\uff11\uff12", "sbj", None),  # full-width digits are not ASCII digits
    ],
)
def test_parse_id(spark, name, prefix, expected):
    assert _one_column(spark, [name]).select(ids.parse_id(F.col("s"), prefix)).first()[0] == expected


@pytest.mark.parametrize(
    "count, total, expected",
    [
        (1.0, 800.0, 0.12),  # 0.125 rounds to the even 0.12
        (203.0, 20000.0, 1.01),  # 1.015 is stored just below the half
        (3.0, 8.0, 37.5),
        (0.0, 0.0, None),
        (5.0, None, None),
        (None, 10.0, None),
        (1.0, 3.0, 33.33),
        (2.0, 3.0, 66.67),
    ],
)
def test_percentage_rounds_half_to_even(spark, count, total, expected):
    df = spark.createDataFrame([(count, total)], "c double, t double")
    assert df.select(percentage("c", "t")).first()[0] == expected
