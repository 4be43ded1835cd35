"""One large headed CSV file read by many tasks, against Python's own CSV reader. All fields are made up."""

from __future__ import annotations

import csv
import os
import random

import pytest
from pyspark.sql import functions as F

from cohortlab.session import local_path, run_dir
from cohortlab.sources import csv as csv_source

NAMES = ["sample", "note", "count", "empty"]
PIECES = ["plain", "a, b", 'say "x"', "first\nsecond", "\n\n", '"', ",\n\"\",", " padded ", "é日本", "", "x" * 300, "win\r\ndows"]


@pytest.fixture
def small_splits(spark):
    """Files are split every 2,000 bytes, so that records cross splits and whole splits lie in a quoted field."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def made_up_file(folder: str, name: str, line_end: str) -> list[list[str]]:
    draw = random.Random(name)
    rows = [[f"s{i}", "".join(draw.choices(PIECES, k=draw.randint(0, 3))), str(i), ""] for i in range(400)]
    rows[200][1] = "long\n" * 2000
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows([NAMES, *rows])
    return rows


def test_splits_of_a_file_give_its_records_in_order(spark, small_splits):
    folder = run_dir(spark, "split-csv")
    os.makedirs(local_path(folder))
    expected = {name: made_up_file(local_path(folder), name, end) for name, end in (("a.csv", "\n"), ("b.csv", "\r\n"))}
    assert spark.read.text(folder).select(F.spark_partition_id()).distinct().count() > 5
    found = csv_source.read_headed_csv(spark, folder, ["count", "note", "sample", "absent"]).collect()
    for name, rows in expected.items():
        own = sorted((r for r in found if r["_file"].endswith(name)), key=lambda r: r["_line"])
        assert [r["_line"] for r in own] == list(range(2, len(rows) + 2))
        assert [(r["sample"], r["note"] or "", r["count"], r["absent"]) for r in own] == [(s, n, c, None) for s, n, c, _ in rows]


@pytest.mark.parametrize(
    "line, outside, inside",
    [
        ("a,b", False, True),
        ('"a,b', True, False),
        ('"a ""b"" c",d', False, False),
        ('5" pipe,x', False, False),
        ('"a""', True, False),
        ('",x', True, False),
        ('"","",""', False, True),
        ('a,"b', True, False),
        ('x" , "y', False, False),
        ("", False, True),
    ],
)
def test_open_quotes(line, outside, inside):
    assert csv_source._ends_inside(line, False) is outside
    assert csv_source._ends_inside(line, True) is inside


def test_records_are_not_shuffled_to_their_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text('y,x\n4,"3\n3"\n')
    read = csv_source.read_headed_csv(spark, str(tmp_path / "*.csv"), ("x", "y"))
    assert "SortMergeJoin" not in read._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["x"], r["y"]) for r in read.collect()) == [("1", "2"), ("3\n3", "4")]
