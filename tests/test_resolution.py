"""First-row resolution against a brute-force minimum, under any partitioning.

Rows are generated: made-up files, lines, names and counts, with repeated
lines and other names of the same id.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlab.operators import resolve
from cohortlab.schema import LANDED
from cohortlab.sources import landed as landed_rows

_line = st.tuples(
    st.integers(min_value=0, max_value=3),  # file
    st.integers(min_value=2, max_value=6),  # line
    st.sampled_from(["prj1", "prj01", "prj2", "PRJ3"]),
    st.sampled_from(["sbj1", "sbj001", "sbj2", "sbjX"]),
    st.sampled_from(["sample1", "sample001", "sample2", "sample3", ""]),
    st.sampled_from(["10", "10.0", "bad", "NA", " 7"]),  # the keys of COUNTS
)


def _rows(lines):
    seen = {}
    for file, line, project, subject, sample, count in lines:
        # A file and line identify one landed line; repeats of it are copies.
        seen.setdefault((file, line), (project, subject, sample, count))
    out = []
    for (file, line), (project, subject, sample, count) in seen.items():
        at = dt.datetime(2025, 1, 1 + file, 8, 0, 0)
        row = (f"f{file}.csv", line, at, None, project, subject, "melanoma", "60", "M", "miraclib", "yes", sample,
               "PBMC", "0", count, "1", "1", "1", "1", None)
        out.append(row)
    # Each line also lands twice.
    return out + out


def _expected(rows):
    valid = {}
    for r in rows:
        ids = [_id(r[4], "prj"), _id(r[5], "sbj"), _id(r[11], "sample")]
        if None in ids:
            continue
        key = (r[2], r[0], r[1])
        sample_id = ids[2]
        if sample_id not in valid or key < valid[sample_id][0]:
            valid[sample_id] = (key, r[11], ids[1], COUNTS[r[14]])
    return {k: (v[1], v[2], v[3]) for k, v in valid.items()}


def _id(name, prefix):
    rest = name.replace(prefix, "").strip()
    body = rest[1:] if rest[:1] in "+-" else rest
    return int(rest) if body.isdigit() and body.isascii() else None


# The generated count texts and the numbers they load as.
COUNTS = {"10": 10.0, "10.0": 10.0, "bad": None, "NA": None, " 7": 7.0}


@settings(max_examples=12, deadline=None)
@given(st.lists(_line, min_size=1, max_size=25), st.integers(min_value=1, max_value=7))
def test_first_sample_rows_match_brute_force(spark, lines, partitions):
    rows = _rows(lines)
    landed = spark.createDataFrame(rows, LANDED).repartition(partitions)
    prepared = landed_rows.prepared_rows(landed)
    samples = resolve.build_samples(prepared.where(landed_rows.valid_only(prepared)))
    got = {r.sample_id: (r.sample_name, r.subject_id, r.b_cell) for r in samples.collect()}
    assert got == _expected(rows)
