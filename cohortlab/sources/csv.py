"""Headed CSV files: exports of tables and landed lab files read by header name.

Spark's CSV reader binds columns by position and takes one header for all
files, but lab files list their columns in any order. `read_headed_csv`
therefore reads every record with the header kept as data and picks fields by
name through a join on the file path.

Quoted fields may hold commas, doubled quotes and line breaks. Where a record
starts thus depends on all quotes before it, and Spark's own reader gives a
whole file to one task. Here each task takes a split of a file and follows the
quotes in it twice, as if the split began outside a quoted field and as if it
began inside one. The few numbers that each split ends with then tell, file by
file, which of the two is true, and how many records came before.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.session import written_once

# Options that keep text exactly: RFC 4180 quoting with doubled quotes, no
# trimming, NULL as an empty field.
_CSV_OPTIONS: dict[str, str] = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}

# A text that no field holds. Read as NULL in place of the empty text, it keeps the two apart.
_NO_TEXT = "\u0001"

# A field, and a line that begins outside or inside a quoted field and ends outside. Quotes count only where a field starts with one.
_FIELD = r'(?:"(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+)'
_CLOSED = re.compile(f"{_FIELD}(?:,{_FIELD})*+", re.DOTALL)
_CLOSES = re.compile(f'(?:[^"]++|"")*+"[^,]*+(?:,{_FIELD})*+', re.DOTALL)

# What a line is: nothing, a whole record, or part of a record of several lines.
_NONE, _WHOLE, _MORE = 0, 1, 2


def write_csv(df: DataFrame, path: str, order_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """Writes a headed CSV output, globally ordered by `order_by` across its part files."""
    out = df.orderBy(*order_by) if order_by else df
    out.write.mode(mode).options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a headed CSV output written by `write_csv` back with its schema."""
    return spark.read.options(**_CSV_OPTIONS, nullValue=_NO_TEXT).schema(schema).csv(path)


def read_headed_csv(spark: SparkSession, paths: Sequence[str] | str, columns: Sequence[str]) -> DataFrame:
    """Reads headed CSV files by header name into string columns `columns`.

    Each file may order its columns differently and carry extra ones; a column
    a file lacks is NULL. An empty field reads as NULL. The result also has
    `_file` (the file's path), `_line` (the record's position in its file, the
    header being 1; a record spanning several lines counts once) and
    `_modified` (the file's modification time).
    """
    records = _records(spark, paths if isinstance(paths, str) else list(paths))
    # Stored, like the starts of splits below: Spark then sees that they are small and leaves the records where they are.
    names = written_once(records.where("_line = 1").select("_file", F.col("_record").alias("_header")), "csv-headers")
    commas = F.length("_header") - F.length(F.replace("_header", F.lit(",")))
    width = (names.agg(F.max(commas)).first()[0] or 0) + 1
    options = {k: v for k, v in _CSV_OPTIONS.items() if k not in ("header", "encoding")}

    def fields(record: str) -> Column:
        parsed = F.from_csv(record, ", ".join(f"_c{i} string" for i in range(width)), options)
        return F.array(*[parsed[f"_c{i}"] for i in range(width)])

    joined = records.where("_line > 1").select("_file", "_line", "_modified", fields("_record").alias("_fields"))
    joined = joined.join(names.select("_file", fields("_header").alias("_names")), "_file")
    picked = []
    for name in columns:
        position = F.array_position(F.col("_names"), F.lit(name))
        picked.append(F.when(position > 0, F.element_at(F.col("_fields"), position.cast("int"))).alias(name))
    return joined.select("_file", "_line", "_modified", *picked)


def _ends_inside(line: str, inside: bool) -> bool:
    """Whether a quoted field is open at the end of a line, given whether one was at its start."""
    if '"' not in line:
        return inside
    return not (_CLOSES if inside else _CLOSED).fullmatch(line)


def _follow_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line's part in the records of its split, should the split begin outside (0) or inside (1) a quoted field."""
    split, inside, started, n = None, [False, True], [0, 0], 0
    for batch in batches:
        out: dict[str, list] = {"_n": [], **{f"{name}{start}": [] for start in (0, 1) for name in ("_part", "_started", "_inside")}}
        for file, block, line in zip(*(batch[c].to_pylist() for c in ("_file", "_block", "value")), strict=True):
            if (file, block) != split:
                split, inside, started, n = (file, block), [False, True], [0, 0], 0
            out["_n"].append(n)
            n += 1
            for start in (0, 1):
                begins, blank = not inside[start], line in ("", "\r")
                inside[start] = _ends_inside(line, inside[start])
                started[start] += begins and not blank
                part = _MORE if not begins or inside[start] else _NONE if blank else _WHOLE
                for name, value in (("_part", part), ("_started", started[start]), ("_inside", inside[start])):
                    out[f"{name}{start}"].append(value)
        types = {"_n": pa.int64(), "_part": pa.int32(), "_started": pa.int64(), "_inside": pa.bool_()}
        for name, values in out.items():
            batch = batch.append_column(name, pa.array(values, types[name.rstrip("01")]))
        yield batch


def _records(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """All records that are not empty, as text: _file, _modified, _line (from 1) and _record."""
    source = spark.read.text(paths, lineSep="\n").select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_modification_time").alias("_modified"),
        F.col("_metadata.file_block_start").alias("_block"),
        "value",
    )
    followed = ", ".join(f"_part{s} int, _started{s} bigint, _inside{s} boolean" for s in (0, 1))
    # Stored, as a second scan may split the files elsewhere.
    lines = written_once(source.mapInArrow(_follow_quotes, f"_file string, _modified timestamp, _block bigint, value string, _n bigint, {followed}"), "csv-lines")

    ends = F.max_by(F.struct("_inside0", "_started0", "_inside1", "_started1"), "_n")
    splits = lines.groupBy("_file", "_block").agg(ends.alias("end")).groupBy("_file").agg(F.array_sort(F.collect_list(F.struct("_block", "end"))).alias("splits"))

    def take(state: Column, split: Column) -> Column:
        end, before = split["end"], F.struct(split["_block"].alias("_block"), state["inside"].alias("inside"), state["before"].alias("before"))
        return F.struct(
            F.when(state["inside"], end["_inside1"]).otherwise(end["_inside0"]).alias("inside"),
            (state["before"] + F.when(state["inside"], end["_started1"]).otherwise(end["_started0"])).alias("before"),
            F.concat(state["starts"], F.array(before)).alias("starts"),
        )

    nothing = F.array().cast("array<struct<_block: bigint, inside: boolean, before: bigint>>")
    begin = F.struct(F.lit(False).alias("inside"), F.lit(0).cast("long").alias("before"), nothing.alias("starts"))
    starts = written_once(splits.select("_file", F.inline(F.aggregate("splits", begin, take, lambda state: state["starts"]))), "csv-starts")

    true_one = lambda name: F.when(F.col("inside"), F.col(f"{name}1")).otherwise(F.col(f"{name}0"))
    placed = lines.join(starts, ["_file", "_block"]).select(
        "_file", "_modified", "_block", "_n", "value", true_one("_part").alias("_part"), (F.col("before") + true_one("_started")).alias("_line")
    )
    parts = F.array_sort(F.collect_list(F.struct("_block", "_n", "value")))
    longer = placed.where(F.col("_part") == _MORE).groupBy("_file", "_modified", "_line").agg(F.array_join(parts["value"], "\n").alias("value"))
    whole = placed.where(F.col("_part") == _WHOLE).select("_file", "_modified", "_line", "value")
    return whole.unionByName(longer).select("_file", "_modified", "_line", F.regexp_replace("value", "\r$", "").alias("_record"))
