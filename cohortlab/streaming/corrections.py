"""A streaming load that corrects itself when a late file holds the row that should have won.

Among the rows of an id the first in arrival order wins. A stream sees late
files last, so the row that it kept may turn out to be the wrong one. Here each row
that the stream keeps for a new sample, subject or study goes to a log, with
the row that it replaces if there was one. The first row per id in the log, in
arrival order, is what the stream holds, and in the end what one batch load
over all the files would have stored. Micro-batches look it up there by a join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortlab.operators.validate import quarantine
from cohortlab.schema import TABLE_KEYS, TABLE_SCHEMAS
from cohortlab.sources import landed as landed_rows
from cohortlab.sources.model import TABLES, Model, append_missing, has_output
from cohortlab.streaming.stream_load import landing_stream

# The landed field behind each column that is named otherwise in the model.
_LANDED_NAMES = {"project_name": "project", "subject_name": "subject", "sample_name": "sample"}

# Times are whole microseconds; `content` is the row's other columns as JSON.
ROW = "reached_at bigint, received_at bigint, source_file string, line_no bigint, content string"
LOG = f"entity string, id bigint, {ROW}, old_file string, old_line bigint, is_correction boolean"
_ORDER = ["reached_at", "received_at", "source_file", "line_no"]


def content_fields(table: str) -> list[str]:
    return [f for f in TABLE_SCHEMAS[table].names if f != TABLE_KEYS[table]]


def entity_rows(landed: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Each valid landed row of a file that reached the stream, once as a sample, a subject and a project."""
    prepared = landed_rows.prepared_rows(landed)
    valid = prepared.where(landed_rows.valid_only(prepared)).join(arrivals.select("source_file", "reached_at"), "source_file")
    entities = [
        F.struct(
            F.lit(table).alias("entity"),
            F.col(TABLE_KEYS[table]).alias("id"),
            F.to_json(F.struct(*[F.col(_LANDED_NAMES.get(f, f)).alias(f) for f in content_fields(table)]), {"ignoreNullFields": "false"}).alias("content"),
        )
        for table in TABLES
    ]
    times = [F.unix_micros(c).alias(c) for c in ("reached_at", "received_at")]
    return valid.select(*times, "source_file", "line_no", F.inline(F.array(*entities))).select("entity", "id", *_ORDER, "content")


def newly_kept(rows: DataFrame, log: DataFrame) -> DataFrame:
    """The rows that precede, in arrival order, all that reached the stream before them, each with the one it replaces.

    Rows that reached the stream together count as one, the first of them.
    """
    row = F.struct(F.struct("received_at", "source_file", "line_no").alias("place"), "content").alias("row")
    taken = rows.groupBy("entity", "id", "reached_at").agg(F.min(row).alias("row"))
    held = log.groupBy("entity", "id").agg(F.min(row).alias("held"))
    before = Window.partitionBy("entity", "id").orderBy("reached_at").rowsBetween(Window.unboundedPreceding, -1)
    both = taken.join(held, ["entity", "id"], "left").withColumn("old", F.least(F.min("row").over(before), "held"))
    return both.where("old IS NULL OR row.place < old.place").select(
        "entity",
        "id",
        "reached_at",
        "row.place.*",
        "row.content",
        F.col("old.place.source_file").alias("old_file"),
        F.col("old.place.line_no").alias("old_line"),
        F.coalesce(F.col("row.content") != F.col("old.content"), F.lit(False)).alias("is_correction"),
    )


def start_correcting_load(
    spark: SparkSession,
    landing: str,
    arrivals: DataFrame,
    stored: Model,
    root: str,
    max_files_per_trigger: int = 4,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Takes up all Parquet landing files under `landing`, oldest first, then stops; a later start goes on from there.

    `arrivals` says when each source file reached the stream (source_file,
    reached_at); rows of files that it lacks take no part. What reached the
    stream together must lie in one landing file. Ids that `stored` holds are
    left as they are. Micro-batches are limited as in `landing_stream`. Under `root` come the log, the rows set aside and the
    checkpoint. Both are exact after any stop: a micro-batch that runs again adds what is missing of its own rows.
    """
    known = reduce(DataFrame.union, [stored.table(t).select(F.lit(t).alias("entity"), F.col(TABLE_KEYS[t]).alias("id")) for t in TABLES])
    if not has_output(spark, f"{root}/log"):
        spark.createDataFrame([], LOG).write.mode("append").parquet(f"{root}/log/epoch=-1")

    def take_up(files: DataFrame, epoch_id: int) -> None:
        rows = entity_rows(files, arrivals).join(known, ["entity", "id"], "left_anti")
        log = files.sparkSession.read.schema(f"{LOG}, epoch bigint").parquet(f"{root}/log").where(F.col("epoch") < epoch_id)
        append_missing(newly_kept(rows, log), f"{root}/log/epoch={epoch_id}")
        append_missing(quarantine(files.join(arrivals.select("source_file"), "source_file", "left_semi")), f"{root}/quarantine/epoch={epoch_id}")

    files = landing_stream(spark, landing, max_files_per_trigger, max_bytes_per_trigger)
    return files.writeStream.foreachBatch(take_up).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()


def read_log(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The log of one table, its columns typed as in the model."""
    content = F.from_json("content", ", ".join(f"{f} {TABLE_SCHEMAS[table][f].dataType.simpleString()}" for f in content_fields(table)))
    rows = spark.read.schema(LOG).parquet(f"{root}/log").where(F.col("entity") == table).withColumn("content", content)
    times = [F.timestamp_micros(c).alias(c) for c in ("reached_at", "received_at")]
    return rows.select(*times, "source_file", "line_no", "old_file", "old_line", "is_correction", F.col("id").alias(TABLE_KEYS[table]), "content.*")


def corrections(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Kept rows that were replaced by one with other contents: the place of both, and the new row."""
    place = ["reached_at", "source_file", "line_no", "old_file", "old_line"]
    return read_log(spark, root, table).where("is_correction").select(*place, *[f.name for f in TABLE_SCHEMAS[table]])


def corrected_table(spark: SparkSession, root: str, stored: Model, table: str) -> DataFrame:
    """The stored rows and those the stream added, all corrections applied."""
    names, key = TABLE_SCHEMAS[table].names, TABLE_KEYS[table]
    row = F.struct("received_at", "source_file", "line_no", *content_fields(table))
    added = read_log(spark, root, table).groupBy(key).agg(F.min(row).alias("row")).select(key, "row.*").select(*names)
    return stored.table(table).select(*names).unionByName(added)
