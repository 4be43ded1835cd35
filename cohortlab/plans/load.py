"""The load job: land count rows into the stored model, insert-if-absent.

Steps, in order:

1. Type the landed rows and derive their ids (columns picked by name).
2. Set rows with an underivable id aside in a quarantine output, before any
   model write.
3. Resolve repeats and conflicts: per id, the first valid row in arrival
   order wins whole.
4. Append to projects, then subjects, then samples only the rows whose id is
   not stored yet (a left anti join on the key). Stored rows never change.
5. Optionally write headed CSV copies of the three tables (in a new folder
   per load) and append the frequency rows of samples that became analysable.

Restarts: every append is computed as "resolved rows minus stored ids", and
Spark commits a write's files only when its tasks finish, so a stopped load
leaves whole part files at most. Running the load again appends exactly the
rows still missing, and a third run appends nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import resolve, validate
from cohortlab.operators.frequencies import frequencies, with_total
from cohortlab.plans.ingest import BUILD_PROJECTS_SQL, BUILD_SAMPLES_SQL, BUILD_SUBJECTS_SQL
from cohortlab.plans.sqlparts import RANKED_VALID, TYPED_ROWS
from cohortlab.schema import FREQUENCIES, POPULATIONS, SAMPLES, TABLE_KEYS
from cohortlab.session import kept_for_now, run_dir
from cohortlab.sources import landed as landed_rows
from cohortlab.sources.csv import read_csv, write_csv
from cohortlab.sources.key_ranges import read_holding
from cohortlab.sources.model import TABLES, Model, ModelStore, conform, read_model, append_missing

_BUILDERS = {
    "projects": resolve.build_projects,
    "subjects": resolve.build_subjects,
    "samples": resolve.build_samples,
}

# Columns compared between a stored sample and its first landed row.
SAMPLE_VALUE_COLUMNS: tuple[str, ...] = (
    "subject_id",
    "sample_name",
    "sample_type",
    "time_from_treatment_start",
) + POPULATIONS


@dataclass(frozen=True)
class LoadOutputs:
    """Where a load writes besides the store.

    `quarantine` receives the set-aside rows that it does not hold yet: loads
    may share a folder, and a rerun of a stopped load completes it. Each load writes its CSV copies under a new
    folder `<csv_dir>/load-<id>`, so no earlier copy is replaced;
    `frequencies` is an append-only frequency table.
    """

    quarantine: str
    csv_dir: str | None = None
    frequencies: str | None = None


def keys_present(large: DataFrame, small: DataFrame, key: str) -> DataFrame:
    """The keys of `small` that also occur in `large`.

    `large` (a stored table) is only probed: the join builds its hash table
    from the small side (a load's batch), so the stored key column is
    scanned in place rather than shuffled or broadcast. The batch is read
    twice, for its keys and for its rows; it is small next to the store, and
    `load_landed` reads it from a written copy.
    """
    return large.select(key).join(small.select(key).distinct(), key, "left_semi")


def new_rows(valid: DataFrame, stored: DataFrame, table: str) -> DataFrame:
    """Resolved rows of `table` whose key is not stored yet."""
    key = TABLE_KEYS[table]
    built = _BUILDERS[table](valid)
    return built.join(keys_present(stored, built, key), key, "left_anti")


def export_model_csv_files(model: Model, csv_dir: str) -> None:
    """Writes each table, all columns, to `<csv_dir>/<table>` as headed CSV ordered by its id."""
    for table in TABLES:
        write_csv(conform(model.table(table), table), f"{csv_dir.rstrip('/')}/{table}", order_by=[TABLE_KEYS[table]])


def append_new_frequencies(spark: SparkSession, model: Model, valid: DataFrame, path: str) -> None:
    """Appends the frequency rows of samples that a load made analysable and that have none yet.

    `valid` are the load's rows, which `model` holds by now. A sample becomes
    analysable when it or its subject is stored, and either way the load has a
    row of its subject. So candidates are the stored samples of the load's
    subjects; they are found once, and the stored tables are only probed.
    """
    subjects = keys_present(model.subjects, valid, "subject_id")
    candidates = model.samples.join(subjects, "subject_id", "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # All rows of a sample are written together, so those of one population tell which samples have theirs.
        table = spark.read.schema(FREQUENCIES).parquet(path).where(F.col("population") == POPULATIONS[0])
        present = keys_present(table.select(F.col("sample").alias("sample_id")), candidates, "sample_id")
        fresh = candidates.join(present, "sample_id", "left_anti")
        frequencies(with_total(fresh.withColumnRenamed("sample_id", "sample"))).write.mode("append").parquet(path)
    finally:
        candidates.unpersist()


def load_landed(
    spark: SparkSession,
    landed: DataFrame,
    store: ModelStore,
    outputs: LoadOutputs,
    tables: Sequence[str] = TABLES,
) -> None:
    """Loads landed rows into `store`: quarantine first, then parents before children."""
    with kept_for_now(landed_rows.identified_rows(landed), "landed-rows") as prepared:
        append_missing(validate.set_aside(prepared), outputs.quarantine)
        valid = prepared.where(landed_rows.valid_only(prepared))
        for table in TABLES:
            if table in tables:
                store.append(table, new_rows(valid, read_holding(store, table, valid), table))
        model = store.model()
        if outputs.frequencies:
            append_new_frequencies(spark, model, valid, outputs.frequencies)
    if outputs.csv_dir:
        export_model_csv_files(model, f"{outputs.csv_dir.rstrip('/')}/load-{uuid.uuid4().hex}")


def landed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_rows.read_landed(spark, f"{data_dir.rstrip('/')}/cell_count_rows.parquet")


def loaded_store(spark: SparkSession, data_dir: str, with_csv: bool = True) -> ModelStore:
    """Runs the load of a data folder's landed rows over its stored tables, in a new store."""
    root = run_dir(spark, "load")
    store = ModelStore.over_tables(spark, f"{root}/model", data_dir)
    store.ensure()
    outputs = LoadOutputs(quarantine=f"{root}/quarantine", csv_dir=f"{root}/csv" if with_csv else None)
    load_landed(spark, landed_table(spark, data_dir), store, outputs)
    return store


def load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The samples table after loading the landed rows: stored rows plus new ids."""
    return loaded_store(spark, data_dir).read("samples")


def load_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subjects table after the load: stored subjects plus subjects first seen."""
    return loaded_store(spark, data_dir, with_csv=False).read("subjects")


def load_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The projects table after the load: stored projects plus studies first seen."""
    return loaded_store(spark, data_dir, with_csv=False).read("projects")


def valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = landed_rows.identified_rows(landed_table(spark, data_dir))
    return rows.where(landed_rows.valid_only(rows))


def new_samples_appended(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows a load appends to samples: resolved landed samples whose id is not stored."""
    stored = read_model(spark, data_dir).samples
    return new_rows(valid_rows(spark, data_dir), stored, "samples")


def ignored_incoming_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored samples whose first landed row differs, with the differing column names."""
    stored = read_model(spark, data_dir).samples
    incoming = resolve.build_samples(valid_rows(spark, data_dir))
    s = stored.alias("s")
    i = incoming.alias("i")
    differing = [
        F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"i.{c}")), F.lit(c)) for c in sorted(SAMPLE_VALUE_COLUMNS)
    ]
    changed = F.filter(F.array(*differing), lambda c: c.isNotNull())
    return (
        s.join(i, F.col("s.sample_id") == F.col("i.sample_id"))
        .select(F.col("s.sample_id").alias("sample_id"), changed.alias("changed"))
        .where(F.size("changed") > 0)
    )


def file_summary(landed: DataFrame, stored_samples: DataFrame) -> DataFrame:
    """Per landed file: its rows, repeated lines, quarantined rows and the samples it adds.

    A sample is added by the file holding its first valid row, when its id is
    not stored yet. Every count is an aggregate that combines map-side, so a
    file holding a large share of all rows is no harder than a small one. The
    landing is read twice: per-row counts by file, then the first row of each
    sample.
    """
    prepared = landed_rows.identified_rows(landed)
    invalid = ~landed_rows.valid_only(prepared)
    per_file = prepared.groupBy("source_file").agg(
        F.min("received_at").alias("received_at"),
        F.count("*").alias("rows"),
        F.count_distinct("line_no").alias("_lines"),
        F.sum(F.when(invalid, 1).otherwise(0)).alias("quarantined_rows"),
    )
    valid = prepared.where(landed_rows.valid_only(prepared))
    added = (
        resolve.first_sample_rows(valid)
        .select("sample_id", "source_file")
        .join(stored_samples.select("sample_id"), "sample_id", "left_anti")
        .groupBy("source_file")
        .agg(F.count("*").alias("new_samples"))
    )
    return per_file.join(added, "source_file", "left").select(
        "source_file",
        "received_at",
        F.col("rows").cast("long").alias("rows"),
        (F.col("rows") - F.col("_lines")).cast("long").alias("repeated_rows"),
        F.col("quarantined_rows").cast("long").alias("quarantined_rows"),
        F.coalesce(F.col("new_samples"), F.lit(0)).cast("long").alias("new_samples"),
    )


def landed_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load monitoring per landed file: rows, repeated lines, quarantined rows, new samples."""
    return file_summary(landed_table(spark, data_dir), read_model(spark, data_dir).samples)


def export_model_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dumps the stored tables to headed CSV; returns the samples file read back."""
    csv_dir = f"{run_dir(spark, 'model-csv')}"
    export_model_csv_files(read_model(spark, data_dir), csv_dir)
    return read_csv(spark, f"{csv_dir}/samples", SAMPLES)


def _load_sql(table: str, build_sql: str) -> str:
    key = TABLE_KEYS[table]
    return f"""
SELECT * FROM {table}
UNION ALL
SELECT * FROM ({build_sql}) b WHERE b.{key} NOT IN (SELECT {key} FROM {table})
"""


LOAD_SAMPLES_SQL = _load_sql("samples", BUILD_SAMPLES_SQL)
LOAD_SUBJECTS_SQL = _load_sql("subjects", BUILD_SUBJECTS_SQL)
LOAD_PROJECTS_SQL = _load_sql("projects", BUILD_PROJECTS_SQL)

NEW_SAMPLES_APPENDED_SQL = f"""
SELECT * FROM ({BUILD_SAMPLES_SQL}) b WHERE b.sample_id NOT IN (SELECT sample_id FROM samples)
"""

_DIFFERS = ", ".join(
    f"CASE WHEN s.{c} IS DISTINCT FROM i.{c} THEN '{c}' END" for c in sorted(SAMPLE_VALUE_COLUMNS)
)

IGNORED_INCOMING_CHANGES_SQL = f"""
SELECT * FROM (
  SELECT s.sample_id, list_sort(list_filter([{_DIFFERS}], lambda x: x IS NOT NULL)) AS changed
  FROM samples s JOIN ({BUILD_SAMPLES_SQL}) i ON s.sample_id = i.sample_id
) d WHERE len(changed) > 0
"""

EXPORT_MODEL_CSV_SQL = "SELECT * FROM samples"

LANDED_FILE_SUMMARY_SQL = f"""
WITH t AS ({TYPED_ROWS}),
f AS (
  SELECT source_file, min(received_at) AS received_at, CAST(count(*) AS BIGINT) AS rows,
         CAST(count(*) - count(DISTINCT line_no) AS BIGINT) AS repeated_rows,
         CAST(count(*) FILTER (WHERE project_id IS NULL OR subject_id IS NULL OR sample_id IS NULL) AS BIGINT)
           AS quarantined_rows
  FROM t GROUP BY source_file
),
n AS (
  SELECT source_file, count(*) AS new_samples FROM ({RANKED_VALID}) r
  WHERE sample_rank = 1 AND sample_id NOT IN (SELECT sample_id FROM samples)
  GROUP BY source_file
)
SELECT f.source_file, f.received_at, f.rows, f.repeated_rows, f.quarantined_rows,
       CAST(coalesce(n.new_samples, 0) AS BIGINT) AS new_samples
FROM f LEFT JOIN n ON f.source_file = n.source_file
"""
