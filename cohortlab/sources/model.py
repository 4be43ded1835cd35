"""The stored model: projects, subjects and samples as Parquet tables.

A `Model` holds the three tables as DataFrames. A `ModelStore` is where loads
add rows: each table is a folder of Parquet part files that only ever grows by
appending, optionally on top of a read-only snapshot (for example the tables a
previous system exported). Reading a table unions the snapshot and the
appended files, so a load never rewrites stored rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.schema import TABLE_KEYS, TABLE_SCHEMAS

TABLES: tuple[str, ...] = ("projects", "subjects", "samples")


@dataclass(frozen=True)
class Model:
    """The three stored tables."""

    projects: DataFrame
    subjects: DataFrame
    samples: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Selects and casts a table's columns by name, in schema order."""
    schema = TABLE_SCHEMAS[table]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, *paths: str, table: str) -> DataFrame:
    """Scans Parquet files of one table with its fixed schema."""
    return conform(spark.read.parquet(*paths), table)


def read_model(spark: SparkSession, data_dir: str) -> Model:
    """Reads the tables stored as `<data_dir>/<table>.parquet`."""
    return Model(
        *(read_table(spark, f"{data_dir.rstrip('/')}/{name}.parquet", table=name) for name in TABLES)
    )


def write_model(model: Model, out_dir: str, mode: str = "errorifexists") -> None:
    """Writes the three tables as Parquet folders `<out_dir>/<table>`, parents first.

    By default the folders must not exist yet: nothing already there is replaced.
    """
    for name in TABLES:
        conform(model.table(name), name).write.mode(mode).parquet(f"{out_dir.rstrip('/')}/{name}")


@dataclass(frozen=True)
class ModelStore:
    """Append-only table folders under `root`, over an optional read-only snapshot.

    `snapshot` maps a table name to the Parquet paths that hold its rows before
    the first load into this store. A `ranged` store keeps the range of ids in
    each file, and its loads open only files that can hold their ids; this pays
    once a table has many files.
    """

    spark: SparkSession
    root: str
    snapshot: dict[str, tuple[str, ...]] = field(default_factory=dict)
    ranged: bool = False

    @classmethod
    def over_tables(cls, spark: SparkSession, root: str, data_dir: str, ranged: bool = False) -> "ModelStore":
        """A store whose starting rows are the tables `<data_dir>/<table>.parquet`."""
        base = data_dir.rstrip("/")
        return cls(spark, root.rstrip("/"), {t: (f"{base}/{t}.parquet",) for t in TABLES}, ranged)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def ensure(self) -> None:
        """Creates any missing table folder, empty, so every table can be read before a load."""
        for table in TABLES:
            try:
                self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))
            except AnalysisException:
                self.spark.createDataFrame([], TABLE_SCHEMAS[table]).limit(0).write.mode("append").parquet(self.path(table))

    def read(self, table: str) -> DataFrame:
        paths = list(self.snapshot.get(table, ())) + [self.path(table)]
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(*paths)

    def model(self) -> Model:
        return Model(*(self.read(t) for t in TABLES))

    def append(self, table: str, rows: DataFrame) -> None:
        rows = conform(rows, table)
        if self.ranged:  # files of neighbouring ids, so that later loads meet few of them
            rows = rows.repartitionByRange(TABLE_KEYS[table])
        rows.write.mode("append").parquet(self.path(table))


def compact_store(store: ModelStore, new_root: str, rows_per_file: int = 5_000_000) -> ModelStore:
    """Writes the store's tables, snapshot and appended files alike, into fewer files under `new_root`.

    Every load and micro-batch appends part files, so a long-lived store
    gathers many small files. Compaction rewrites each table range-partitioned
    and sorted by its key, at most `rows_per_file` rows per file, and returns a
    store over the new root. The old folders are left in place for the
    operator to retire once readers have switched.
    """
    spark = store.spark
    compacted = ModelStore(spark, new_root.rstrip("/"), ranged=store.ranged)
    for table in TABLES:
        rows = store.read(table)
        key = TABLE_KEYS[table]
        (
            rows.repartitionByRange(key)
            .sortWithinPartitions(key)
            .write.mode("errorifexists")
            .option("maxRecordsPerFile", rows_per_file)
            .parquet(compacted.path(table))
        )
    return compacted


def save_bucketed_model(model: Model, database: str, buckets: int, location: str | None = None) -> None:
    """Publishes the model as catalog tables, subjects and samples bucketed by subject_id.

    Every analysis joins samples to subjects on subject_id. With both tables
    bucketed and sorted by that key into the same number of buckets, Spark
    joins them bucket by bucket with no shuffle and no sort; a reporting
    snapshot written once serves every report that follows. The studies table
    is small and is written as is. The tables must not exist yet; publish each
    snapshot under a new database name.
    """
    spark = model.samples.sparkSession
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    conform(model.projects, "projects").write.mode("errorifexists").saveAsTable(f"{database}.projects")
    for table in ("subjects", "samples"):
        (
            conform(model.table(table), table)
            .write.mode("errorifexists")
            .bucketBy(buckets, "subject_id")
            .sortBy("subject_id")
            .saveAsTable(f"{database}.{table}")
        )


def has_output(spark: SparkSession, path: str) -> bool:
    """True when `path` holds a committed Parquet output (data files or a schema)."""
    try:
        spark.read.parquet(path)
    except AnalysisException:
        return False
    return True


def append_missing(df: DataFrame, path: str) -> None:
    """Appends the rows that the output at `path` does not hold yet, each as often as it occurs.

    Several loads may share one output. A job that runs again after a stop,
    even one that came in the middle of a commit, adds exactly what is missing.
    """
    if has_output(df.sparkSession, path):
        df = df.exceptAll(df.sparkSession.read.schema(df.schema).parquet(path))
    df.write.mode("append").parquet(path)


def read_catalog_model(spark: SparkSession, database: str) -> Model:
    """The model from catalog tables, such as a bucketed snapshot."""
    return Model(*(spark.table(f"{database}.{name}") for name in TABLES))
