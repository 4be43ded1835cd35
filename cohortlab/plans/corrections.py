"""Jobs around rows that come late or again: applying corrections, and auditing late files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import boxstats, resolve
from cohortlab.operators.comparisons import rank_tests
from cohortlab.plans.distributions import TIME, TREND_KEYS, condition_points
from cohortlab.plans.frequency_reports import model_frequencies
from cohortlab.plans.load import SAMPLE_VALUE_COLUMNS, LoadOutputs, landed_table, load_landed, loaded_store, valid_rows
from cohortlab.schema import TABLE_KEYS
from cohortlab.session import run_dir, written_once
from cohortlab.sources.landed import ARRIVAL_ORDER
from cohortlab.sources.model import TABLES, Model, ModelStore, conform, read_model, write_model


def corrected(stored: DataFrame, latest: DataFrame, table: str) -> DataFrame:
    """The stored rows, each replaced whole by the latest landed row of its id, and the rows of new ids."""
    unchanged = stored.join(latest.select(TABLE_KEYS[table]), TABLE_KEYS[table], "left_anti")
    return conform(unchanged, table).unionByName(conform(latest, table))


def change_log(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Stored samples that a correction changes, with their `old` and `new` values."""
    old, new = (df.select("sample_id", F.struct(*SAMPLE_VALUE_COLUMNS).alias(n)) for df, n in ((stored, "old"), (latest, "new")))
    return old.join(new, "sample_id").where(~F.col("old").eqNullSafe(F.col("new")))


def corrected_model(spark: SparkSession, data_dir: str) -> Model:
    """The model after the latest valid landed row of each id has replaced what was stored.

    A new version of the model is written beside the old one, with the rows
    set aside, a log of changed samples, and the frequency table of the
    corrected model. Projects only gain rows. A second run changes nothing.
    """
    root = run_dir(spark, "corrections")
    store = ModelStore.over_tables(spark, f"{root}/loaded", data_dir)
    store.ensure()
    load_landed(spark, landed_table(spark, data_dir), store, LoadOutputs(quarantine=f"{root}/quarantine"), tables=("projects",))

    stored, valid = store.model(), valid_rows(spark, data_dir)
    subjects = written_once(resolve.build_subjects(valid, latest=True), "latest-subjects")
    samples = written_once(resolve.build_samples(valid, latest=True), "latest-samples")
    change_log(stored.samples, samples).write.parquet(f"{root}/change_log")
    model = Model(stored.projects, corrected(stored.subjects, subjects, "subjects"), corrected(stored.samples, samples, "samples"))
    write_model(model, f"{root}/model")
    result = ModelStore(spark, f"{root}/model").model()
    model_frequencies(result).write.parquet(f"{root}/frequencies")
    return result


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The samples of the corrected model."""
    return corrected_model(spark, data_dir).samples


def trend_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Size and median of each group of two median trends, and by how much the median moved."""
    keys = [*TREND_KEYS, TIME]
    named = lambda df, state: df.select(*keys, F.col("n").alias(f"n_{state}"), F.col("median").alias(f"median_{state}"))
    both = named(before, "before").join(named(after, "after"), keys, "full")
    sizes = [F.coalesce(f"n_{state}", F.lit(0).cast("long")).alias(f"n_{state}") for state in ("before", "after")]
    change = F.round(F.col("median_after") - F.col("median_before"), 3).alias("median_change")
    return both.select(*keys, *sizes, "median_before", "median_after", change)


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Melanoma medians as the load leaves them, and as they would be if corrected rows replaced the first ones.

    The responder tests over both states are written too.
    """
    out_dir, trends = run_dir(spark, "correction-impact"), []
    for state, model in (("before", loaded_store(spark, data_dir, with_csv=False).model()), ("after", corrected_model(spark, data_dir))):
        points = written_once(condition_points(model), f"points-{state}")
        rank_tests(points, ("project_name", "population", TIME)).write.parquet(f"{out_dir}/responder_tests_{state}")
        trends.append(boxstats.median_trend(points, TREND_KEYS))
    return trend_changes(*trends)


def late_rows(valid: DataFrame, arrivals: DataFrame, model: Model) -> DataFrame:
    """Landed rows that precede, in arrival order, the row a stream had already stored for the same new id.

    A stream takes files up by `reached_at` and keeps the first row it sees of
    an id; a batch load keeps the first in arrival order. Per line and entity
    (sample, subject, project), the result names the line and the kept one.
    """
    entities = [F.struct(F.lit(t[:-1]).alias("entity"), F.col(TABLE_KEYS[t]).alias("id")) for t in TABLES]
    reached = arrivals.select("source_file", "reached_at")
    rows = valid.join(reached, "source_file").select(*ARRIVAL_ORDER, "reached_at", F.inline(F.array(*entities)))
    # One row per id, combined before the shuffle, so a hot study is no harder than a small one.
    first = rows.groupBy("entity", "id").agg(F.min(F.struct("reached_at", *ARRIVAL_ORDER)).alias("kept"))
    for table in TABLES:
        known = model.table(table).select(F.lit(table[:-1]).alias("entity"), F.col(TABLE_KEYS[table]).alias("id"))
        first = first.join(known, ["entity", "id"], "left_anti")
    first = written_once(first, "kept-rows")
    earlier = F.struct(*ARRIVAL_ORDER) < F.struct(*[F.col(f"kept.{c}").alias(c) for c in ARRIVAL_ORDER])
    late = rows.join(first, ["entity", "id"]).where(earlier)
    kept = (F.col("kept.source_file").alias("kept_file"), F.col("kept.line_no").alias("kept_line"))
    return late.select("source_file", "line_no", "received_at", "reached_at", "entity", "id", *kept).distinct()


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of late files: rows where the streaming load's tables differ from a batch load's."""
    arrivals = spark.read.parquet(f"{data_dir.rstrip('/')}/file_arrivals.parquet")
    return late_rows(valid_rows(spark, data_dir), arrivals, read_model(spark, data_dir))
