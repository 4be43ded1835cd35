"""Melanoma box statistics kept current from load to load, with the state after each load.

Box statistics need only how often each percentage occurs per group. Each load
adds the counts of the samples that it makes analysable, so that figures are
renewed without reading samples of earlier loads. A sample counts once its
subject and study are stored too; until then it waits.

A load's samples, counts and figures are written to a new folder, and
one row in the table `loads` then makes them valid. A load that is repeated
finds its row and adds nothing; one that was stopped before has none, and what
it left behind is never read.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import boxstats
from cohortlab.operators.frequencies import frequencies, with_total
from cohortlab.plans.distributions import OVER_TIME_KEYS, REPORT_CONDITION, TIME
from cohortlab.plans.load import LoadOutputs, landed_table, load_landed
from cohortlab.schema import SAMPLES
from cohortlab.session import run_dir
from cohortlab.sources import landed as landed_rows
from cohortlab.sources.key_ranges import read_holding
from cohortlab.sources.model import ModelStore, conform, has_output

LOADS = "load string, folder string"


@dataclass(frozen=True)
class ReportHistory:
    """Value counts and figures of one condition, added to by each load of a store."""

    store: ModelStore
    root: str
    condition: str = REPORT_CONDITION

    def loads(self) -> dict[str, str]:
        """The folder of each load that is recorded, in the order of recording."""
        spark, path = self.store.spark, f"{self.root}/loads"
        rows = spark.read.schema(LOADS).parquet(path).collect() if has_output(spark, path) else []
        return {r["load"]: r["folder"] for r in sorted(rows, key=lambda r: r["folder"])}

    def _read(self, part: str, folders: list[str]) -> DataFrame:
        return self.store.spark.read.parquet(*[f"{self.root}/{folder}/{part}" for folder in folders])

    def record(self, load: str, sample_ids: DataFrame) -> None:
        """Add what a load brought and write the figures after it; `sample_ids` are those in the load's rows.

        The first load recorded takes in all samples stored by then.
        """
        recorded = self.loads()
        if load in recorded:
            return
        store, earlier = self.store, list(recorded.values())
        if earlier:
            found = read_holding(store, "samples", sample_ids).join(sample_ids.distinct(), "sample_id", "left_semi")
            found = found.join(self._read("samples", earlier).where("is_counted").select("sample_id"), "sample_id", "left_anti")
            found = found.unionByName(self._read("samples", earlier[-1:]).where("NOT is_counted").select(SAMPLES.names)).dropDuplicates(["sample_id"])
        else:
            found = store.read("samples")

        folder = f"{len(earlier):06}-{uuid.uuid4().hex}"
        write = lambda df, part: df.write.parquet(f"{self.root}/{folder}/{part}")
        # A sample of a subject or study that is not stored yet waits for the next loads.
        subjects = read_holding(store, "subjects", found.select("subject_id")).join(store.read("projects"), "project_id")
        context = subjects.select("subject_id", "project_name", "response", "condition", F.lit(True).alias("is_known"))
        joined = conform(found, "samples").join(context, "subject_id", "left").withColumn("is_counted", F.col("is_known").isNotNull()).drop("is_known")
        write(joined, "samples")
        counted = self._read("samples", [folder]).where(F.col("is_counted") & (F.col("condition") == self.condition))
        points = frequencies(with_total(counted.withColumnRenamed("sample_id", "sample")), ("project_name", "response", TIME))
        values = points.dropna(subset=[*OVER_TIME_KEYS, "percentage"]).groupBy(*OVER_TIME_KEYS, "percentage").agg(F.count("*").alias("samples"))
        if earlier:  # the counts of all loads so far, so that none is read more than once again
            values = values.unionByName(self._read("values", earlier[-1:])).groupBy(*OVER_TIME_KEYS, "percentage").agg(F.sum("samples").alias("samples"))
        write(values, "values")
        write(boxstats.box_stats(self._read("values", [folder]), OVER_TIME_KEYS, weight="samples"), "figures")
        store.spark.createDataFrame([(load, folder)], LOADS).coalesce(1).write.mode("append").parquet(f"{self.root}/loads")

    def figures(self) -> DataFrame:
        """The box statistics after each recorded load, with its name in the column `load`."""
        each = [self._read("figures", [folder]).withColumn("load", F.lit(load)) for load, folder in self.loads().items()]
        return reduce(DataFrame.unionByName, each)


def utc_month(timestamp: Column) -> Column:
    """The first day of a timestamp's month in UTC, whatever the session's time zone."""
    return F.trunc(F.to_utc_timestamp(timestamp, F.current_timezone()), "month")


def load_by_month(landed: DataFrame, store: ModelStore, history: ReportHistory, quarantine: str) -> None:
    """Load landed rows month by month of receipt, oldest first, and record the report after each."""
    spark, path = landed.sparkSession, run_dir(landed.sparkSession, "landed-by-month")
    landed.withColumn("load_month", utc_month(F.col("received_at")).cast("string")).write.partitionBy("load_month").parquet(path)
    for month in sorted(r[0] for r in spark.read.parquet(path).select(F.col("load_month").cast("string")).distinct().collect()):
        rows = spark.read.schema(landed.schema).parquet(f"{path}/load_month={month}")
        load_landed(spark, rows, store, LoadOutputs(quarantine=quarantine))
        valid = landed_rows.parsed_ids(rows)
        history.record(month, valid.where(landed_rows.valid_only(valid)).select("sample_id"))


def melanoma_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load month by month; the melanoma box statistics over time as they stood after each month's load."""
    root = run_dir(spark, "report-history")
    store = ModelStore.over_tables(spark, f"{root}/model", data_dir)
    store.ensure()
    history = ReportHistory(store, f"{root}/report")
    load_by_month(landed_table(spark, data_dir), store, history, f"{root}/quarantine")
    return history.figures().select(F.to_date("load").alias("load_month"), *OVER_TIME_KEYS, *boxstats.BOX_COLUMNS)
