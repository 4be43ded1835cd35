"""Continuous loading: landed files streamed into the model as they arrive.

A Structured Streaming file source picks up new landing files (oldest
first); each micro-batch runs the same insert-if-absent load as the batch job
(`load_landed`), through `foreachBatch`. Because stored rows never change and
the earliest row in arrival order wins, the final tables equal one batch
load over all files, whatever the batch boundaries.

Progress is checkpointed: the file source records which files each batch
took, so a restarted stream resumes with the next file. A batch that ran
again after a failure appends nothing new (every append is "resolved rows
minus stored ids"), and its quarantine output is written under
`epoch=<batch id>` only if that batch has not written it before, so nothing
is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortlab.plans.load import LoadOutputs, load_landed
from cohortlab.schema import FREQUENCIES, LANDED
from cohortlab.sources.model import ModelStore


def landing_stream(spark: SparkSession, landing: str, max_files: int, max_bytes: int | None = None) -> DataFrame:
    """Parquet landing files, oldest first, so many in a micro-batch, or of so many bytes together if given."""
    limit = ("maxBytesPerTrigger", max_bytes) if max_bytes else ("maxFilesPerTrigger", max_files)
    return spark.readStream.schema(LANDED).option(*limit).parquet(landing)


def start_stream_load(
    spark: SparkSession,
    landing: str,
    store: ModelStore,
    checkpoint: str,
    quarantine: str,
    frequencies: str | None = None,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Starts the streaming load of Parquet landing files under `landing`.

    With `available_now` the query processes every file present, in
    micro-batches of `max_files_per_trigger` files, then stops; otherwise it
    keeps watching the folder. `max_bytes_per_trigger`, when given, sets
    the size of micro-batches instead: each looks up its ids in the store, so
    many small files are better taken together. `frequencies`, when given, is a frequency table
    kept current by appending the rows of samples that became analysable.
    """
    stream = landing_stream(spark, landing, max_files_per_trigger, max_bytes_per_trigger)

    def load_batch(batch: DataFrame, epoch_id: int) -> None:
        outputs = LoadOutputs(quarantine=f"{quarantine}/epoch={epoch_id}", frequencies=frequencies)
        load_landed(batch.sparkSession, batch, store, outputs)

    writer = stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """All rows the streaming load set aside, across batches."""
    return spark.read.parquet(quarantine).drop("epoch")


def init_frequencies(spark: SparkSession, model_frequencies: DataFrame, path: str) -> None:
    """Creates a frequency table from the stored model's rows, before any load."""
    model_frequencies.select(*FREQUENCIES.names).write.mode("errorifexists").parquet(path)
