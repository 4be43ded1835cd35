"""Toxicity scores from a linear classifier over character n-grams.

Each n-gram that a text holds counts once, scaled by its naive Bayes log-count
ratio: how much more often toxic texts hold it than others. A logistic
regression over the most telling n-grams then weighs them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.tables import in_parts, map_batches, read_table, texts

NGRAM = 5
# N-grams are counted in this many hash slots, and this many of the most telling are used.
SLOTS, FEATURES = 2**20, 1024
# The classifier is fitted on about this many labelled texts at most, chosen by a hash of their ids.
FIT_ROWS = 20_000
# A text at or above this score is called toxic.
THRESHOLD = 0.3

# A to Z count as a to z, and ASCII characters other than letters and digits as a space.
_FOLD = np.arange(0x110000, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[b for b in range(128) if not chr(b).isalnum()]] = 32


@dataclass
class ToxicityModel:
    """For each hash slot the feature it holds, or -1; for each feature its weight; and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: str) -> float:
        margin = self.intercept + float(self.weights[present(text, self.features)].sum())
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def ngram_slots(text: str) -> np.ndarray:
    """Hash slot of every n-gram of characters in a text with a space on either side."""
    raw = _FOLD[np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    n = max(0, len(raw) - NGRAM + 1)
    hashed = np.zeros(n, dtype=np.uint32)
    for i in range(NGRAM):
        hashed = hashed * np.uint32(0x01000193) + raw[i : i + n]
    hashed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    return (hashed >> np.uint32(12)).astype(np.int64) % SLOTS


def present(text: str, features: np.ndarray) -> np.ndarray:
    """The features a text holds, each once."""
    found = features[ngram_slots(text)]
    return np.unique(found[found >= 0])


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit the classifier on rows of text and toxic (0 or 1); missing texts count as empty, rows without a label are left out.

    At least one row of each class is needed; without, every text scores about
    the share of toxic rows, and next to nothing where there are no rows. The driver receives only counts of the chosen n-grams
    and, for at most about FIT_ROWS texts, which of them each text holds.
    """
    rows = texts(labelled.where("toxic IN (0, 1)"), F.col("toxic").cast("int").alias("toxic"))
    totals = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        share = (toxic + 0.1) / (toxic + clean + 1)
        return ToxicityModel(np.full(SLOTS, -1, dtype=np.int16), np.zeros(0), float(np.log(share / (1 - share))))

    p, q = (F.col("toxic") + 1) / (toxic + 2), (F.col("clean") + 1) / (clean + 2)
    spread = F.sqrt(p * (1 - p) / toxic + q * (1 - q) / clean)
    telling = _slot_counts(rows).select("slot", F.log(p / q).alias("ratio"), (F.abs(p - q) / spread).alias("strength"))
    chosen = telling.orderBy(F.desc("strength"), "slot").limit(FEATURES).collect()
    features = np.full(SLOTS, -1, dtype=np.int16)
    features[[r["slot"] for r in chosen]] = np.arange(len(chosen))
    ratios = np.array([r["ratio"] for r in chosen])

    shared = rows.sparkSession.sparkContext.broadcast(features)

    def held(batch) -> dict:
        return {"toxic": batch["toxic"], "held": [present(t, shared.value).astype("<i2").tobytes() for t in batch["text"].to_pylist()]}

    sample = map_batches(rows, held, "toxic int, held binary").collect()
    weights, intercept = _logistic([np.frombuffer(r["held"], dtype="<i2") for r in sample], np.array([r["toxic"] for r in sample]), ratios)
    return ToxicityModel(features, weights * ratios, intercept)


def _slot_counts(rows: DataFrame) -> DataFrame:
    """In how many toxic and other texts each n-gram occurs."""

    def count(batches):
        counts = np.zeros((2, SLOTS), dtype=np.int64)
        for batch in batches:
            for label, text in zip(batch["toxic"].to_pylist(), batch["text"].to_pylist(), strict=True):
                counts[label, np.unique(ngram_slots(text))] += 1
        slots = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[1, slots]), pa.array(counts[0, slots])], names=["slot", "toxic", "clean"])

    return rows.mapInArrow(count, "slot bigint, toxic bigint, clean bigint").groupBy("slot").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _logistic(held: list[np.ndarray], toxic: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression with a light penalty, by accelerated gradient descent."""
    x = np.zeros((len(held), len(ratios)), dtype=np.float32)
    for row, features in zip(x, held, strict=True):
        row[features] = ratios[features]
    norm = np.sqrt((x**2).sum(axis=1).mean()) + 1e-6
    x /= norm
    weights, step = np.zeros((2, x.shape[1] + 1), dtype=np.float32)
    toxic = toxic.astype(np.float32)
    for _ in range(400):
        ahead = weights + np.float32(0.9) * step
        error = 1 / (1 + np.exp(-np.clip(x @ ahead[:-1] + ahead[-1], -30, 30))) - toxic
        gradient = np.append(error @ x, error.sum()) / np.float32(len(x))
        gradient[:-1] += np.float32(1e-4) * ahead[:-1]
        step = np.float32(0.9) * step - np.float32(2) * gradient
        weights += step
    return weights[:-1] / norm, float(weights[-1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (0 or 1) of every row; a missing text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch) -> dict:
        return {"doc_id": batch["doc_id"], "score": [shared.value.score(t) for t in batch["text"].to_pylist()]}

    scored = map_batches(texts(docs, F.col("doc_id").cast("long").alias("doc_id")), score, "doc_id bigint, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of `docs`, all columns, whose text the model does not call toxic; a missing text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches):
        for batch in in_parts(batches):
            clean = [shared.value.score(t or "") < THRESHOLD for t in batch["text"].to_pylist()]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts and labels to fit on: about FIT_ROWS of those not held out."""
    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    share = min(1.0, FIT_ROWS / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share)).dropDuplicates(["doc_id"])
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(labelled_sample(docs, read_table(spark, data_dir, "labels")))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
