"""From raw documents to packed training sequences, in four stages.

Toxic documents are dropped, one document of each group of near duplicates is
kept, secrets are cut out of the texts, and what remains is packed. Each stage
reads what the one before it wrote to the cluster's shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import near_duplicates, packing, secrets, toxicity
from cohortlab.llm.tables import kept, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier, learnt from the labelled ones, does not call toxic."""
    labels = read_table(spark, sf_dir, "labels")
    model = toxicity.fit_toxicity(toxicity.labelled_sample(docs, labels))
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced and their length counted anew."""
    clean = secrets.redact_secrets(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 1,024 tokens, as pieces of documents with their token ids."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
