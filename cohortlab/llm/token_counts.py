"""Token counts from a digest cache: a text that was ever counted is not encoded again."""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.tables import kept, map_batches, read_table, texts
from cohortlab.llm.word_tokens import WordCounts
from cohortlab.session import run_dir

TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"


def content_digest(text: Column) -> Column:
    """Digest of a text with each run of white space as one space, which these tokenizers ignore."""
    return F.unhex(F.sha2(F.regexp_replace(text, "[\\t\\n\\r][ \\t\\n\\r]*| [ \\t\\n\\r]+", " "), 256))


def tokenizer_version(path: str) -> str:
    """A tokenizer's version is the digest of its file."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def count_tokens(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every row of `docs`.

    `tokenizer` is a file with word ends, present on every machine. `cache` is
    a shared folder of counts by tokenizer version and content digest, created
    on first use; each run appends the contents it had to encode. A missing
    text counts as empty: 0 bytes, 0 tokens. Rows that repeat an id keep their
    own counts. Columns other than doc_id and text are ignored.
    """
    spark, version = docs.sparkSession, tokenizer_version(tokenizer)
    rows = texts(docs, "doc_id").withColumn("digest", content_digest(F.col("text")))
    keys = kept(rows.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")), "token-keys")

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    misses = keys.join(_stored(spark, cache, version), "digest", "left_anti")
    _encode(rows, misses, tokenizer).withColumn("tokenizer", F.lit(version)).write.mode("append").parquet(cache)
    return keys.join(_stored(spark, cache, version), "digest").select("doc_id", "n_bytes", "n_tokens")


def _stored(spark: SparkSession, cache: str, version: str) -> DataFrame:
    counts = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    return counts.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def _encode(rows: DataFrame, misses: DataFrame, tokenizer: str) -> DataFrame:
    """Token counts of the missing contents, each taken from one of its rows."""
    first = misses.groupBy("digest").agg(F.min("doc_id").alias("id"))
    one = first.groupBy("id").agg(F.collect_set("digest").alias("digests"))
    chosen = rows.join(one.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("id"))).where(F.array_contains("digests", F.col("digest")))

    def count(batch) -> dict:
        words = _words(tokenizer)
        return {"digest": batch["digest"].to_pylist(), "n_tokens": [words.count(t) for t in batch["text"].to_pylist()]}

    return map_batches(chosen.select("digest", "text"), count, "digest binary, n_tokens bigint").dropDuplicates(["digest"])


@lru_cache(maxsize=1)
def _words(tokenizer: str) -> WordCounts:
    return WordCounts(tokenizer)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer, run_dir(spark, "token-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
