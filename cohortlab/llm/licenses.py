"""License detection by ordered signature rules, in Spark's own functions only.

Texts are reduced to lower-case words. Those that mention a license at all
are paired with the rules whose keyword they contain, each rule's pattern is
matched on the words, and a detection that lies inside an earlier one of the
same or a better tier is dropped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.llm.signatures import TIERS
from cohortlab.llm.tables import read_table, texts

# A word is a run of ASCII letters, digits and characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# The license names whose places are counted, as consecutive words.
NAMES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

# Every text that a rule matches holds one of these or "cc by", so others need no further look.
# They are single words, as anything but letters and digits may part two.
STEMS = [
    "licen", "copyleft", "permission", "redistribution", "domain", "creative", "reserved", "proprietary", "wtfpl",
    "cc0", "gpl", "bsd", "rail", "opendata", "ofl", "altered", "apache", "mozilla", "eclipse", "applicable",
    "unencumbered", "gnu",
]


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: the license names in it, the labels of all rules that hold, and a score.

    `docs` has doc_id and text. n_words counts the words; n_base the places of
    the plain license names, with the first and last word at which one starts.
    base_labels and labels are sorted and comma-joined; score is the confidence
    of the best detection, 0 where there is none. A missing text counts as
    empty: no words, no labels. Repeated rows give repeated results; other
    columns are ignored. An empty table gives an empty result.
    """
    base = _named(texts(docs, "doc_id")).withColumn("text_key", F.xxhash64("text"))
    found = _kept_detections(_detections(base.where(_mentions())))
    best = found.groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(F.collect_set("label").alias("found"), F.max("confidence").alias("confidence"))
    joined = base.join(best, base["doc_id"].eqNullSafe(best["id"]) & (base["text_key"] == best["key"]), "left")
    labels = F.array_union("names", F.coalesce("found", F.array().cast("array<string>")))
    return joined.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join(F.array_sort("names"), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.greatest(F.coalesce("confidence", F.lit(0.0)), F.when(F.col("n_base") > 0, 0.6).otherwise(0.0)).alias("score"),
    )


def _whole(phrase: str) -> str:
    return f"(?<!{WORD[:-1]}){phrase.replace(' ', GAP)}(?!{WORD[:-1]})"


def _named(docs: DataFrame) -> DataFrame:
    """Words, and the places of the plain license names, counted on the text itself."""
    text = F.col("text")
    patterns = {label: f"(?i){_whole(phrase)}" for label, phrase in NAMES.items()}
    any_name = f"(?i){_whole('(?:mit|apache|general public) license')}"
    docs = docs.withColumn("n_words", _word_count(text)).withColumn("parts", F.when(text.rlike("(?i)license"), F.split(text, any_name, -1)))
    hits = F.coalesce(F.size("parts") - 1, F.lit(0))
    last = F.element_at(F.regexp_extract_all(text, F.lit(any_name), F.lit(0)), -1)
    named = F.when(hits > 0, F.array_compact(F.array(*[F.when(text.rlike(p), F.lit(label)) for label, p in patterns.items()])))
    return docs.select(
        "doc_id",
        "text",
        "n_words",
        F.greatest(hits, F.lit(0)).cast("long").alias("n_base"),
        F.when(hits > 0, _word_count(F.element_at("parts", 1))).alias("first_word"),
        F.when(hits > 0, F.col("n_words") - _word_count(F.element_at("parts", -1)) - _word_count(last)).alias("last_word"),
        F.coalesce(named, F.array().cast("array<string>")).alias("names"),
    )


def _word_count(text: Column) -> Column:
    """The pieces between gaps, without the empty ones that a gap at either end leaves."""
    edge = f"^{GAP}$"
    outer = F.when(F.left(text, F.lit(1)).rlike(edge), 1).otherwise(0) + F.when(F.right(text, F.lit(1)).rlike(edge), 1).otherwise(0)
    return F.when(text == "", 0).otherwise(F.size(F.split(text, GAP, -1)) - outer).cast("long")


def _mentions() -> Column:
    # Through an array of one, each text is put in lower case only once.
    return F.exists(F.array(F.lower("text")), lambda t: reduce(lambda a, b: a | b, [*(t.contains(stem) for stem in STEMS), t.rlike(f"cc{GAP}by")]))


def _rules(spark: SparkSession) -> DataFrame:
    rows = [
        f"({tier}, {place}, '{label}', '{keyword}', '(?<= ){pattern}(?= )', {confidence}D)"
        for tier, (rules, confidence) in enumerate(TIERS)
        for place, (label, keyword, pattern) in enumerate(rules)
    ]
    return spark.sql(f"SELECT * FROM VALUES {', '.join(rows)} AS rules(tier, place, label, keyword, pattern, confidence)")


def _detections(docs: DataFrame) -> DataFrame:
    """Every match of every rule whose keyword a text contains: its first word and the word after it."""
    rules = _rules(docs.sparkSession)
    keywords = F.array(*[F.lit(k) for k in sorted({keyword for tier, _ in TIERS for _, keyword, _ in tier})])
    spaced = F.concat(F.lit(" "), F.regexp_replace(F.translate("text", UPPER, LOWER), GAP, " "), F.lit(" "))
    words = docs.select("doc_id", "text_key", F.regexp_replace(spaced, " +", " ").alias("words"))
    gated = words.withColumn("keyword", F.explode(F.filter(keywords, lambda k: F.col("words").contains(k))))
    tried = gated.join(F.broadcast(rules), "keyword").where(F.expr("words rlike pattern"))
    pieces = F.arrays_zip(
        F.transform(F.split("words", F.col("pattern"), -1), _word_count).alias("before"),
        F.transform(F.regexp_extract_all("words", F.col("pattern"), F.lit(0)), _word_count).alias("inside"),
    )
    matches = tried.select("doc_id", "text_key", "tier", "place", "label", "confidence", F.posexplode(pieces).alias("nth", "piece"))
    # Rows that repeat a document would add up.
    matches = matches.dropDuplicates(["doc_id", "text_key", "tier", "place", "nth"])
    so_far = Window.partitionBy("doc_id", "text_key", "tier", "place").orderBy("nth")
    end = F.sum(F.col("piece.before") + F.coalesce("piece.inside", F.lit(0))).over(so_far)
    return matches.withColumn("end", end).where("piece.inside IS NOT NULL").withColumn("start", F.col("end") - F.col("piece.inside"))


def _kept_detections(found: DataFrame) -> DataFrame:
    """Drop a detection that an earlier one of the same or a better tier contains."""
    earlier = Window.partitionBy("doc_id", "text_key").orderBy("start", F.desc("end"), "tier", "place").rowsBetween(Window.unboundedPreceding, -1)
    reach = [F.max(F.when(F.col("tier") <= tier, F.col("end"))).over(earlier) for tier in range(len(TIERS))]
    covered = F.element_at(F.array(*reach), F.col("tier") + 1)
    return found.withColumn("covered", covered).where(F.col("covered").isNull() | (F.col("covered") < F.col("end")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License names, rule labels and score of every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
