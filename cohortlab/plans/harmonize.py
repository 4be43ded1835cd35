"""One spelling for every clinical attribute value.

Sites type 'Melanoma', 'melanoma ' or 'melanoma' for one condition, and
filters compare text exactly. Here each value gets the spelling that most rows
have, so that cohorts and reports hold all their patients.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.plans.jobs import write_batch_reports
from cohortlab.session import run_dir, written_once
from cohortlab.sources.model import Model, ModelStore, read_model, write_model

SUBJECT_ATTRIBUTES: tuple[str, ...] = ("condition", "treatment", "response", "sex")
SAMPLE_ATTRIBUTES: tuple[str, ...] = ("sample_type",)

_SPACE = r"\p{IsWhite_Space}+"


def trimmed(text: Column) -> Column:
    """The text without white space at its ends, no-break and other Unicode spaces included."""
    return F.regexp_replace(text, f"^{_SPACE}|{_SPACE}$", "")


def spellings(rows: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """attribute, text, spelling and rows of every text that the attributes hold.

    Texts are one value if they are equal when trimmed and in lower case. Its
    spelling is the most frequent trimmed one, of equally frequent ones the
    first in code-point order; NULL for text that is only white space.
    """
    text = F.inline(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("text")) for a in attributes]))
    counts = written_once(rows.select(text).where("text IS NOT NULL").groupBy("attribute", "text").agg(F.count("*").alias("rows")), "attribute-texts")
    counts = counts.withColumn("trimmed", trimmed(F.col("text"))).withColumn("value", F.lower("trimmed"))
    each = counts.groupBy("attribute", "value", "trimmed").agg(F.sum("rows").alias("rows"))
    best = each.groupBy("attribute", "value").agg(F.min(F.struct(-F.col("rows"), "trimmed")).alias("best"))
    found = counts.join(best, ["attribute", "value"])
    return found.select("attribute", "text", F.when(F.col("value") != "", F.col("best.trimmed")).alias("spelling"), "rows")


def respelled(rows: DataFrame, found: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """The rows with every attribute in its one spelling."""

    def replace(df: DataFrame, attribute: str) -> DataFrame:
        own = found.where(F.col("attribute") == attribute).select(F.col("text").alias(attribute), F.col("spelling").alias("_spelling"))
        return df.join(own, attribute, "left").withColumn(attribute, F.col("_spelling")).drop("_spelling")

    return reduce(replace, attributes, rows).select(rows.columns)


def harmonize_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored subjects with one spelling per attribute value.

    The harmonised model, the list of replaced texts, and the frequency table
    and melanoma reports over it are written too.
    """
    root, model = run_dir(spark, "harmonised"), read_model(spark, data_dir)
    subject_texts = written_once(spellings(model.subjects, SUBJECT_ATTRIBUTES), "subject-spellings")
    sample_texts = written_once(spellings(model.samples, SAMPLE_ATTRIBUTES), "sample-spellings")
    replaced = subject_texts.union(sample_texts).where(~F.col("text").eqNullSafe(F.col("spelling")))
    replaced.write.parquet(f"{root}/replaced_texts")
    subjects, samples = respelled(model.subjects, subject_texts, SUBJECT_ATTRIBUTES), respelled(model.samples, sample_texts, SAMPLE_ATTRIBUTES)
    write_model(Model(model.projects, subjects, samples), f"{root}/model")
    result = ModelStore(spark, f"{root}/model").model()
    write_batch_reports(result, f"{root}/reports")
    return result.subjects


_TRIM = r"regexp_replace({0}, '^[\s\v\x85\x{{a0}}\x{{1680}}\x{{2000}}-\x{{200a}}\x{{2028}}\x{{2029}}\x{{202f}}\x{{205f}}\x{{3000}}]+|[\s\v\x85\x{{a0}}\x{{1680}}\x{{2000}}-\x{{200a}}\x{{2028}}\x{{2029}}\x{{202f}}\x{{205f}}\x{{3000}}]+$', '', 'g')"


def _spelling_sql(attribute: str) -> str:
    text = _TRIM.format(attribute)
    return f"""(
  SELECT value, first(spelling ORDER BY n DESC, spelling) AS spelling
  FROM (SELECT lower({text}) AS value, {text} AS spelling, count(*) AS n FROM subjects WHERE {attribute} IS NOT NULL GROUP BY ALL)
  WHERE value <> '' GROUP BY value
) AS {attribute}_values ON {attribute}_values.value = lower({_TRIM.format('s.' + attribute)})"""


HARMONIZE_ATTRIBUTES_SQL = f"""
SELECT subject_id, project_id, subject_name, condition_values.spelling AS condition, age, sex_values.spelling AS sex,
       treatment_values.spelling AS treatment, response_values.spelling AS response
FROM subjects s {' '.join('LEFT JOIN ' + _spelling_sql(a) for a in SUBJECT_ATTRIBUTES)}
"""
