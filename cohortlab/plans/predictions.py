"""How likely patients without a recorded response are to respond, learnt from those with one."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import cohort as co
from cohortlab.operators.frequencies import frequencies
from cohortlab.plans.distributions import TIME
from cohortlab.schema import POPULATIONS
from cohortlab.session import run_dir, written_once
from cohortlab.sources.model import read_model

PATIENTS = co.Cohort(condition="melanoma", treatment="miraclib", sample_type="PBMC", min_age=None, max_age=None)
FEATURES: tuple[str, ...] = tuple(f"{p}_{kind}" for p in POPULATIONS for kind in ("start", "change"))

# Weight of half the squared weights beside the mean log loss, and the share of patients that test the model.
PENALTY = 0.01
FOLDS = 5


def patient_features(samples: DataFrame) -> DataFrame:
    """Per patient and population: the mean percentage at time 0, and its change up to the latest time after it.

    Patients who lack either time for any population are left out.
    """
    long = frequencies(samples, ("subject_id", "response", TIME)).where((F.col(TIME) >= 0) & F.col("percentage").isNotNull())
    means = long.groupBy("subject_id", "response", "population", TIME).agg(F.avg("percentage").alias("mean"))
    ends = means.groupBy("subject_id", "response", "population").agg(
        F.max(F.when(F.col(TIME) == 0, F.col("mean"))).alias("start"), F.max_by("mean", F.when(F.col(TIME) > 0, F.col(TIME))).alias("last")
    )
    features = [F.max(F.when(F.col("population") == p, F.col(c))).alias(f"{p}_{c}") for p in POPULATIONS for c in ("start", "change")]
    return ends.withColumn("change", F.col("last") - F.col("start")).groupBy("subject_id", "response").agg(*features).dropna(subset=list(FEATURES))


def scaled(patients: DataFrame, training: DataFrame) -> DataFrame:
    """Features with mean 0 and standard deviation 1 over the training patients; one that never varies is 0."""
    stats = training.agg(*[f(c).alias(f"{c}_{f.__name__}") for c in FEATURES for f in (F.avg, F.stddev_pop)]).first()
    for c in FEATURES:
        mean, spread = stats[f"{c}_avg"], stats[f"{c}_stddev_pop"]
        patients = patients.withColumn(c, (F.col(c) - mean) / spread if spread and spread > 1e-12 else F.lit(0.0))
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(patients)


def fit(patients: DataFrame) -> LogisticRegressionModel:
    """The penalised logistic regression of response 'yes' on scaled features."""
    labelled = patients.select("features", (F.col("response") == "yes").cast("double").alias("label"))
    return LogisticRegression(regParam=PENALTY, standardization=False, maxIter=500, tol=1e-12).fit(labelled)


def with_chance(model: LogisticRegressionModel, patients: DataFrame) -> DataFrame:
    return model.transform(patients).withColumn("probability", vector_to_array("probability")[1])


def quality(patients: DataFrame) -> DataFrame:
    """Mean log loss and accuracy on a fifth of the patients, by a model that has not seen them, beside those of the training rate."""
    held_out = F.pmod(F.xxhash64("subject_id"), F.lit(FOLDS)) == 0
    rest = patients.where(~held_out)
    if rest.select("response").distinct().count() < 2:
        return patients.sparkSession.createDataFrame([], "n bigint, log_loss double, accuracy double, base_log_loss double")
    yes, rate = (F.col("response") == "yes").cast("double"), rest.agg(F.avg((F.col("response") == "yes").cast("double"))).first()[0]
    loss = lambda p: -F.avg(yes * F.log(p) + (1 - yes) * F.log(1 - p))
    right = F.avg(((F.col("probability") >= 0.5) == (F.col("response") == "yes")).cast("double"))
    return with_chance(fit(rest), patients.where(held_out)).agg(
        F.count("*").alias("n"), loss(F.col("probability")).alias("log_loss"), right.alias("accuracy"), loss(F.lit(rate)).alias("base_log_loss")
    )


def predict_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance of a response for each melanoma patient on miraclib without a recorded one.

    The model's weights, and its quality on patients left out of training, are
    written too. Without patients of both responses there are no rows.
    """
    out_dir = run_dir(spark, "predictions")
    patients = written_once(patient_features(co.select_samples(read_model(spark, data_dir), PATIENTS)), "patients")
    training = patients.where(F.col("response").isin("yes", "no"))
    if training.select("response").distinct().count() < 2:
        return spark.createDataFrame([], "subject_id bigint, probability double")
    known, unknown = (scaled(rows, training) for rows in (training, patients.where("response IS NULL")))
    model = fit(known)
    weights = [("intercept", float(model.intercept)), *zip(FEATURES, map(float, model.coefficients), strict=True)]
    spark.createDataFrame(weights, "feature string, weight double").coalesce(1).write.parquet(f"{out_dir}/weights")
    quality(known).write.parquet(f"{out_dir}/quality")
    return with_chance(model, unknown).select("subject_id", "probability")
