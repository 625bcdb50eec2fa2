"""A learned screen: predict the stored fraud flag from transaction features.

Features per stored transaction (one row per ``txn_id``):

* amount (null and NaN as 0, with a missing-amount indicator) and whether it
  is above the rule threshold;
* merchant category (indexed, one-hot);
* location change: whether the location differs from the user's previous
  transaction and from the user's last legitimate one (the anchor), the hours
  since each (capped at a day), and whether the change came within the
  rule's ten minutes of the anchor;
* hour of day of the event.

The previous transaction per user comes from the chunked scorer run with the
anchor moving on every row, so no per-user window puts a hot user into one
task.  Training and scoring are Spark MLlib (distributed logistic
regression).  Transactions are split into training and held-out sets by a
hash of ``txn_id``, so the split is stable across runs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.rules import HIGH_VALUE_THRESHOLD, is_fraud
from paysift.operators.scoring import score
from paysift.operators.stored import dedup_stored
from paysift.sources.tables import stored_table

# Share of transactions held out for evaluation (by hash of txn_id).
HOLDOUT_SHARE = 0.2
NUMERIC_FEATURES = ["amount_value", "amount_missing", "above_threshold", "location_changed",
                    "no_previous", "gap_hours", "anchor_changed", "anchor_hours",
                    "changed_within_window", "hour_of_day"]


def features(stored: DataFrame) -> DataFrame:
    """One feature row per stored transaction with a user and event time."""
    rows = (dedup_stored(stored)
            .where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
            .select("txn_id", "user_id", "timestamp", "merchant_category", "amount", "location",
                    F.col("fraud_flag").alias("stored_flag")))
    # Anchor features: compared with the last legitimate transaction (the
    # rule's own reading); then, as passengers, with the previous one.
    anchored = score(rows).select(
        "txn_id", "user_id", "timestamp", "merchant_category", "amount", "location", "stored_flag",
        (F.col("anchor_time").isNotNull() & ~F.col("location").eqNullSafe(F.col("anchor_location")))
        .cast("double").alias("anchor_changed"),
        F.least(F.coalesce((F.unix_micros("timestamp") - F.unix_micros("anchor_time")) / F.lit(3.6e9),
                           F.lit(24.0)), F.lit(24.0)).alias("anchor_hours"),
        F.col("is_impossible_location").cast("double").alias("changed_within_window"))
    prev = score(anchored, every_row=True)
    amount_ok = F.col("amount").isNotNull() & ~F.isnan("amount")
    gap = (F.unix_micros("timestamp") - F.unix_micros("anchor_time")) / F.lit(3.6e9)
    holdout = F.pmod(F.xxhash64("txn_id"), F.lit(1000)) < F.lit(int(HOLDOUT_SHARE * 1000))
    return prev.select(
        "txn_id", "user_id", "timestamp", "stored_flag",
        F.when(F.coalesce(F.col("merchant_category"), F.lit("")) == "", F.lit("(none)"))
        .otherwise(F.col("merchant_category")).alias("category"),
        F.when(amount_ok, F.col("amount")).otherwise(F.lit(0.0)).alias("amount_value"),
        (~amount_ok).cast("double").alias("amount_missing"),
        F.coalesce((F.col("amount") > F.lit(HIGH_VALUE_THRESHOLD)) & amount_ok, F.lit(False))
        .cast("double").alias("above_threshold"),
        (F.col("anchor_time").isNotNull() & ~F.col("location").eqNullSafe(F.col("anchor_location")))
        .cast("double").alias("location_changed"),
        F.col("anchor_time").isNull().cast("double").alias("no_previous"),
        F.least(F.coalesce(gap, F.lit(24.0)), F.lit(24.0)).alias("gap_hours"),
        "anchor_changed", "anchor_hours", "changed_within_window",
        F.hour(F.col("timestamp")).cast("double").alias("hour_of_day"),
        is_fraud(F.col("stored_flag")).cast("double").alias("label"),
        holdout.alias("is_holdout"))


def pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="category", outputCol="category_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["category_index"], outputCols=["category_vector"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMERIC_FEATURES, "category_vector"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.0),
    ])


def train(feats: DataFrame) -> PipelineModel:
    training = feats.where(~F.col("is_holdout"))
    if training.isEmpty():
        raise ValueError("no stored transactions with a user and an event time to train on")
    return pipeline().fit(training)


def holdout_auc(model: PipelineModel, feats: DataFrame) -> float:
    scored = model.transform(feats.where("is_holdout"))
    return BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)


def fraud_flag_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the stored flags and score every transaction.

    Returns ``txn_id, user_id, timestamp, stored_flag, fraud_probability,
    predicted_flag, is_holdout``; held-out rows were not used in training.
    """
    feats = features(stored_table(spark, data_dir)).persist()
    model = train(feats)
    out = model.transform(feats)
    return out.select(
        "txn_id", "user_id", "timestamp", "stored_flag",
        vector_to_array("probability")[1].alias("fraud_probability"),
        F.when(F.col("prediction") > 0.5, F.lit("FRAUD")).otherwise(F.lit("NORMAL")).alias("predicted_flag"),
        "is_holdout")
