"""Fraud classifier: Spark ML pipeline trained on labelled payments.

Features are per-payment columns (amount, channel, country, currency, hour, note terms)
and per-user aggregates of them, computed by a grouped aggregation and joined back.  The
label (is_fraud) and the outcome (status) are never features.  Training uses labelled
payments whose txn_id is not a multiple of 5; those that are form the held-out set.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetflow.functions.text import terms
from facetflow.plans.payments import payments_once
from facetflow.session import WORK_SUBDIR, checkpoint_dir
from facetflow.sinks.tables import current_version, new_version, switch_to

CATEGORICAL = ["channel", "country", "currency"]
NOTE_WORDS = ["chargeback", "urgent", "gift", "refund", "card"]


def own_features(payments: DataFrame) -> DataFrame:
    """What a payment tells by itself."""
    amount = F.coalesce(F.col("amount"), F.lit(0.0))
    note_terms = terms(F.col("note"))
    return payments.select(
        "txn_id", "user_id", "is_fraud", *[F.coalesce(F.col(c), F.lit("?")).alias(c) for c in CATEGORICAL],
        amount.alias("amount_f"),
        F.col("amount").isNull().cast("double").alias("amount_missing"),
        (amount < 0).cast("double").alias("refund"),
        F.log1p(F.abs(amount)).alias("log_amount"),
        F.hour("ts").cast("double").alias("hour"),
        (F.unix_micros("received_at") - F.unix_micros("ts")).cast("double").alias("delay_us"),
        F.col("note").isNotNull().cast("double").alias("has_note"),
        *[F.array_contains(note_terms, w).cast("double").alias(f"note_{w}") for w in NOTE_WORDS],
    )


def payer_statistics(features: DataFrame) -> DataFrame:
    """Number and spread of each payer's amounts, one row per user_id."""
    return features.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("double").alias("user_n"),
        F.avg("amount_f").alias("user_mean"),
        F.coalesce(F.stddev_samp("amount_f"), F.lit(0.0)).alias("user_sd"),
        F.max("amount_f").alias("user_max"),
    )


def with_payer(features: DataFrame, payers: DataFrame) -> DataFrame:
    """Model input: a payment's own features and its payer's statistics, zeros for an unknown payer."""
    known = features.join(payers, "user_id", "left").fillna(0.0, ["user_n", "user_mean", "user_sd", "user_max"])
    return known.withColumn(
        "amount_vs_user", F.when(F.col("user_sd") > 0, (F.col("amount_f") - F.col("user_mean")) / F.col("user_sd")).otherwise(0.0)
    )


def fraud_features(payments: DataFrame) -> DataFrame:
    """Model input from the payments alone: each payer's statistics are taken over all of them."""
    features = own_features(payments)
    return with_payer(features, payer_statistics(features))


NUMERIC = [
    "amount_f", "amount_missing", "refund", "log_amount", "hour", "delay_us", "has_note",
    *[f"note_{w}" for w in NOTE_WORDS], "user_n", "user_mean", "user_sd", "user_max", "amount_vs_user",
]


def fraud_pipeline(linear: bool = False) -> Pipeline:
    """Boosted trees, or with ``linear`` a logistic regression, which needs fewer known frauds."""
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL])
    vec = VectorAssembler(inputCols=NUMERIC + [f"{c}_v" for c in CATEGORICAL], outputCol="features")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=5, seed=7)
    return Pipeline(stages=[*idx, ohe, vec, LogisticRegression(labelCol="label", regParam=0.01) if linear else gbt])


def held_out(df: DataFrame):
    return (F.col("txn_id") % 5) == 0


def train_fraud_model(spark: SparkSession, payments: DataFrame, model_path: str) -> tuple[PipelineModel, float, DataFrame]:
    """Fit on labelled, non-held-out payments and save the model; returns it, its held-out
    AUC and the features of all payments."""
    checkpoint_dir(spark)
    feats = fraud_features(payments).withColumn("label", F.col("is_fraud").cast("double")).checkpoint(eager=True)
    labelled = feats.where(F.col("is_fraud").isNotNull())
    train = labelled.where(~held_out(labelled))
    model = fraud_pipeline().fit(train)
    model.write().overwrite().save(model_path)
    test = model.transform(labelled.where(held_out(labelled)))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(test)
    print(f"fraud model saved to {model_path}, held-out AUC {auc:.4f}")
    return model, auc, feats


def score(df: DataFrame, model: PipelineModel) -> DataFrame:
    """``df`` with the model's fraud probability and 0/1 prediction."""
    out = model.transform(df)
    return out.withColumn("probability", vector_to_array("probability")[1])


def model_store(spark: SparkSession) -> str:
    """Where trained models are kept for later scoring runs."""
    return f"{checkpoint_dir(spark)}/{WORK_SUBDIR}/fraud-models"


def fraud_model_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the classifier, make it the stored model, and give every payment (one per
    txn_id) a fraud probability."""
    folder = new_version(model_store(spark))
    model, _, features = train_fraud_model(spark, payments_once(spark, tables_dir), folder)
    switch_to(spark, model_store(spark), folder)
    return score(features, model).select("txn_id", "probability")


def fraud_model_score(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Add fraud probability and prediction to every payment with a saved model.

    Without a path the stored model that was trained last is used; one is trained only if
    there is none yet.
    """
    if model_path is None:
        if current_version(spark, model_store(spark)) is None:
            fraud_model_train(spark, tables_dir)
        model_path = f"{model_store(spark)}/data/{current_version(spark, model_store(spark)).folder}"
    features = fraud_features(payments_once(spark, tables_dir))
    return score(features, PipelineModel.load(model_path)).select("txn_id", "user_id", "probability", "prediction")
