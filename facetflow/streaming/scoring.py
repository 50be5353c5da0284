"""Scoring payments for fraud as they arrive, with a model trained on earlier ones."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetflow.plans.fraud import fraud_pipeline, own_features, payer_statistics, score, with_payer
from facetflow.plans.payments import one_per_txn
from facetflow.session import workspace
from facetflow.sources.tables import read_table, table_path
from facetflow.streaming.jobs import new_transactions
from facetflow.streaming.runner import run_available, table_stream

SCORES = "txn_id long, user_id long, amount double, probability double, alert boolean, is_fraud int, batch_id long"


def train_on_past(past: DataFrame, folder: str) -> None:
    """Save under ``folder`` all that scoring needs of the ``past`` payments: the model, the
    payers' statistics and the transactions already seen."""
    spark = past.sparkSession
    own_features(one_per_txn(past)).write.parquet(f"{folder}/past")
    features = spark.read.parquet(f"{folder}/past")
    payer_statistics(features).write.parquet(f"{folder}/payers")
    labelled = features.where(F.col("is_fraud").isNotNull()).withColumn("label", F.col("is_fraud").cast("double"))
    model = fraud_pipeline(linear=True).fit(with_payer(labelled, spark.read.parquet(f"{folder}/payers")))
    model.write().save(f"{folder}/model")


def score_batches(spark: SparkSession, folder: str, scores: str, alerts: str, threshold: float) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer: scores a micro-batch with the saved model and adds its alerts.

    Both tables are laid out by micro-batch, and one that is run again replaces its own rows.
    """
    model = PipelineModel.load(f"{folder}/model")
    payers = spark.read.parquet(f"{folder}/payers")
    seen = spark.read.parquet(f"{folder}/past").select("txn_id")

    def add(rows: DataFrame, table: str) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table)

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.join(seen, "txn_id", "left_anti")  # the others are replays of earlier payments
        found = score(with_payer(own_features(new), payers), model)
        rows = found.select(
            "txn_id", "user_id", F.when(F.col("amount_missing") == 0, F.col("amount_f")).alias("amount"), "probability",
            (F.col("probability") >= threshold).alias("alert"), "is_fraud", F.lit(batch_id).cast("long").alias("batch_id"),
        )
        add(rows, scores)
        scored = batch.sparkSession.read.schema(SCORES).parquet(scores)
        add(scored.where((F.col("batch_id") == batch_id) & F.col("alert")).drop("is_fraud", "alert"), alerts)

    return write


def run_scoring(spark: SparkSession, payments: DataFrame, folder: str, target: str, threshold: float = 0.5) -> DataFrame:
    """Score a stream of payments, which comes in the order they were received, with what
    :func:`train_on_past` saved in ``folder``.

    Under ``target``: ``scores``, ``alerts`` and the ``checkpoint`` from which a restart goes on.
    A payment's score depends on the payment and the saved state alone, so neither later
    payments nor the size of micro-batches change it.
    """
    columns = tuple(c for c in payments.columns if c != "txn_id")
    writer = new_transactions(payments, columns).writeStream.outputMode("update")
    run_available(writer.foreachBatch(score_batches(spark, folder, f"{target}/scores", f"{target}/alerts", threshold)), f"{target}/checkpoint")
    return spark.read.schema(SCORES).parquet(f"{target}/scores")


def payment_stream_scoring(
    spark: SparkSession, tables_dir: str, since: datetime = datetime(2024, 3, 16, tzinfo=timezone.utc)
) -> DataFrame:
    """Train on the payments received before ``since``, score the later ones as a stream and print
    the area under the ROC curve."""
    work, path = workspace(spark, "payment_stream_scoring"), table_path(tables_dir, "payments")
    payments = read_table(spark, tables_dir, "payments")
    train_on_past(payments.where(F.col("received_at") < F.lit(since)), f"{work}/trained")
    arriving = table_stream(spark, path, payments.schema).where(F.col("received_at") >= F.lit(since))
    scored = run_scoring(spark, arriving, f"{work}/trained", work)
    labelled = scored.where(F.col("is_fraud").isNotNull()).withColumn("label", F.col("is_fraud").cast("double"))
    area = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(labelled)
    print(f"scored {scored.count()} payments, {scored.where('alert').count()} alerts, area under the ROC curve {area:.4f}")
    return scored.select("txn_id", "user_id", "amount", "probability", "alert")
