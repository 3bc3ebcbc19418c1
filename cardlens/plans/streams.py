"""The streaming jobs run over a feed folder until it is drained, each as ``f(spark, tables_dir)``.

Each run gets a fresh folder (outputs and checkpoint) under the shared
checkpoint location; calling the ``start_*`` functions of
:mod:`cardlens.streaming.jobs` with a fixed folder instead resumes a stopped
job where it left off.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.operators import models
from cardlens.plans import inputs
from cardlens.session import exists, run_dir, stored
from cardlens.sources.sinks import read_table, write_table
from cardlens.streaming import habits, jobs

# As a pattern the name may stand for a file or for a folder of files.
FEED_FILES = "{txn_feed.parquet}"


def ingest_transaction_feed(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    base = base or run_dir(spark, "ingest")
    q = jobs.start_ingestion(jobs.feed_stream(spark, tables_dir, FEED_FILES), f"{base}/table",
                             f"{base}/quarantine", f"{base}/_checkpoint")
    q.awaitTermination()
    return jobs.read_ingested(spark, f"{base}/table")


def stream_scoring(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    base = base or run_dir(spark, "scoring")
    q = jobs.start_scoring(jobs.feed_stream(spark, tables_dir, FEED_FILES), lambda: inputs.rates(spark, tables_dir),
                           f"{base}/alerts", f"{base}/scored", f"{base}/_checkpoint")
    q.awaitTermination()
    return jobs.read_alerts(spark, f"{base}/alerts")


def stream_model_scoring(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Fit a fraud classifier on the labelled transactions, then score each arriving one with it.

    The model is saved beside the scores, and a restart goes on with the saved one.
    """
    base = base or run_dir(spark, "model-scoring")
    if not exists(spark, f"{base}/model/metadata/_SUCCESS"):
        rows = models.payment_inputs(inputs.deduped_with_usd(spark, tables_dir), keep=["transaction_id", F.col("is_fraud").cast("double").alias("label")])
        models.fit(stored(rows.where("label is not null"), "payment-inputs", models.PART_ROWS)).write().overwrite().save(f"{base}/model")
    q = jobs.start_model_scoring(jobs.feed_stream(spark, tables_dir, FEED_FILES), PipelineModel.load(f"{base}/model"), lambda: inputs.rates(spark, tables_dir),
                                 f"{base}/scores", f"{base}/scored", f"{base}/_checkpoint")
    q.awaitTermination()
    return jobs.read_scores(spark, f"{base}/scores")


def stream_habit_checks(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Compare each arriving payment with the customer's labelled transactions and earlier feed payments.

    The labelled transactions are written once in the columns that count, and a restart uses them again.
    """
    base = base or run_dir(spark, "habit-checks")
    if not exists(spark, f"{base}/known/_SUCCESS"):
        write_table(inputs.deduped_with_usd(spark, tables_dir).select(*habits.KNOWN), f"{base}/known")
    q = habits.start_habit_checks(jobs.feed_stream(spark, tables_dir, FEED_FILES), read_table(spark, f"{base}/known"),
                                  lambda: inputs.rates(spark, tables_dir), f"{base}/checks", f"{base}/history", f"{base}/_checkpoint")
    q.awaitTermination()
    return habits.read_habit_checks(spark, f"{base}/checks")


def stream_velocity(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Hourly counts per customer: windows the stream closed, plus those still open at the end of the feed."""
    base = base or run_dir(spark, "velocity")
    q = jobs.start_velocity(jobs.feed_stream(spark, tables_dir, FEED_FILES), f"{base}/windows", f"{base}/_checkpoint")
    q.awaitTermination()
    closed = spark.read.parquet(f"{base}/windows").drop("batch")
    return closed.unionByName(jobs.open_windows(inputs.feed(spark, tables_dir), closed))
