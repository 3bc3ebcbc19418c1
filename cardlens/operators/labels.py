"""Labels: merging later reports, their latency, time splits and label-based encodings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.operators.quantiles import exact_quantiles

LABEL = "is_fraud"


def table_labels(tx: DataFrame) -> DataFrame:
    """``(transaction_id, table_label)``: the id's label when all its non-null labels agree."""
    per = tx.groupBy("transaction_id").agg(F.min(LABEL).alias("_lo"), F.max(LABEL).alias("_hi"))
    return per.select("transaction_id", F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("table_label"))


def counting_reports(feedback: DataFrame, ids: DataFrame, before: dt.datetime | None = None) -> DataFrame:
    """Distinct reports with a label about a known transaction, optionally reported before a time."""
    reports = feedback.dropDuplicates().where(F.col(LABEL).isNotNull())
    if before is not None:
        reports = reports.where(F.col("reported_at") < F.lit(before))
    return reports.join(ids, "transaction_id", "left_semi")


def merge_label_feedback(tx: DataFrame, feedback: DataFrame, before: dt.datetime | None = None) -> DataFrame:
    """Current label per transaction id: the latest counting report (true wins a tie), else the table's."""
    labels = table_labels(tx)
    reports = counting_reports(feedback, labels.select("transaction_id"), before)
    latest = reports.groupBy("transaction_id").agg(F.max_by(
        F.struct(LABEL, "source", "reported_at"), F.struct("reported_at", LABEL, "source")).alias("_r"))
    joined = labels.join(latest, "transaction_id", "left")
    has = F.col("_r").isNotNull()
    return joined.select(
        "transaction_id", "table_label",
        F.when(has, F.col(f"_r.{LABEL}")).otherwise(F.col("table_label")).alias("label"),
        F.when(has, F.col("_r.source")).otherwise(F.lit("table")).alias("label_source"),
        F.col("_r.reported_at").alias("labelled_at"))


def label_feedback_latency(tx: DataFrame, feedback: DataFrame) -> DataFrame:
    """Per report source: reports, median days after the transaction, reports that flip the label."""
    reports = feedback.dropDuplicates()
    txs = tx.select("transaction_id", F.col("timestamp").alias("_ts"), F.col(LABEL).alias("_tx_label"))
    joined = reports.join(txs, "transaction_id")
    days = F.timestamp_diff("MICROSECOND", F.col("_ts"), F.col("reported_at")).cast("double") / 86_400_000_000.0
    joined = joined.withColumn("_days", days)
    counts = joined.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count_if(F.col(LABEL).isNotNull() & F.col("_tx_label").isNotNull()
                   & (F.col(LABEL) != F.col("_tx_label"))).alias("n_flips"))
    med = exact_quantiles(joined, ["source"], "_days", [0.5], ["median_days"])
    return counts.join(med.drop("n"), "source", "left").select("source", "n_reports", "median_days", "n_flips")


def currency_risk_encoding(tx: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Per stored currency (null included): training rows and their fraud fraction.

    A currency without training rows gets the fraud fraction of all training
    rows; rows at or after the cutoff never contribute.
    """
    train = F.col(LABEL).isNotNull() & (F.col("timestamp") < F.lit(cutoff))
    per = tx.groupBy("currency").agg(F.count_if(train).alias("n_train"),
                                     F.count_if(train & F.col(LABEL)).alias("_fraud"))
    # One row per currency code: an unpartitioned window over it is cheap.
    everything = Window.partitionBy(F.lit(1))
    overall = F.try_divide(F.sum("_fraud").over(everything).cast("double"), F.sum("n_train").over(everything))
    return per.select("currency", F.col("n_train").cast("bigint").alias("n_train"),
                      F.when(F.col("n_train") > 0, F.col("_fraud") / F.col("n_train"))
                      .otherwise(overall).alias("currency_risk"))


def customer_number(customer_id: str = "customer_id"):
    """The digits after ``CUST_`` as an integer."""
    return F.regexp_extract(F.col(customer_id), r"^CUST_(\d+)$", 1).try_cast("long")


def split_columns(cutoff: dt.datetime, k: int = 5) -> list[Column]:
    """``split`` and ``fold`` of a transaction."""
    train = F.col("timestamp") < F.lit(cutoff)
    return [F.when(train, F.lit("train")).otherwise(F.lit("test")).alias("split"),
            F.when(train, F.pmod(customer_number(), F.lit(k))).cast("int").alias("fold")]


def validation_splits(tx: DataFrame, cutoff: dt.datetime, k: int = 5) -> DataFrame:
    """``train`` before the cutoff, ``test`` after; train rows get a fold by customer number mod k."""
    return tx.select("transaction_id", *split_columns(cutoff, k))
