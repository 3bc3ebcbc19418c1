"""Jobs that write tables, and the account, label, quality and feed analyses.

Each function takes (spark, tables_dir).  Jobs write their outputs to ``out``,
or to a folder of their own in the cluster's shared checkpoint location (see
:func:`cardlens.session.output_dir`), replace what an earlier run left there and
return the table they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cardlens.operators import bursts, cleaning, graph, habits, homes, labels, quality, trends, vendors
from cardlens.operators.currency import convert_to_usd
from cardlens.operators.dedupe import dedupe_records
from cardlens.plans import inputs
from cardlens.session import output_dir
from cardlens.sources.sinks import read_table, write_table
from cardlens.streaming import feed as feed_ops

# The analysis month and the time split used for training and testing.
MONTH_START = dt.date(2025, 3, 1)
MONTH_SPLIT = dt.date(2025, 3, 16)
MONTH_END = dt.date(2025, 3, 31)
TRAIN_CUTOFF = dt.datetime(2025, 3, 22)


def load_usd_transactions(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Validate both inputs, convert amounts to USD and write the table (replacing earlier output)."""
    tx = inputs.transactions(spark, tables_dir)
    rates = inputs.rates(spark, tables_dir)
    out = out or output_dir(spark, "usd_transactions", tables_dir)
    write_table(convert_to_usd(tx, rates), out)
    return read_table(spark, out)


def dedupe_transactions(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write one record per id to ``unique`` and the records of conflicting ids to ``conflicts``."""
    unique, conflicts = dedupe_records(inputs.transactions(spark, tables_dir))
    out = out or output_dir(spark, "dedupe", tables_dir)
    write_table(conflicts, f"{out}/conflicts")
    write_table(unique, f"{out}/unique")
    return read_table(spark, f"{out}/unique")


def transaction_quality_checks(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write failing rows with their reason and passing rows; return failures per reason."""
    checked = quality.quality_reasons(inputs.transactions(spark, tables_dir), inputs.rates(spark, tables_dir),
                                      inputs.places(spark, tables_dir))
    out = out or output_dir(spark, "quality", tables_dir)
    write_table(checked, f"{out}/checked")
    written = read_table(spark, f"{out}/checked")
    write_table(written.where("reason IS NOT NULL"), f"{out}/quarantine")
    write_table(written.where("reason IS NULL").drop("reason"), f"{out}/clean")
    return quality.reason_counts(read_table(spark, f"{out}/quarantine"))


def merge_label_feedback(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the current label of every transaction id and return it."""
    merged = labels.merge_label_feedback(inputs.transactions(spark, tables_dir), inputs.feedback(spark, tables_dir))
    out = out or output_dir(spark, "labels", tables_dir)
    write_table(merged, out)
    return read_table(spark, out)


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = inputs.transactions(spark, tables_dir)
    current = labels.merge_label_feedback(tx, inputs.feedback(spark, tables_dir))
    return cleaning.clean_transactions(inputs.deduped_transactions(spark, tables_dir), tx, inputs.rates(spark, tables_dir), current)


def clean_transactions(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the clean transaction table for analysis, replacing earlier output, and return it."""
    out = out or output_dir(spark, "clean_transactions", tables_dir)
    write_table(_clean(spark, tables_dir), out)
    return read_table(spark, out)


def compromised_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendors whose visitors' cards turn fraudulent within a week, beside the usual share."""
    return vendors.compromised_vendors(_clean(spark, tables_dir))


def card_testing_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Large online payments that follow a series of small ones at many vendors."""
    return bursts.card_testing_bursts(inputs.payments(spark, tables_dir))


def feed_quarantine(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the rejected feed messages with their reason and return them."""
    out = out or output_dir(spark, "feed_quarantine", tables_dir)
    write_table(feed_ops.quarantined_messages(inputs.feed(spark, tables_dir)), out)
    return read_table(spark, out)


def feed_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_ops.feed_lateness_profile(inputs.feed(spark, tables_dir))


def label_feedback_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.label_feedback_latency(inputs.deduped_transactions(spark, tables_dir),
                                         inputs.feedback(spark, tables_dir))


def currency_risk_encoding(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = TRAIN_CUTOFF) -> DataFrame:
    return labels.currency_risk_encoding(inputs.transactions(spark, tables_dir), cutoff)


def validation_splits(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = TRAIN_CUTOFF,
                      k: int = 5) -> DataFrame:
    return labels.validation_splits(inputs.deduped_transactions(spark, tables_dir), cutoff, k)


def customer_risk_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.customer_risk_profile(inputs.deduped_with_usd(spark, tables_dir))


def daily_fraud_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.daily_fraud_trend(inputs.transactions_with_usd(spark, tables_dir))


def segment_fraud_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.segment_fraud_trend(inputs.transactions(spark, tables_dir))


def currency_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.currency_daily_volume(inputs.transactions_with_usd(spark, tables_dir))


def vendor_daily_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.vendor_daily_spikes(inputs.transactions(spark, tables_dir))


def amount_anomaly_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.amount_anomaly_zscores(inputs.deduped_with_usd(spark, tables_dir))


def adaptive_thresholds(spark: SparkSession, tables_dir: str, q: float = 0.99) -> DataFrame:
    return trends.adaptive_thresholds(inputs.deduped_with_usd(spark, tables_dir), q)


def fraud_rate_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the fraud rate of each channel, currency, country and vendor category shifted most."""
    return trends.fraud_rate_change_points(inputs.transactions(spark, tables_dir), ["channel", "currency", "country", "vendor_category"])


def behaviour_sequence_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unusual each customer's steps between vendor categories are."""
    return habits.behaviour_sequence_anomalies(inputs.deduped_transactions(spark, tables_dir))


def time_of_day_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each payment's time of day lies from the customer's usual time."""
    return habits.time_of_day_anomalies(inputs.deduped_transactions(spark, tables_dir))


def drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.drift_report(inputs.transactions_with_usd(spark, tables_dir), MONTH_START, MONTH_SPLIT, MONTH_END)


def current_customer_homes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return homes.current_customer_homes(inputs.homes(spark, tables_dir))


def country_allowlist_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return homes.country_allowlist_violations(inputs.transactions(spark, tables_dir), inputs.homes(spark, tables_dir))


def customer_country_allowlists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each customer may pay, from home records and legitimate payments."""
    tx = inputs.transactions(spark, tables_dir)
    current = labels.merge_label_feedback(tx, inputs.feedback(spark, tables_dir))
    return homes.customer_country_allowlists(inputs.deduped_transactions(spark, tables_dir), tx, inputs.homes(spark, tables_dir), current)


def device_sharing_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.device_sharing_rings(inputs.transactions(spark, tables_dir))
