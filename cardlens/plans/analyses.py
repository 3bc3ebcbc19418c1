"""The descriptive analyses, each as ``f(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding ``card_txns.parquet``, ``fx_rates.parquet``
and the other input tables.  Every function returns a lazy DataFrame; the
caller decides whether to show, write or collect it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.columns import day_index, day_name, flatten_activity_columns, hour_of_day, txn_date
from cardlens.operators import correlation, currency, distributions, patterns, profile, rules, segments
from cardlens.plans import inputs
from cardlens.sources.rates import rates_long


# Currency conversion and the rate table.

def convert_to_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.usd_transactions(spark, tables_dir)


def daily_rates_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates_long(inputs.rates(spark, tables_dir), include_base=True)


def exchange_rate_per_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = inputs.transactions(spark, tables_dir)
    joined = currency.exchange_rates(tx, inputs.rates(spark, tables_dir))
    return joined.select("transaction_id", "txn_date", "currency", "rate_status", "rate")


def converted_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return currency.converted_range(inputs.usd_transactions(spark, tables_dir))


def rate_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return currency.rate_coverage(inputs.raw_rates(spark, tables_dir))


def rate_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return currency.rate_gap_report(inputs.transactions(spark, tables_dir), inputs.rates(spark, tables_dir))


# Row-level projections.

def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = inputs.transactions(spark, tables_dir)
    return tx.select("transaction_id", "timestamp", txn_date("timestamp").alias("txn_date"),
                     hour_of_day("timestamp").alias("hour"), day_name("timestamp").alias("day_of_week"),
                     day_index("timestamp").alias("day_index"))


def flatten_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = inputs.transactions(spark, tables_dir)
    return tx.select("transaction_id", *flatten_activity_columns())


def class_amounts(spark: SparkSession, tables_dir: str, label: bool = True) -> DataFrame:
    return distributions.class_values(inputs.usd_transactions(spark, tables_dir), label)


def numeric_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation.numeric_feature_matrix(inputs.usd_transactions(spark, tables_dir))


# Profiles.

def _both_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {"card_txns": inputs.raw_transactions(spark, tables_dir),
            "fx_rates": inputs.raw_rates(spark, tables_dir)}


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.table_shape(_both_tables(spark, tables_dir))


def schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.schema_profile(spark, _both_tables(spark, tables_dir))


def column_size_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.column_size_profile(inputs.raw_transactions(spark, tables_dir))


def missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.missing_values(inputs.raw_transactions(spark, tables_dir))


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.distinct_counts(inputs.transactions(spark, tables_dir))


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_distinct_counts(inputs.transactions(spark, tables_dir))


def amount_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.amount_summary(inputs.usd_transactions(spark, tables_dir))


def time_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.time_span(inputs.transactions(spark, tables_dir))


def head_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return profile.head_rows(inputs.usd_transactions(spark, tables_dir), n)


def head_rates(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first rows of the rate table as stored, repeated dates included."""
    rates = inputs.raw_rates(spark, tables_dir)
    return profile.head_rows(rates, n, ["date", *[c for c in rates.columns if c != "date"]])


def tail_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return profile.tail_rows(inputs.usd_transactions(spark, tables_dir), n)


# Segments.

def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.class_balance(inputs.transactions(spark, tables_dir))


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.value_counts(inputs.transactions(spark, tables_dir))


def label_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.label_crosstab(inputs.transactions(spark, tables_dir), "vendor")


def fraud_rate_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.fraud_rate_by_weekday(inputs.transactions(spark, tables_dir))


def fraud_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.fraud_rate_by_hour(inputs.transactions(spark, tables_dir))


def fraud_rate_by_weekday_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.fraud_rate_by_weekday_hour(inputs.transactions(spark, tables_dir))


def fraud_rate_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.fraud_rate_by(inputs.transactions(spark, tables_dir), "currency")


def fraud_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.fraud_rate_by_category(inputs.transactions(spark, tables_dir))


def fraud_rate_by_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.fraud_rate_by_flag(inputs.transactions(spark, tables_dir))


def fraud_rate_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.fraud_rate_by(inputs.transactions(spark, tables_dir), "country")


def fraud_rate_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.fraud_rate_by(inputs.transactions(spark, tables_dir), "city")


def mean_amount_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.mean_amount_by_currency(inputs.usd_transactions(spark, tables_dir))


def currency_fraud_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.currency_fraud_overview(inputs.usd_transactions(spark, tables_dir))


def top_countries_by_fraud_rate(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return segments.top_by_fraud_rate(inputs.transactions(spark, tables_dir), "country", k)


def top_countries_by_volume(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return segments.top_by_volume(inputs.transactions(spark, tables_dir), "country", k)


def top_cities_by_fraud_rate(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return segments.top_by_fraud_rate(inputs.transactions(spark, tables_dir), "city", k)


def top_vendors_per_category(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return segments.top_vendors_per_category(inputs.transactions(spark, tables_dir), k)


def currency_risk_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.currency_risk_tiers(inputs.transactions(spark, tables_dir))


def night_risk(spark: SparkSession, tables_dir: str, start: int = 22, end: int = 6) -> DataFrame:
    return segments.night_risk(inputs.transactions(spark, tables_dir), start, end)


def amount_review_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.amount_review_tiers(inputs.usd_transactions(spark, tables_dir))


# Distributions.

def amount_describe_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.amount_describe_by_label(inputs.usd_transactions(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.approx_amount_quantiles(inputs.usd_transactions(spark, tables_dir))


def activity_describe_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.activity_describe_by_label(inputs.transactions(spark, tables_dir))


def amount_histogram(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    return distributions.amount_histogram(inputs.usd_transactions(spark, tables_dir), bins)


def amount_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.amount_box_stats(inputs.usd_transactions(spark, tables_dir))


def activity_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.activity_box_stats(inputs.transactions(spark, tables_dir))


def box_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.box_outliers(inputs.usd_transactions(spark, tables_dir))


def class_amount_contrast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.class_amount_contrast(inputs.usd_transactions(spark, tables_dir))


# Correlation.

def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation.correlation_matrix(numeric_feature_matrix(spark, tables_dir))


def target_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation.target_correlations(correlation_matrix(spark, tables_dir))


def correlation_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation.correlation_pairs(correlation_matrix(spark, tables_dir))


# Screening rules.

def rule_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.rule_flags(inputs.transactions_with_usd(spark, tables_dir))


def fraud_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combinations of up to three properties with much more fraud than each alone, as candidates for new rules."""
    names = [*segments.DIMENSIONS, "currency", "country"]
    found = {name: F.col(name) for name in names} | {
        "over_1000": rules.rule_columns()["over_1000"], "night": hour_of_day("timestamp").isin(rules.NIGHT_HOURS)}
    return patterns.fraud_patterns(inputs.transactions_with_usd(spark, tables_dir), found)


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.rule_flags(inputs.transactions_with_usd(spark, tables_dir),
                            keep=["transaction_id", "timestamp", "is_fraud"])


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.classification_metrics(_scored(spark, tables_dir))


def rule_backtest_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.rule_backtest_by_day(_scored(spark, tables_dir))
