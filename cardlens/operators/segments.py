"""Fraud rates by segment, all built on one kernel.

``label_rate`` counts legitimate and fraud rows per key with partial
(map-side) aggregation, so a key holding a large share of the rows costs one
small partial buffer per task rather than a skewed shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.columns import WEEKDAY_NAMES, day_index, day_name, hour_of_day

LABEL = "is_fraud"

# The nine categorical and flag dimensions of the segment breakdowns.
DIMENSIONS = ["vendor_category", "vendor_type", "card_type", "channel", "city_size",
              "is_card_present", "is_outside_home_country", "is_high_risk_vendor", "is_weekend"]
# The four boolean flags among them.
FLAGS = ["is_card_present", "is_outside_home_country", "is_high_risk_vendor", "is_weekend"]

KERNEL_COLUMNS = ["n_legit", "n_fraud", "n_total", "legit_pct", "fraud_pct"]


def _pct(part: Column, whole: Column) -> Column:
    return F.try_divide(part * 100.0, whole)


def rate_columns(n_legit: Column, n_fraud: Column) -> list[Column]:
    """The kernel's five count and percentage columns from two counts."""
    total = n_legit + n_fraud
    return [n_legit.alias("n_legit"), n_fraud.alias("n_fraud"), total.alias("n_total"),
            _pct(n_legit, total).alias("legit_pct"), _pct(n_fraud, total).alias("fraud_pct")]


def label_rate(df: DataFrame, keys: Sequence[str | Column], y: str = LABEL) -> DataFrame:
    """``(keys..., n_legit, n_fraud, n_total, legit_pct, fraud_pct)``.

    Rows with a null label or any null key are left out; percentages run
    from 0 to 100 within each key; only keys with a labelled row appear.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    labelled = df.where(F.col(y).isNotNull())
    for k in key_cols:
        labelled = labelled.where(k.isNotNull())
    agg = labelled.groupBy(*key_cols).agg(
        F.count_if(~F.col(y)).alias("_legit"), F.count_if(F.col(y)).alias("_fraud"))
    names = [c for c in agg.columns if c not in ("_legit", "_fraud")]
    return agg.select(*names, *rate_columns(F.col("_legit"), F.col("_fraud")))


def _dimension_values(dims: Sequence[str]) -> Column:
    """An array of (dimension, value-as-string) structs, one per dimension."""
    return F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                     for d in dims])


def value_counts(df: DataFrame, dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """``(dimension, value, n)`` for every non-null value of each dimension present."""
    dims = [d for d in dims if d in df.columns]
    pairs = df.select(F.inline(_dimension_values(dims))).where(F.col("value").isNotNull())
    return pairs.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n"))


def fraud_rate_by_category(df: DataFrame, dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Kernel over every value of the nine dimensions in one scan and one shuffle."""
    dims = [d for d in dims if d in df.columns]
    pairs = (df.where(F.col(LABEL).isNotNull())
             .select(F.col(LABEL), F.inline(_dimension_values(dims))))
    return label_rate(pairs, ["dimension", "value"])


def fraud_rate_by_flag(df: DataFrame, flags: Sequence[str] = FLAGS) -> DataFrame:
    """``(flag, value, fraud_pct)`` for both values of each boolean flag."""
    pairs = F.array(*[F.struct(F.lit(f).alias("flag"), F.col(f).alias("value")) for f in flags])
    rows = (df.where(F.col(LABEL).isNotNull()).select(F.col(LABEL), F.inline(pairs))
            .where(F.col("value").isNotNull()))
    return rows.groupBy("flag", "value").agg(
        (F.avg(F.col(LABEL).cast("int")) * 100.0).alias("fraud_pct"))


def label_crosstab(df: DataFrame, key: str = "vendor") -> DataFrame:
    """``(key, n_legit, n_fraud)`` for every non-null key; empty cells are 0."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count_if(~F.col(LABEL)).alias("n_legit"), F.count_if(F.col(LABEL)).alias("n_fraud")))


def class_balance(df: DataFrame) -> DataFrame:
    """``(is_fraud, n, pct)``; a null label is its own row and counts in every share."""
    counts = df.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n"))
    # At most three rows (false, true, null), so an unpartitioned window is cheap here.
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))
    return counts.select(LABEL, "n", _pct(F.col("n"), total).alias("pct"))


def fraud_rate_by_weekday(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Always seven rows, Monday to Sunday; a day without labelled rows has zero counts."""
    spark = df.sparkSession
    rates = label_rate(df.withColumn("day_index", day_index(ts)), ["day_index"])
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    days = spark.range(1, 8).select(F.col("id").cast("int").alias("day_index"))
    days = days.withColumn("day_of_week", F.element_at(names, F.col("day_index")))
    joined = F.broadcast(days).join(rates, "day_index", "left")
    n_legit = F.coalesce(F.col("n_legit"), F.lit(0)).cast("bigint")
    n_fraud = F.coalesce(F.col("n_fraud"), F.lit(0)).cast("bigint")
    return joined.select("day_index", "day_of_week", *rate_columns(n_legit, n_fraud))


def fraud_rate_by_hour(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    return label_rate(df.withColumn("hour", hour_of_day(ts)), ["hour"])


def fraud_rate_by_weekday_hour(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    keyed = df.withColumn("day_index", day_index(ts)).withColumn("hour", hour_of_day(ts))
    return label_rate(keyed, ["day_index", "hour"])


def fraud_rate_by(df: DataFrame, key: str) -> DataFrame:
    """The kernel on one stored column (currency, country, city ...)."""
    return label_rate(df, [key])


def top_k(rates: DataFrame, key: str, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows in ``order`` with a 1-based ``rank``.

    The input is an aggregate with one row per key of a small domain
    (countries, cities), so one ordered window over it is cheap.
    """
    w = Window.orderBy(*order)
    ranked = rates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("rank", key, *KERNEL_COLUMNS)


def top_by_fraud_rate(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    return top_k(fraud_rate_by(df, key), key, [F.desc("fraud_pct"), F.asc(key)], k)


def top_by_volume(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    return top_k(fraud_rate_by(df, key), key, [F.desc("n_total"), F.asc(key)], k)


def top_vendors_per_category(df: DataFrame, k: int = 5) -> DataFrame:
    """Per vendor category, the ``k`` vendors with most fraud rows (ties by vendor name)."""
    per_vendor = (df.where(F.col("vendor").isNotNull() & F.col(LABEL).isNotNull())
                  .groupBy("vendor_category", "vendor")
                  .agg(F.count_if(F.col(LABEL)).alias("n_fraud"), F.count(F.lit(1)).alias("n_total"))
                  .where(F.col("n_fraud") > 0))
    w = Window.partitionBy("vendor_category").orderBy(F.desc("n_fraud"), F.asc("vendor"))
    return (per_vendor.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("vendor_category", "rank", "vendor", "n_fraud", "n_total"))


def mean_amount_by_currency(usd_tx: DataFrame, amount: str = "amount") -> DataFrame:
    """``(currency, legit_mean, fraud_mean)``; an empty cell stays null."""
    y = F.col(LABEL)
    return (usd_tx.where(y.isNotNull() & F.col("currency").isNotNull()).groupBy("currency")
            .agg(F.avg(F.when(~y, F.col(amount))).alias("legit_mean"),
                 F.avg(F.when(y, F.col(amount))).alias("fraud_mean")))


def currency_fraud_overview(usd_tx: DataFrame, amount: str = "amount") -> DataFrame:
    """Fraud rate and class mean amounts per original currency, ranked by rate."""
    y = F.col(LABEL)
    per = (usd_tx.where(y.isNotNull() & F.col("currency").isNotNull()).groupBy("currency")
           .agg(F.count(F.lit(1)).alias("n_total"), F.count_if(y).alias("n_fraud"),
                F.avg(F.when(~y, F.col(amount))).alias("legit_mean_usd"),
                F.avg(F.when(y, F.col(amount))).alias("fraud_mean_usd"))
           .withColumn("fraud_pct", _pct(F.col("n_fraud"), F.col("n_total"))))
    # One row per currency code: a small domain, ranked in one window.
    w = Window.orderBy(F.desc("fraud_pct"), F.asc("currency"))
    return per.select("currency", "n_total", "n_fraud", "fraud_pct", "legit_mean_usd",
                      "fraud_mean_usd", F.row_number().over(w).alias("rank"))


def currency_risk_tiers(df: DataFrame) -> DataFrame:
    """Currencies ranked by fraud rate and labelled high or low against the overall rate.

    One rollup gives the per-currency counts and the grand total together, so
    the overall rate (null currencies included) needs no second scan or join.
    """
    y = F.col(LABEL)
    rolled = (df.where(y.isNotNull()).rollup("currency")
              .agg(F.count(F.lit(1)).alias("n_total"), F.count_if(y).alias("n_fraud"),
                   F.grouping("currency").alias("_total_row")))
    everything = Window.partitionBy(F.lit(1))
    with_overall = rolled.withColumn(
        "overall_pct",
        F.max(F.when(F.col("_total_row") == 1, _pct(F.col("n_fraud"), F.col("n_total")))).over(everything))
    per = (with_overall.where((F.col("_total_row") == 0) & F.col("currency").isNotNull())
           .withColumn("fraud_pct", _pct(F.col("n_fraud"), F.col("n_total"))))
    w = Window.orderBy(F.desc("fraud_pct"))
    return per.select("currency", "n_total", "fraud_pct", "overall_pct",
                      F.dense_rank().over(w).alias("rank"),
                      F.when(F.col("fraud_pct") > F.col("overall_pct"), F.lit("high"))
                      .otherwise(F.lit("low")).alias("tier"))


def night_risk(df: DataFrame, start: int = 22, end: int = 6, ts: str = "timestamp") -> DataFrame:
    """Kernel on ``night`` (hour >= start or hour < end, wrapping midnight) against ``day``."""
    h = hour_of_day(ts)
    night = (h >= start) | (h < end) if start > end else (h >= start) & (h < end)
    keyed = df.withColumn("period", F.when(night, F.lit("night")).otherwise(F.lit("day")))
    return label_rate(keyed, ["period"])


# US-dollar bands of the amount review levels: lower bounds, inclusive.
REVIEW_BANDS = [("standard", 100.0), ("enhanced", 1000.0), ("manual", 5000.0)]


def amount_review_tiers(usd_tx: DataFrame, amount: str = "amount") -> DataFrame:
    """Kernel per review band: none < 100 <= standard < 1000 <= enhanced < 5000 <= manual."""
    a = F.col(amount)
    tier = F.when(a.isNull(), F.lit("unknown"))
    for name, lower in reversed(REVIEW_BANDS):
        tier = tier.when(a >= lower, F.lit(name))
    tier = tier.otherwise(F.lit("none"))
    return label_rate(usd_tx.withColumn("tier", tier), ["tier"])
