"""Distributions of amounts and activity measures per class.

Moments come from one partial aggregation; quantiles from the exact
range-partitioned kernel; histogram bounds and box-plot fences are
per-class rows (at most one per group) broadcast back to the values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.columns import ACTIVITY_COLUMNS, flatten_activity_columns, nan_to_null
from cardlens.operators.quantiles import approx_quantiles, exact_quantiles

LABEL = "is_fraud"


def class_values(usd_tx: DataFrame, label: bool = True, amount: str = "amount") -> DataFrame:
    """``(transaction_id, amount_usd)`` of the rows whose label equals ``label``."""
    return (usd_tx.where(F.col(LABEL) == F.lit(label))
            .select("transaction_id", F.col(amount).alias("amount_usd")))


def labelled_values(usd_tx: DataFrame, amount: str = "amount") -> DataFrame:
    """``(is_fraud, value)`` of labelled rows with a known value."""
    return (usd_tx.where(F.col(LABEL).isNotNull())
            .select(LABEL, nan_to_null(amount).alias("value"))
            .where(F.col("value").isNotNull()))


def activity_values(tx: DataFrame) -> DataFrame:
    """``(metric, is_fraud, value)``: the five flattened activity measures as doubles."""
    flat = tx.where(F.col(LABEL).isNotNull()).select(LABEL, *flatten_activity_columns())
    long = flat.unpivot([LABEL], [F.col(c).cast("double").alias(c) for c in ACTIVITY_COLUMNS],
                        "metric", "value")
    return long.where(F.col("value").isNotNull())


def describe(values: DataFrame, groups: Sequence[str], value: str = "value") -> DataFrame:
    """count, mean, sample std, min, q25, median, q75, max per group."""
    moments = values.groupBy(*groups).agg(
        F.count(value).alias("count"), F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"), F.min(value).alias("min"), F.max(value).alias("max"))
    quart = exact_quantiles(values, groups, value, [0.25, 0.5, 0.75], ["q25", "median", "q75"])
    # At most one row per group on each side.
    joined = moments.join(quart.drop("n"), list(groups), "left")
    return joined.select(*groups, "count", "mean",
                         F.when(F.col("count") >= 2, F.col("std")).alias("std"),
                         "min", "q25", "median", "q75", "max")


def amount_describe_by_label(usd_tx: DataFrame, amount: str = "amount") -> DataFrame:
    return describe(labelled_values(usd_tx, amount), [LABEL])


def activity_describe_by_label(tx: DataFrame) -> DataFrame:
    out = describe(activity_values(tx), ["metric", LABEL])
    return out.select("metric", LABEL, F.col("count").cast("bigint").alias("count"),
                      *[F.col(c).cast("double").alias(c)
                        for c in ["mean", "std", "min", "q25", "median", "q75", "max"]])


def amount_summary(usd_tx: DataFrame, amount: str = "amount") -> DataFrame:
    """One row: n, min, max, mean, median, std of all known converted amounts."""
    vals = usd_tx.select(nan_to_null(amount).alias("value")).where(F.col("value").isNotNull())
    vals = vals.withColumn("_all", F.lit(1))
    stats = describe(vals, ["_all"])
    spark = usd_tx.sparkSession
    base = spark.range(1).select(F.lit(1).alias("_all"))
    return (base.join(stats, "_all", "left")
            .select(F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("n"),
                    "min", "max", "mean", "median", "std"))


def approx_amount_quantiles(usd_tx: DataFrame, amount: str = "amount") -> DataFrame:
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    return approx_quantiles(labelled_values(usd_tx, amount), [LABEL], "value", probs,
                            ["q01", "q25", "q50", "q75", "q99"])


def histogram(values: DataFrame, groups: Sequence[str], bins: int = 50,
              value: str = "value") -> DataFrame:
    """Equal-width bins over each group's own range; empty bins appear with n = 0.

    Bin b covers [lo, hi) with the last bin closed; a constant group is
    widened by 0.5 each way.
    """
    bounds = values.groupBy(*groups).agg(F.min(value).alias("_min"), F.max(value).alias("_max"))
    bounds = bounds.select(
        *groups,
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo0"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi0"))
    bounds = bounds.withColumn("_w", (F.col("_hi0") - F.col("_lo0")) / bins)
    # One row per group: a broadcast side of bounded size.
    keyed = values.join(F.broadcast(bounds), list(groups))
    raw = F.floor((F.col(value) - F.col("_lo0")) / F.col("_w")).cast("int") + 1
    b0 = F.least(F.greatest(raw, F.lit(1)), F.lit(bins))
    lo_of = lambda b: F.col("_lo0") + (b - 1) * F.col("_w")
    hi_of = lambda b: F.col("_lo0") + b * F.col("_w")
    b1 = (F.when((F.col(value) < lo_of(b0)) & (b0 > 1), b0 - 1)
          .when((F.col(value) >= hi_of(b0)) & (b0 < bins), b0 + 1).otherwise(b0))
    counts = keyed.groupBy(*groups, b1.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = bounds.select(*groups, "_lo0", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, [*groups, "bin"], "left")
            .select(*groups, F.col("bin").cast("int").alias("bin"),
                    (F.col("_lo0") + (F.col("bin") - 1) * F.col("_w")).alias("lo"),
                    (F.col("_lo0") + F.col("bin") * F.col("_w")).alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def amount_histogram(usd_tx: DataFrame, bins: int = 50, amount: str = "amount") -> DataFrame:
    return histogram(labelled_values(usd_tx, amount), [LABEL], bins)


def box_fences(values: DataFrame, groups: Sequence[str], whis: float = 1.5,
               value: str = "value") -> DataFrame:
    """q1, median, q3, iqr and the two fences per group."""
    q = exact_quantiles(values, groups, value, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    return q.select(*groups, "q1", "median", "q3", iqr.alias("iqr"),
                    (F.col("q1") - whis * iqr).alias("lower_fence"),
                    (F.col("q3") + whis * iqr).alias("upper_fence"))


def box_stats(values: DataFrame, groups: Sequence[str], whis: float = 1.5,
              value: str = "value") -> DataFrame:
    """Box-plot statistics: quartiles, fences, whiskers clamped to the box, outlier count."""
    fences = box_fences(values, groups, whis, value)
    v = F.col(value)
    # One fence row per group, broadcast to the values.
    keyed = values.join(F.broadcast(fences), list(groups))
    ends = keyed.groupBy(*groups).agg(
        F.min(F.when(v >= F.col("lower_fence"), v)).alias("_lw"),
        F.max(F.when(v <= F.col("upper_fence"), v)).alias("_uw"),
        F.count_if((v < F.col("lower_fence")) | (v > F.col("upper_fence"))).alias("n_outliers"))
    out = fences.join(ends, list(groups), "left")
    return out.select(*groups, "q1", "median", "q3", "iqr", "lower_fence", "upper_fence",
                      F.least(F.col("_lw"), F.col("q1")).alias("lower_whisker"),
                      F.greatest(F.col("_uw"), F.col("q3")).alias("upper_whisker"),
                      F.coalesce(F.col("n_outliers"), F.lit(0)).cast("bigint").alias("n_outliers"))


def amount_box_stats(usd_tx: DataFrame, whis: float = 1.5, amount: str = "amount") -> DataFrame:
    return box_stats(labelled_values(usd_tx, amount), [LABEL], whis)


def activity_box_stats(tx: DataFrame, whis: float = 1.5) -> DataFrame:
    return box_stats(activity_values(tx), ["metric", LABEL], whis)


def box_outliers(usd_tx: DataFrame, whis: float = 1.5, amount: str = "amount") -> DataFrame:
    """Rows whose converted amount lies strictly beyond its class's fences."""
    fences = box_fences(labelled_values(usd_tx, amount), [LABEL], whis)
    rows = (usd_tx.where(F.col(LABEL).isNotNull())
            .select("transaction_id", LABEL, nan_to_null(amount).alias("amount_usd"))
            .where(F.col("amount_usd").isNotNull()))
    keyed = rows.join(F.broadcast(fences.select(LABEL, "lower_fence", "upper_fence")), LABEL)
    side = (F.when(F.col("amount_usd") < F.col("lower_fence"), F.lit("low"))
            .when(F.col("amount_usd") > F.col("upper_fence"), F.lit("high")))
    return (keyed.withColumn("side", side).where(F.col("side").isNotNull())
            .select("transaction_id", LABEL, "amount_usd", "side"))
