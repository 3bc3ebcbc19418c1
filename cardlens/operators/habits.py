"""Payments that don't fit the customer's habits: an unusual order of shops, an unusual time of day."""

from __future__ import annotations

from math import pi

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.columns import txn_date
from cardlens.operators.features import ORDER, hour_chunk
from cardlens.operators.sequence import by_size, last_rows, prefix_sums, previous_row
from cardlens.session import stored

HOURS = 24


def earlier_days(steps: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``(keys, txn_date, name)``: for each day with steps, how many there were on the days before.

    Steps are counted by day first, so no key holds more rows than there are days.
    """
    before = Window.partitionBy(*keys).orderBy("txn_date").rowsBetween(Window.unboundedPreceding, -1)
    daily = steps.groupBy(*keys, "txn_date").agg(F.count(F.lit(1)).alias("_n"))
    return daily.select(*keys, "txn_date", F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("double").alias(name))


def behaviour_sequence_anomalies(tx: DataFrame, own_weight: float = 10.0, recent: int = 5) -> DataFrame:
    """How unexpected each step of a customer from one vendor category to the next is.

    A step's probability comes from the steps of earlier days: the customer's own from
    that category, filled up with ``own_weight`` steps spread as all customers' are.
    ``surprise`` is minus its logarithm, and ``recent_surprise`` the mean over the customer's
    last ``recent`` steps up to this one.  ``tx`` has one row per transaction.
    """
    rows = tx.select(*ORDER, "customer_id", F.col("vendor_category").alias("category"))

    def with_before(part: DataFrame, chunk: Column | None) -> DataFrame:
        return previous_row(part, ["customer_id"], ORDER, ["category"], chunk, name="before")

    def with_recent(part: DataFrame, chunk: Column | None) -> DataFrame:
        return last_rows(part, ["customer_id"], ORDER, ["surprise"], recent, chunk)

    steps = (by_size(rows, "customer_id", with_before, hour_chunk()).where("before is not null")
             .select(*ORDER, "customer_id", F.col("before.category").alias("prev_category"), "category", txn_date("timestamp").alias("txn_date")))
    steps = stored(steps, "category-steps")
    pair = ["prev_category", "category"]
    own = earlier_days(steps, ["customer_id", *pair], "own_pair").join(
        earlier_days(steps, ["customer_id", "prev_category"], "own_all"), ["customer_id", "prev_category", "txn_date"])
    # Categories and days: the tables of all customers together stay small.
    first_days = steps.groupBy("category").agg(F.min("txn_date").alias("first_day"))
    days = steps.select("txn_date").distinct()
    seen = (days.join(first_days, F.col("first_day") < F.col("txn_date"), "left").groupBy("txn_date")
            .agg(F.count("first_day").cast("double").alias("categories")))
    general = (earlier_days(steps, pair, "all_pair").join(earlier_days(steps, ["prev_category"], "all_all"), ["prev_category", "txn_date"])
               .join(seen, "txn_date")
               .select(*pair, "txn_date", ((F.col("all_pair") + 1) / (F.col("all_all") + F.col("categories") + 1)).alias("general")))
    chance = (F.col("own_pair") + own_weight * F.col("general")) / (F.col("own_all") + own_weight)
    daily = stored(own.join(general, [*pair, "txn_date"]).select("customer_id", *pair, "txn_date", (F.lit(0.0) - F.log(chance)).alias("surprise")), "step-surprise")
    scored = stored(steps.join(daily, ["customer_id", *pair, "txn_date"]), "scored-steps")
    last = by_size(scored, "customer_id", with_recent, hour_chunk())
    total = F.aggregate("recent", F.lit(0.0), lambda a, r: a + r["surprise"])
    return last.select("transaction_id", "customer_id", *pair, "surprise", (total / F.size("recent")).alias("recent_surprise"))


def time_of_day_anomalies(tx: DataFrame, least_earlier: int = 5) -> DataFrame:
    """How far each payment's time of day lies from the customer's usual time, on a circle of 24 hours.

    The usual time is the direction of the mean of the earlier payments' places on the circle, and
    ``concentration`` the length of that mean: 1 if all fall at one time, near 0 if they are spread evenly.
    Customers need ``least_earlier`` payments before a payment is judged.
    """
    midnight = F.date_trunc("day", F.col("timestamp"))
    angle = F.timestamp_diff("MICROSECOND", midnight, F.col("timestamp")) / 86_400_000_000 * (2 * pi)
    rows = prefix_sums(tx.select(*ORDER, "customer_id", angle.alias("angle")), ["customer_id"], ORDER,
                       {"n": F.lit(1), "x": F.cos("angle"), "y": F.sin("angle")}, hour_chunk()).where(F.col("n") >= least_earlier)
    length = F.least(F.sqrt(F.col("x") * F.col("x") + F.col("y") * F.col("y")) / F.col("n"), F.lit(1.0))
    usual = F.pmod(F.atan2("y", "x") * (HOURS / 2 / pi), F.lit(float(HOURS)))
    rows = rows.withColumn("concentration", length).withColumn("usual_hour", F.when(length >= 0.000001, usual))
    apart = F.abs(F.col("angle") * (HOURS / 2 / pi) - F.col("usual_hour"))
    off = F.least(apart, HOURS - apart)
    spread = F.greatest(HOURS / 2 / pi * F.sqrt(-2 * F.log("concentration")), F.lit(1.0))

    def rounded(value: Column, name: str) -> Column:
        return F.round(value, 6).alias(name)

    hour = F.round("usual_hour", 6)
    return rows.select("transaction_id", "customer_id", F.col("n").cast("bigint").alias("n_earlier"), rounded(F.col("concentration"), "concentration"),
                       F.when(hour == HOURS, 0.0).otherwise(hour).alias("usual_hour"), rounded(off, "hours_off"), rounded(off / spread, "zscore"))
