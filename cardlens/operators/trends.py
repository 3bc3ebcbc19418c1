"""Customer, daily, currency and vendor summaries; distribution drift and amount anomalies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.columns import nan_to_null, txn_date
from cardlens.operators.quantiles import exact_quantiles
from cardlens.session import stored

LABEL = "is_fraud"


def _pct(part, whole):
    return F.try_divide(part * 100.0, whole)


def customer_risk_profile(tx_usd: DataFrame) -> DataFrame:
    """Per customer: rows, cards, devices, countries, dollar volume, fraud share and share abroad."""
    y = F.col(LABEL)
    fp = F.col("device_fingerprint")
    return tx_usd.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.count_distinct("card_number").alias("n_cards"),
        F.count_distinct(F.when(fp != "", fp)).alias("n_devices"),
        F.count_distinct("country").alias("n_countries"),
        F.sum("amount_usd").alias("total_usd"),
        _pct(F.count_if(y), F.count(y)).alias("fraud_pct"),
        _pct(F.count_if(F.col("is_outside_home_country")), F.count(F.lit(1))).alias("abroad_pct"))


def daily_fraud_trend(tx_usd: DataFrame) -> DataFrame:
    """Per calendar date: rows, fraud rows and rate, dollar volume in total and of fraud."""
    y = F.col(LABEL)
    return tx_usd.groupBy(txn_date("timestamp").alias("txn_date")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(y).alias("n_fraud"),
        _pct(F.count_if(y), F.count(y)).alias("fraud_pct"),
        F.sum("amount_usd").alias("usd_total"),
        F.sum(F.when(y, F.col("amount_usd"))).alias("fraud_usd_total"))


def segment_fraud_trend(tx: DataFrame, dimensions: tuple[str, ...] = ("channel", "currency")) -> DataFrame:
    """Fraud rate per date and value of each dimension, beside the segment's usual rate and its share of the day's fraud.

    Rows without a label don't count.  Rows without a value belong to no
    segment but to the day's fraud.
    """
    each = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("segment")) for d in dimensions]))
    daily = (tx.where(F.col(LABEL).isNotNull())
             .select(txn_date("timestamp").alias("txn_date"), F.col(LABEL).alias("_fraud"), each.alias("_of"))
             .groupBy("txn_date", "_of.dimension", "_of.segment")
             .agg(F.count(F.lit(1)).alias("n_total"), F.count_if("_fraud").alias("n_fraud")))
    # One row per date and segment from here on.
    day, segment = Window.partitionBy("txn_date", "dimension"), Window.partitionBy("dimension", "segment")
    return (daily.withColumn("_day_fraud", F.sum("n_fraud").over(day)).where(F.col("segment").isNotNull())
            .select("txn_date", "dimension", "segment", "n_total", "n_fraud",
                    _pct(F.col("n_fraud"), F.col("n_total")).alias("fraud_pct"),
                    _pct(F.sum("n_fraud").over(segment), F.sum("n_total").over(segment)).alias("usual_fraud_pct"),
                    _pct(F.col("n_fraud"), F.col("_day_fraud")).alias("day_fraud_share_pct")))


def currency_daily_volume(tx_usd: DataFrame) -> DataFrame:
    """Per date and stored currency: payments, local volume and dollar volume."""
    return (tx_usd.where(F.col("currency").isNotNull())
            .groupBy(txn_date("timestamp").alias("txn_date"), "currency")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(nan_to_null("amount")).alias("local_total"),
                 F.sum("amount_usd").alias("usd_total")))


def vendor_daily_spikes(tx: DataFrame, lookback: int = 7, min_fraud: int = 5, factor: float = 3.0) -> DataFrame:
    """Vendor days whose fraud count is at least ``min_fraud`` and above ``factor`` times the prior-week mean.

    The per (vendor, date) table has one row per vendor and calendar day, so
    the window over a vendor's days is bounded by the calendar, not the data.
    """
    daily = (tx.where(F.col("vendor").isNotNull())
             .groupBy("vendor", txn_date("timestamp").alias("txn_date"))
             .agg(F.count_if(F.col(LABEL)).alias("n_fraud")))
    span = daily.groupBy("vendor").agg(F.min("txn_date").alias("_first"), F.max("txn_date").alias("_last"))
    days = span.select("vendor", "_first", F.explode(F.sequence("_first", "_last")).alias("txn_date"))
    filled = (days.join(daily, ["vendor", "txn_date"], "left")
              .withColumn("n_fraud", F.coalesce(F.col("n_fraud"), F.lit(0)).cast("bigint")))
    w = Window.partitionBy("vendor").orderBy("txn_date")
    prior = filled.withColumn("baseline", F.avg("n_fraud").over(w.rowsBetween(-lookback, -1))) \
        .withColumn("_days_before", F.datediff("txn_date", "_first"))
    return (prior.where((F.col("_days_before") >= lookback) & (F.col("n_fraud") >= min_fraud)
                        & (F.col("n_fraud") > factor * F.col("baseline")))
            .select("vendor", "txn_date", "n_fraud", "baseline"))


def amount_anomaly_zscores(tx_usd: DataFrame) -> DataFrame:
    """Distance of each amount from the customer's mean, in sample standard deviations.

    The per-customer moments come from a partial aggregation.  They are written
    before they are joined back, as Spark can split the rows of a very large
    customer only where no aggregation feeds the join.
    """
    known = tx_usd.where(F.col("amount_usd").isNotNull())
    stats = stored(known.groupBy("customer_id").agg(F.avg("amount_usd").alias("_mean"),
                                                    F.stddev_samp("amount_usd").alias("_std")), "customer-moments")
    z = F.when(F.col("_std").isNotNull() & (F.col("_std") != 0),
               (F.col("amount_usd") - F.col("_mean")) / F.col("_std"))
    return known.join(stats, "customer_id").select("transaction_id", "customer_id", "amount_usd", z.alias("zscore"))


def adaptive_thresholds(tx_usd: DataFrame, q: float = 0.99) -> DataFrame:
    """Rows above the previous day's ``q`` quantile of amounts in their channel."""
    known = tx_usd.where(F.col("amount_usd").isNotNull()).withColumn("txn_date", txn_date("timestamp"))
    cuts = exact_quantiles(known, ["txn_date", "channel"], "amount_usd", [q], ["threshold"])
    # One row per (date, channel): bounded by the calendar and the channel list.
    next_day = cuts.select(F.date_add("txn_date", 1).alias("txn_date"), "channel", "threshold")
    return (known.join(F.broadcast(next_day), ["txn_date", "channel"])
            .where(F.col("amount_usd") > F.col("threshold"))
            .select("transaction_id", "txn_date", "channel", "amount_usd", "threshold"))


def drift_report(tx_usd: DataFrame, base_start: dt.date, split: dt.date, end: dt.date,
                 n_bins: int = 10, floor: float = 0.0001) -> DataFrame:
    """Amount bins from baseline deciles; counts, shares, fraud rates and PSI terms per period."""
    d = txn_date("timestamp")
    vals = (tx_usd.where(F.col("amount_usd").isNotNull() & (d >= F.lit(base_start)) & (d <= F.lit(end)))
            .select(F.when(d < F.lit(split), F.lit("base")).otherwise(F.lit("cur")).alias("_period"),
                    "amount_usd", LABEL))
    probs = [i / n_bins for i in range(1, n_bins)]
    names = [f"e{i}" for i in range(1, n_bins)]
    edges = exact_quantiles(vals.where(F.col("_period") == "base").withColumn("_all", F.lit(1)),
                            ["_all"], "amount_usd", probs, names)
    # Edges are one row; the join key is a constant so every value meets it.
    keyed = vals.withColumn("_all", F.lit(1)).join(F.broadcast(edges), "_all")
    b = F.lit(1)
    for e in names:
        b = b + (F.col("amount_usd") > F.col(e)).cast("int")
    per = keyed.groupBy(b.alias("bin")).agg(
        F.count_if(F.col("_period") == "base").alias("base_n"),
        F.count_if(F.col("_period") == "cur").alias("cur_n"),
        F.count_if((F.col("_period") == "base") & F.col(LABEL)).alias("_bf"),
        F.count_if((F.col("_period") == "base") & F.col(LABEL).isNotNull()).alias("_bl"),
        F.count_if((F.col("_period") == "cur") & F.col(LABEL)).alias("_cf"),
        F.count_if((F.col("_period") == "cur") & F.col(LABEL).isNotNull()).alias("_cl"))
    edge_list = F.array(*[F.col(e) for e in names])
    grid = edges.select(edge_list.alias("_edges"), F.explode(F.sequence(F.lit(1), F.lit(n_bins))).alias("bin"))
    rows = grid.join(per, "bin", "left").fillna(0, ["base_n", "cur_n", "_bf", "_bl", "_cf", "_cl"])
    everything = Window.partitionBy(F.lit(1))
    base_total = F.sum("base_n").over(everything)
    cur_total = F.sum("cur_n").over(everything)
    rows = rows.withColumn("base_share", F.try_divide(F.col("base_n").cast("double"), base_total)) \
        .withColumn("cur_share", F.try_divide(F.col("cur_n").cast("double"), cur_total))
    bs = F.greatest(F.col("base_share"), F.lit(floor))
    cs = F.greatest(F.col("cur_share"), F.lit(floor))
    return rows.select(
        F.col("bin").cast("int").alias("bin"),
        F.when(F.col("bin") > 1, F.element_at("_edges", F.col("bin") - 1)).alias("lo"),
        F.when(F.col("bin") < n_bins, F.element_at("_edges", F.col("bin"))).alias("hi"),
        F.col("base_n").cast("bigint").alias("base_n"), F.col("cur_n").cast("bigint").alias("cur_n"),
        "base_share", "cur_share",
        _pct(F.col("_bf"), F.when(F.col("_bl") > 0, F.col("_bl"))).alias("base_fraud_pct"),
        _pct(F.col("_cf"), F.when(F.col("_cl") > 0, F.col("_cl"))).alias("cur_fraud_pct"),
        ((cs - bs) * F.log(cs / bs)).alias("psi_term"))


def fraud_rate_change_points(tx: DataFrame, dimensions: list[str], limit: float = 1.63) -> DataFrame:
    """For every segment of each dimension, the day on which its fraud rate shifted most.

    The running fraud count of a steady segment grows in step with its payments.  The day
    after which the two are furthest apart splits the segment into before and after;
    ``statistic`` is that distance over the spread that chance gives it, and a shift counts
    as real above ``limit``, which one steady segment in a hundred exceeds.

    Rows are counted by day before anything is ordered.  Counts are multiplied as
    decimals, which don't overflow.
    """
    labelled = tx.where(F.col(LABEL).isNotNull()).select(txn_date("timestamp").alias("day"), F.col(LABEL).cast("bigint").alias("fraud"), *dimensions)
    daily = (labelled.unpivot(["day", "fraud"], dimensions, "dimension", "segment").where("segment is not null")
             .groupBy("dimension", "segment", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("fraud").alias("f")))
    key = Window.partitionBy("dimension", "segment")
    so_far = key.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = daily.select("dimension", "segment", "day", F.lead("day").over(key.orderBy("day")).alias("change_date"),
                        *[F.sum(c).over(w).cast("decimal(19,0)").alias(a) for a, c, w in
                          (("n_day", "n", so_far), ("f_day", "f", so_far), ("n_all", "n", key), ("f_all", "f", key))])
    distance = F.abs(F.col("n_all") * F.col("f_day") - F.col("f_all") * F.col("n_day"))
    best = (days.where("change_date is not null and f_all > 0 and f_all < n_all").withColumn("distance", distance)
            .groupBy("dimension", "segment").agg(F.max_by(F.struct(*days.columns[2:], "distance"), F.struct("distance", -F.datediff("day", F.lit("1970-01-01")))).alias("b"))
            .select("dimension", "segment", "b.*"))
    n, f, n_day, f_day = (F.col(c).cast("double") for c in ("n_all", "f_all", "n_day", "f_day"))
    statistic = F.col("distance").cast("double") / F.sqrt(n * f * (n - f))
    return best.select("dimension", "segment", "change_date", (100 * f_day / n_day).alias("pct_before"), (100 * (f - f_day) / (n - n_day)).alias("pct_after"),
                       statistic.alias("statistic"), (statistic > limit).alias("changed"))
