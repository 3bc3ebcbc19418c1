"""Vendors where cards may have been stolen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.session import stored


def compromised_vendors(tx: DataFrame, days: int = 7) -> DataFrame:
    """How often a card's first fraud follows within ``days`` of its first payment at a vendor.

    A first payment counts if the card had no fraud up to then and the table covers the
    whole time after it.  ``lift`` compares the vendor's share of such cards with that over all
    vendors.  ``tx`` has ``card_number, vendor, timestamp, is_fraud``; rows without a card or vendor name no visit.
    """
    rows = tx.where(F.col("card_number").isNotNull())
    seen = stored(rows.groupBy("card_number", "vendor").agg(
        F.min("timestamp").alias("visit"), F.max("timestamp").alias("last"),
        F.min(F.when(F.col("is_fraud"), F.col("timestamp"))).alias("fraud")), "vendor-visits")
    end = seen.agg(F.max("last").cast("string")).first()[0]
    frauds = seen.groupBy("card_number").agg(F.min("fraud").alias("first_fraud")).where("first_fraud is not null")
    until = F.col("visit") + F.make_dt_interval(F.lit(days))
    counted = (seen.where(F.col("vendor").isNotNull() & (until <= F.lit(end).cast("timestamp_ntz"))).join(frauds, "card_number", "left")
               .where(F.col("first_fraud").isNull() | (F.col("first_fraud") > F.col("visit"))))
    found = stored(counted.groupBy("vendor").agg(F.count(F.lit(1)).alias("n_cards"), F.count_if(F.col("first_fraud") <= until).alias("n_hit")),
                   "vendor-hits")
    usual = found.agg(F.try_divide(100.0 * F.sum("n_hit"), F.sum("n_cards"))).first()[0]
    share = 100.0 * F.col("n_hit") / F.col("n_cards")
    return found.select("vendor", "n_cards", "n_hit", share.alias("hit_pct"), F.lit(usual).cast("double").alias("usual_pct"),
                        F.try_divide(share, F.lit(usual).cast("double")).alias("lift"))
