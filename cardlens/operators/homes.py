"""Customer home records: the current version and allowed-country checks at payment time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.operators.features import homes_in_force

HOME_COLUMNS = ["customer_id", "home_country", "home_city", "home_lat", "home_lon", "allowed_countries", "updated_at"]


def current_customer_homes(homes: DataFrame) -> DataFrame:
    """One row per customer: the version with the latest ``updated_at``, unchanged."""
    latest = homes.groupBy("customer_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in HOME_COLUMNS]), F.col("updated_at")).alias("_h"))
    return latest.select("_h.*")


def country_allowlist_violations(tx: DataFrame, homes: DataFrame) -> DataFrame:
    """Rows paid in a country outside the allowed list of the home record in force then."""
    base = tx.select("transaction_id", "customer_id", "timestamp", "country")
    with_home = homes_in_force(base, homes, ["allowed_countries"])
    allowed = F.col("allowed_countries")
    bad = (allowed.isNotNull() & (F.size(allowed) > 0) & F.col("country").isNotNull()
           & ~F.array_contains(allowed, F.col("country")))
    return with_home.where(bad).select("transaction_id", "customer_id", "timestamp", "country", "allowed_countries")


def customer_country_allowlists(unique: DataFrame, delivered: DataFrame, homes: DataFrame, labels: DataFrame) -> DataFrame:
    """``(customer_id, countries)``: where each customer may pay, for all customers of ``delivered`` and ``homes``.

    These are the home country and allowed countries of the current home record, and every country where a
    transaction of ``unique`` (one row per id) is labelled legitimate.  ``labels`` has ``transaction_id`` and ``label``.
    The list is sorted by code point and empty, never null, without any.
    """
    current = current_customer_homes(homes)
    legitimate = labels.where("not label").select("transaction_id")
    known = (current.select("customer_id", F.col("home_country").alias("country"))
             .union(current.select("customer_id", F.explode("allowed_countries")))
             .union(unique.join(legitimate, "transaction_id", "left_semi").select("customer_id", "country")))
    everyone = delivered.select("customer_id", F.lit(None).cast("string")).union(current.select("customer_id", F.lit(None).cast("string")))
    return known.union(everyone).groupBy("customer_id").agg(F.array_sort(F.collect_set("country")).alias("countries"))
