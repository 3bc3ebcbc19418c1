"""One clean transaction table: unified spellings, dollar amounts beside local ones, current labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.operators.currency import exchange_rates, usd_amount
from cardlens.session import stored
from cardlens.sources.rates import BASE_CURRENCY


def without_spaces(name: str) -> Column:
    """The value without surrounding spaces."""
    return F.trim(F.col(name))


def usual_spellings(rows: DataFrame, column: str) -> DataFrame:
    """``(folded, usual)``: for every value of ``column`` in lower case, how it is written most often.

    Surrounding spaces are ignored; on a tie the spelling that comes first by code point wins.
    """
    counts = rows.where(F.col(column).isNotNull()).groupBy(without_spaces(column).alias("usual")).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(F.lower("usual").alias("folded")).agg(F.min_by("usual", F.struct(-F.col("n"), "usual")).alias("usual"))


def with_usual_spelling(rows: DataFrame, column: str, spellings: DataFrame) -> DataFrame:
    """Replace ``column`` by its usual spelling; nulls stay.

    The spellings are written first, so Spark knows their size: it broadcasts them
    only if they are few, and can otherwise split a value that fills many rows.
    """
    found = stored(spellings, f"spellings-{column}")
    joined = rows.withColumn("_folded", F.lower(without_spaces(column))).join(found, F.col("_folded") == F.col("folded"), "left")
    return joined.withColumn(column, F.coalesce("usual", without_spaces(column))).drop("_folded", "folded", "usual")


def clean_transactions(unique: DataFrame, delivered: DataFrame, rates: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``unique`` with clean currency, vendor and country, their current label, and ``amount_usd``.

    Spellings are counted over ``delivered``, all records with repeats.  ``labels`` has ``transaction_id`` and
    ``label``.  ``amount_usd`` is null if the currency is unknown or has no usable rate that day, so foreign
    money never counts as dollars.
    """
    rows = unique.withColumn("currency", F.upper(without_spaces("currency")))
    for column in ("vendor", "country"):
        rows = with_usual_spelling(rows, column, usual_spellings(delivered, column))
    priced = exchange_rates(rows, rates)
    known = (F.col("currency") == BASE_CURRENCY) | (F.col("rate_status") != "unlisted")
    current = labels.select(F.col("transaction_id").alias("_id"), F.col("label").alias("_label"))
    return (priced.withColumn("amount_usd", F.when(known, usd_amount()))
            .join(current, F.col("transaction_id") == F.col("_id"), "left").withColumn("is_fraud", F.col("_label"))
            .select(*unique.columns, "amount_usd"))
