"""Currency conversion: daily rates joined to transactions by calendar date.

The long rate table has one row per (date, currency); it grows with the
number of days, not with the transactions, so it is broadcast and the fact
table is never shuffled for the conversion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.columns import nan_to_null, txn_date
from cardlens.sources.rates import DATE_COLUMN, known_currencies, rate_columns, rates_long


def exchange_rates(tx: DataFrame, rates: DataFrame, currency: str = "currency",
                   ts: str = "timestamp") -> DataFrame:
    """Add ``txn_date``, ``rate_status`` and ``rate`` to every transaction row.

    ``rate_status`` is ``unlisted`` when the currency is not exactly a rate
    column (USD, null and differently written codes included; rate 1.0),
    ``missing`` when the date has no rate row or the cell is null (rate null)
    and ``listed`` otherwise (the cell, 0 kept).  ``rates`` must be validated.
    """
    known = known_currencies(rates)
    long = (rates_long(rates, include_base=False)
            .select(F.col(DATE_COLUMN).alias("_rate_date"),
                    F.col("currency").alias("_rate_currency"),
                    F.col("rate").alias("_rate_value")))
    with_date = tx.withColumn("txn_date", txn_date(ts))
    joined = with_date.join(
        F.broadcast(long),
        (with_date["txn_date"] == long["_rate_date"]) & (with_date[currency] == long["_rate_currency"]),
        "left")
    listed = F.col(currency).isin(known) if known else F.lit(False)
    listed = F.coalesce(listed, F.lit(False))
    status = (F.when(~listed, F.lit("unlisted"))
              .when(F.col("_rate_value").isNull(), F.lit("missing"))
              .otherwise(F.lit("listed")))
    rate = F.when(~listed, F.lit(1.0)).otherwise(F.col("_rate_value"))
    return (joined.withColumn("rate_status", status).withColumn("rate", rate)
            .drop("_rate_date", "_rate_currency", "_rate_value"))


def usd_amount(amount: str = "amount", rate: str = "rate"):
    """Amount divided by rate; null for a null or NaN amount, a null rate or a zero rate."""
    return F.try_divide(nan_to_null(amount), F.col(rate))


def convert_to_usd(tx: DataFrame, rates: DataFrame) -> DataFrame:
    """Replace ``amount`` by its US-dollar value; every other column is unchanged.

    Output rows equal input rows, in the same columns and order.  The
    activity record keeps its local-currency amounts.
    """
    cols = tx.columns
    converted = exchange_rates(tx, rates).withColumn("amount", usd_amount())
    return converted.select(*cols)


def with_usd_amount(tx: DataFrame, rates: DataFrame, name: str = "amount_usd", ts: str = "timestamp") -> DataFrame:
    """Keep the local ``amount`` and add the US-dollar amount as ``name``; ``ts`` names the time of payment."""
    cols = tx.columns
    converted = exchange_rates(tx, rates, ts=ts).withColumn(name, usd_amount())
    return converted.select(*cols, name)


def converted_range(usd_tx: DataFrame, amount: str = "amount") -> DataFrame:
    """Smallest and largest converted amount, nulls ignored."""
    return usd_tx.agg(F.min(amount).alias("min_usd"), F.max(amount).alias("max_usd"))


def rate_coverage(raw_rates: DataFrame) -> DataFrame:
    """First and last date, stored rows, distinct dates and the comma-joined currency columns."""
    names = ",".join(rate_columns(raw_rates))
    d = F.to_date(F.col(DATE_COLUMN))
    return raw_rates.agg(
        F.min(d).alias("first_date"), F.max(d).alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(d).alias("n_dates"),
    ).withColumn("currencies", F.lit(names))


def rate_gap_report(tx: DataFrame, rates: DataFrame, ts: str = "timestamp",
                    currency: str = "currency") -> DataFrame:
    """Every (date, currency) in the transaction period with no usable rate.

    Dates run from the first to the last transaction date; ``problem`` is
    ``no_row``, ``null_rate`` or ``zero_rate``; ``n_transactions`` counts the
    transactions of that date in exactly that currency.
    """
    known = known_currencies(rates)
    span = tx.agg(F.min(txn_date(ts)).alias("lo"), F.max(txn_date(ts)).alias("hi"))
    grid = (span.where(F.col("lo").isNotNull())
            .select(F.explode(F.sequence("lo", "hi")).alias("date"))
            .select("date", F.explode(F.array(*[F.lit(c) for c in known])).alias("currency")))
    long = rates_long(rates, include_base=False)
    # A date without a rate row has no entry in the long form at all.
    dates_present = rates.select(F.col(DATE_COLUMN).alias("date")).withColumn("_has_row", F.lit(True))
    gaps = (grid.join(F.broadcast(long), ["date", "currency"], "left")
            .join(F.broadcast(dates_present), "date", "left")
            .withColumn("problem",
                        F.when(F.col("_has_row").isNull(), F.lit("no_row"))
                        .when(F.col("rate").isNull(), F.lit("null_rate"))
                        .when(F.col("rate") == 0, F.lit("zero_rate")))
            .where(F.col("problem").isNotNull())
            .select("date", "currency", "problem"))
    counts = (tx.where(F.col(currency).isin(known))
              .groupBy(txn_date(ts).alias("date"), F.col(currency).alias("currency"))
              .agg(F.count(F.lit(1)).alias("n_transactions")))
    return (gaps.join(counts, ["date", "currency"], "left")
            .select("date", "currency", "problem",
                    F.coalesce("n_transactions", F.lit(0)).cast("bigint").alias("n_transactions")))
