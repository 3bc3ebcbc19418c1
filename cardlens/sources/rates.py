"""The wide daily exchange-rate table: validation and the long form.

Rates are quoted as local units per US dollar.  The table is small (one row
per date) and does not grow with the transaction volume, so validating it
with an action and broadcasting its long form is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlens.sources.tables import SchemaError

DATE_COLUMN = "date"
BASE_CURRENCY = "USD"


class RateConflictError(ValueError):
    """Two different rate rows exist for one date."""


def rate_columns(rates: DataFrame) -> list[str]:
    """Every column except the date, USD included, in table order."""
    return [c for c in rates.columns if c != DATE_COLUMN]


def known_currencies(rates: DataFrame) -> list[str]:
    """Currencies that have a rate column: all columns except date and USD."""
    return [c for c in rates.columns if c not in (DATE_COLUMN, BASE_CURRENCY)]


def validate_rates(rates: DataFrame) -> DataFrame:
    """Check the rate table's columns and dates; return it with exact repeats removed.

    Requires a date column and a USD column; every other column is a currency
    and must be numeric.  Raises :class:`RateConflictError` when one date has
    two different rows.
    """
    fields = {f.name: f.dataType for f in rates.schema.fields}
    if DATE_COLUMN not in fields:
        raise SchemaError("rates: missing column date")
    if BASE_CURRENCY not in fields:
        raise SchemaError("rates: missing column USD")
    if not isinstance(fields[DATE_COLUMN], (T.DateType, T.TimestampType, T.TimestampNTZType, T.StringType)):
        raise SchemaError(f"rates: column date is {fields[DATE_COLUMN].simpleString()}")
    for name in rate_columns(rates):
        if not isinstance(fields[name], T.NumericType):
            raise SchemaError(f"rates: column {name} is {fields[name].simpleString()}, expected a number")
    cols = [F.to_date(F.col(DATE_COLUMN)).alias(DATE_COLUMN)] + [
        F.col(c).cast("double").alias(c) for c in rate_columns(rates)]
    distinct = rates.select(*cols).distinct()
    conflicts = (distinct.groupBy(DATE_COLUMN).count().where(F.col("count") > 1)
                 .select(DATE_COLUMN).limit(5).collect())
    if conflicts:
        dates = ", ".join(str(r[0]) for r in conflicts)
        raise RateConflictError(f"rates: different rows for the same date: {dates}")
    return distinct


def read_rates(spark: SparkSession, path: str) -> DataFrame:
    """Read and validate the wide rate table (see :func:`validate_rates`)."""
    return validate_rates(spark.read.parquet(path))


def rates_long(rates: DataFrame, include_base: bool = True) -> DataFrame:
    """One row per (date, currency): ``date``, ``currency``, ``rate`` (double).

    ``rates`` must already be validated.  With ``include_base`` the USD column
    is kept (rate 1.0); otherwise only convertible currencies appear.
    """
    names = rate_columns(rates) if include_base else known_currencies(rates)
    return rates.unpivot(
        [DATE_COLUMN], [F.col(c).cast("double").alias(c) for c in names], "currency", "rate")
