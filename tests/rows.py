"""Building small transaction and rate tables for tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cardlens.sources.tables import TRANSACTION_SCHEMA

DEFAULTS = dict(
    transaction_id="TX_0", customer_id="CUST_00000001", card_number=4111111111111111,
    timestamp=dt.datetime(2024, 1, 1, 12, 0), vendor_category="grocery", vendor_type="supermarket",
    vendor="Shop", amount=100.0, currency="USD", country="USA", city="Springfield", city_size="medium",
    card_type="Debit", is_card_present=False, device="Phone", channel="web", device_fingerprint="fp1",
    ip_address="198.51.100.1", is_outside_home_country=False, is_high_risk_vendor=False, is_weekend=False,
    last_hour_activity=(1, 10.0, 1, 1, 10.0), is_fraud=False)


def transactions(spark: SparkSession, rows: list[dict]) -> DataFrame:
    full = []
    for i, r in enumerate(rows):
        d = dict(DEFAULTS, transaction_id=f"TX_{i}")
        d.update(r)
        full.append(tuple(d[f.name] for f in TRANSACTION_SCHEMA.fields))
    return spark.createDataFrame(full, TRANSACTION_SCHEMA)


def rates(spark: SparkSession, rows: list[tuple], currencies: list[str]) -> DataFrame:
    schema = T.StructType([T.StructField("date", T.DateType())]
                          + [T.StructField(c, T.DoubleType()) for c in currencies]
                          + [T.StructField("USD", T.LongType())])
    return spark.createDataFrame([(*r, 1) for r in rows], schema)
