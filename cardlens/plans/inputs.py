"""Locating and reading the input tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlens.operators.currency import convert_to_usd, with_usd_amount
from cardlens.sources import rates as rate_source
from cardlens.sources import tables


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_transactions(spark, table_path(tables_dir, "card_txns"))


def raw_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_raw(spark, table_path(tables_dir, "card_txns"))


def rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rate_source.read_rates(spark, table_path(tables_dir, "fx_rates"))


def raw_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_raw(spark, table_path(tables_dir, "fx_rates"))


def homes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_homes(spark, table_path(tables_dir, "customer_homes"))


def places(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_places(spark, table_path(tables_dir, "city_places"))


def feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_feedback(spark, table_path(tables_dir, "label_feedback"))


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_feed(spark, table_path(tables_dir, "txn_feed"))


def payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The online payments of the second processor, exact repeats removed, plus ``amount_usd``."""
    auths = tables.read_auths(spark, table_path(tables_dir, "card_auths"))
    return with_usd_amount(auths, rates(spark, tables_dir), ts="paid_at")


def usd_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 23 transaction columns with ``amount`` in US dollars."""
    return convert_to_usd(transactions(spark, tables_dir), rates(spark, tables_dir))


def transactions_with_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 23 transaction columns plus ``amount_usd``."""
    return with_usd_amount(transactions(spark, tables_dir), rates(spark, tables_dir))


def deduped_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per transaction id; ids whose records conflict are left out."""
    from cardlens.operators.dedupe import dedupe_records
    unique, _ = dedupe_records(transactions(spark, tables_dir))
    return unique


def deduped_with_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated transactions plus ``amount_usd``."""
    return with_usd_amount(deduped_transactions(spark, tables_dir), rates(spark, tables_dir))
