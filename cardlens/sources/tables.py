"""Schemas and validated readers for the input tables.

Every reader takes a path, checks the columns it needs against a declared
schema and returns a lazy DataFrame, so Catalyst can still prune columns and
push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaError(ValueError):
    """An input table lacks a column or has one of the wrong type."""


ACTIVITY_TYPE = T.StructType([
    T.StructField("num_transactions", T.LongType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("unique_merchants", T.LongType()),
    T.StructField("unique_countries", T.LongType()),
    T.StructField("max_single_amount", T.DoubleType()),
])

# The 23 transaction columns in table order.
TRANSACTION_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("card_number", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("vendor_category", T.StringType()),
    T.StructField("vendor_type", T.StringType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("city_size", T.StringType()),
    T.StructField("card_type", T.StringType()),
    T.StructField("is_card_present", T.BooleanType()),
    T.StructField("device", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("device_fingerprint", T.StringType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("is_outside_home_country", T.BooleanType()),
    T.StructField("is_high_risk_vendor", T.BooleanType()),
    T.StructField("is_weekend", T.BooleanType()),
    T.StructField("last_hour_activity", ACTIVITY_TYPE),
    T.StructField("is_fraud", T.BooleanType()),
])
TRANSACTION_COLUMNS = [f.name for f in TRANSACTION_SCHEMA.fields]

HOMES_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("home_country", T.StringType()),
    T.StructField("home_city", T.StringType()),
    T.StructField("home_lat", T.DoubleType()),
    T.StructField("home_lon", T.DoubleType()),
    T.StructField("allowed_countries", T.ArrayType(T.StringType())),
    T.StructField("updated_at", T.TimestampNTZType()),
])

PLACES_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("city_size", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

FEEDBACK_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("is_fraud", T.BooleanType()),
    T.StructField("source", T.StringType()),
    T.StructField("reported_at", T.TimestampNTZType()),
])

AUTHS_SCHEMA = T.StructType([
    T.StructField("auth_id", T.LongType()),
    T.StructField("card_number", T.LongType()),
    T.StructField("paid_at", T.TimestampNTZType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
])

FEED_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
])


def _same_type(actual: T.DataType, expected: T.DataType) -> bool:
    """Type equality that ignores nullability."""
    if isinstance(expected, T.StructType):
        return (isinstance(actual, T.StructType)
                and [f.name for f in actual.fields] == [f.name for f in expected.fields]
                and all(_same_type(a.dataType, e.dataType)
                        for a, e in zip(actual.fields, expected.fields)))
    if isinstance(expected, T.ArrayType):
        return isinstance(actual, T.ArrayType) and _same_type(actual.elementType, expected.elementType)
    return type(actual) is type(expected)


def validate_columns(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Check that ``df`` has every column of ``schema`` with its type; return it projected."""
    present = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in present:
            problems.append(f"missing column {field.name}")
        elif not _same_type(present[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {present[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaError(f"{table}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """The 23-column transaction table, validated, in table order."""
    return validate_columns(spark.read.parquet(path), TRANSACTION_SCHEMA, "transactions")


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Any table as stored, without validation (for profiling)."""
    return spark.read.parquet(path)


def read_homes(spark: SparkSession, path: str) -> DataFrame:
    """Customer home records, one row per (customer_id, updated_at) version."""
    df = validate_columns(spark.read.parquet(path), HOMES_SCHEMA, "customer_homes")
    return df.dropDuplicates(["customer_id", "updated_at"])


def read_places(spark: SparkSession, path: str) -> DataFrame:
    """City reference rows, one per (country, city)."""
    df = validate_columns(spark.read.parquet(path), PLACES_SCHEMA, "city_places")
    return df.dropDuplicates(["country", "city"])


def read_feedback(spark: SparkSession, path: str) -> DataFrame:
    """Label reports as stored."""
    return validate_columns(spark.read.parquet(path), FEEDBACK_SCHEMA, "label_feedback")


def read_auths(spark: SparkSession, path: str) -> DataFrame:
    """Online payments, exact repeats removed."""
    return validate_columns(spark.read.parquet(path), AUTHS_SCHEMA, "card_auths").dropDuplicates()


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Raw feed messages as stored."""
    return validate_columns(spark.read.parquet(path), FEED_SCHEMA, "txn_feed")
