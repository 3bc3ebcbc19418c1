"""Parsing and validating raw feed messages.

Payloads are parsed once into Spark's VARIANT type (``try_parse_json``),
which keeps JSON types, so the checks can tell a JSON number from a quoted
string and a JSON null from an absent field without any Python per row.
The same expressions serve the batch analyses and the streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.sources.tables import ACTIVITY_TYPE, TRANSACTION_SCHEMA

# Payload fields: the transaction columns other than the label.
PAYLOAD_FIELDS = [f for f in TRANSACTION_SCHEMA.fields if f.name != "is_fraud"]
REQUIRED_STRINGS = ["transaction_id", "customer_id", "timestamp"]
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?$"
NUMBER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT"]


def _json_type(v: Column, field: str) -> Column:
    """The JSON type of a top-level field: 'STRING', 'BIGINT', 'VOID' (null), ... or null when absent."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{field}", "variant"))


def rejection_reason(payload: str = "payload") -> Column:
    """'not_json', 'missing_field', 'bad_timestamp', 'bad_amount' or null for a valid message."""
    v = F.try_parse_json(F.col(payload))
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    missing = F.lit(False)
    for f in REQUIRED_STRINGS:
        missing = missing | F.coalesce(_json_type(v, f) != "STRING", F.lit(True))
    ts = F.try_variant_get(v, "$.timestamp", "string")
    bad_ts = ~F.coalesce(ts.rlike(TIMESTAMP_PATTERN), F.lit(False))
    amount_type = _json_type(v, "amount")
    numeric = amount_type.isin(NUMBER_TYPES) | amount_type.startswith("DECIMAL")
    bad_amount = amount_type.isNotNull() & (amount_type != "VOID") & ~F.coalesce(numeric, F.lit(False))
    return (F.when(F.col(payload).isNull() | ~is_object, F.lit("not_json"))
            .when(missing, F.lit("missing_field"))
            .when(bad_ts, F.lit("bad_timestamp"))
            .when(bad_amount, F.lit("bad_amount")))


def with_reason(feed: DataFrame) -> DataFrame:
    """Feed rows as stored plus ``reason`` (null when valid)."""
    return feed.withColumn("reason", rejection_reason())


def payload_columns(payload: str = "payload") -> list[Column]:
    """The 22 transaction fields of a valid payload with their table types; absent fields and impossible dates are null."""
    v = F.try_parse_json(F.col(payload))
    out = []
    for f in PAYLOAD_FIELDS:
        if f.name == "timestamp":
            out.append(F.try_variant_get(v, "$.timestamp", "string").try_cast("timestamp_ntz").alias("timestamp"))
        elif f.name == "last_hour_activity":
            out.append(F.try_variant_get(v, "$.last_hour_activity", ACTIVITY_TYPE.simpleString())
                       .alias("last_hour_activity"))
        else:
            out.append(F.try_variant_get(v, f"$.{f.name}", f.dataType.simpleString()).alias(f.name))
    return out


def valid_messages(feed: DataFrame) -> DataFrame:
    """Valid messages, redeliveries included: the 22 fields plus received_at, topic_partition, offset."""
    checked = with_reason(feed).where(F.col("reason").isNull())
    return checked.select(*payload_columns(), "received_at", "topic_partition", "offset")


def quarantined_messages(feed: DataFrame) -> DataFrame:
    """Rejected messages as stored, with their reason."""
    return with_reason(feed).where(F.col("reason").isNotNull()).select(
        "topic_partition", "offset", "received_at", "msg_key", "payload", "reason")


def latest_per_transaction(valid: DataFrame) -> DataFrame:
    """One row per transaction id: the latest received message (then highest partition and offset)."""
    fields = [f.name for f in PAYLOAD_FIELDS] + ["received_at"]
    latest = valid.groupBy("transaction_id").agg(F.max_by(
        F.struct(*[F.col(c) for c in fields]), F.struct("received_at", "topic_partition", "offset")).alias("_m"))
    return latest.select("_m.*")


def first_per_transaction(valid: DataFrame) -> DataFrame:
    """One row per transaction id: the earliest received message (then lowest partition and offset)."""
    cols = valid.columns
    first = valid.groupBy("transaction_id").agg(F.min_by(
        F.struct(*[F.col(c) for c in cols]), F.struct("received_at", "topic_partition", "offset")).alias("_m"))
    return first.select("_m.*")


# Lateness buckets: label and lower bound in seconds, each bound included.
LATENESS_BUCKETS = [("<1m", 0), ("1m-1h", 60), ("1h-6h", 3600), ("6h-1d", 21600), (">=1d", 86400)]


def feed_lateness_profile(feed: DataFrame) -> DataFrame:
    """Per lateness bucket of valid messages: message count and largest lateness in seconds."""
    valid = valid_messages(feed).where(F.col("timestamp").isNotNull())
    late = (F.timestamp_diff("MICROSECOND", F.col("timestamp"), F.col("received_at")).cast("double") / 1e6)
    bucket = F.when(late < 0, F.lit("negative"))
    for label, lower in reversed(LATENESS_BUCKETS):
        bucket = bucket.when(late >= lower, F.lit(label))
    return (valid.select(bucket.alias("bucket"), late.alias("_late")).groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("n_messages"), F.max("_late").alias("max_lateness_s")))
