"""Structured Streaming jobs over the transaction message feed.

All jobs read the feed with the file source and write through
``foreachBatch`` into folders keyed by the micro-batch id.  Spark replays a
batch with the same id after a failure, and each batch overwrites only its
own folder, so a restart neither loses nor repeats output; the checkpoint
location records which batches are committed.

* ingestion appends each batch's valid messages (latest per id within the
  batch) and its rejected messages; the target table is the latest message
  per transaction id over all batches, resolved on read, so upserts cost one
  batch of writing rather than a rewrite of the table;
* scoring converts each transaction's first valid message to US dollars with
  the daily rates as they are when the batch arrives, applies the screening
  rules or a fitted model and appends alerts or scores.  Scored ids are kept by a
  hash of the id, and a batch reads the parts that its own ids fall into;
* velocity counts each customer's transactions per clock hour with a
  two-hour allowance for late events, de-duplicating redeliveries within it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardlens.functions.columns import event_time, ntz_from_event_time
from cardlens.operators.currency import with_usd_amount
from cardlens.operators.models import payment_inputs, with_score
from cardlens.operators.rules import FLAG_NAMES, rule_flags
from cardlens.sources.tables import FEED_SCHEMA
from cardlens.streaming import feed as feed_ops

ALERT_MIN_SCORE = 2
ID_BUCKETS = 64
# Where a message stands in the feed.
POSITION = ["received_at", "topic_partition", "offset"]
FIRST_MESSAGE = ["transaction_id", "position", "again"]


def feed_stream(spark: SparkSession, source_dir: str, pattern: str = "txn_feed*.parquet",
                files_per_batch: int | None = None) -> DataFrame:
    """The Parquet files in ``source_dir`` that match ``pattern``, or in folders that match it, as a stream."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{source_dir.rstrip('/')}/{pattern}")


def start_ingestion(stream: DataFrame, target_dir: str, quarantine_dir: str, checkpoint_dir: str,
                    available_now: bool = True) -> StreamingQuery:
    """Validate messages, quarantine rejects and upsert valid transactions by id."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        checked = feed_ops.with_reason(batch)
        (checked.where(F.col("reason").isNotNull())
         .select("topic_partition", "offset", "received_at", "msg_key", "payload", "reason")
         .write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}"))
        valid = checked.where(F.col("reason").isNull()).select(
            *feed_ops.payload_columns(), "received_at", "topic_partition", "offset")
        latest = valid.groupBy("transaction_id").agg(F.max_by(
            F.struct(*[F.col(c) for c in valid.columns]),
            F.struct("received_at", "topic_partition", "offset")).alias("_m")).select("_m.*")
        latest.write.mode("overwrite").parquet(f"{target_dir}/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_ingested(spark: SparkSession, target_dir: str) -> DataFrame:
    """The target table: the latest valid message per transaction id over all batches."""
    parts = spark.read.parquet(target_dir).drop("batch")
    return feed_ops.latest_per_transaction(parts)


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    return spark.read.parquet(quarantine_dir).drop("batch")


def start_judging(stream: DataFrame, judge: Callable[[DataFrame], DataFrame], wanted: Column, out_dir: str, scored_dir: str,
                  checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Judge each transaction on its first valid message and append the ``wanted`` rows of ``judge``.

    The first message is the one received earliest.  If it comes in a later batch than another
    one, the transaction is judged again, and :func:`read_judged` takes the earlier message.  ``judge``
    must keep the columns of ``FIRST_MESSAGE``.
    """
    spark = stream.sparkSession
    known_columns = "transaction_id string, position struct<received_at: timestamp_ntz, topic_partition: int, offset: bigint>, again boolean"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        first = feed_ops.first_per_transaction(feed_ops.valid_messages(batch)).withColumn("position", F.struct(*POSITION))
        ids = first.select("transaction_id", "position", F.pmod(F.xxhash64("transaction_id"), F.lit(ID_BUCKETS)).cast("int").alias("bucket"))
        before = F.lit(None)
        if batch_id:
            buckets = [r["bucket"] for r in ids.select("bucket").distinct().collect()]
            seen = (spark.read.schema(f"{known_columns}, batch bigint, bucket int").parquet(scored_dir)
                    .where((F.col("batch") < batch_id) & F.col("bucket").isin(buckets))
                    .groupBy("transaction_id").agg(F.min("position").alias("before")))
            before = F.col("before")
            ids = ids.join(seen, "transaction_id", "left").where(before.isNull() | (F.col("position") < before))
        (ids.select("transaction_id", "position", before.isNotNull().alias("again"), "bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(f"{scored_dir}/batch={batch_id}"))
        fresh = spark.read.schema(known_columns).parquet(f"{scored_dir}/batch={batch_id}").select("transaction_id", "again")
        (judge(first.join(fresh, "transaction_id")).where(wanted | F.col("again")).drop("again")
         .write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}"))

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_judged(spark: SparkSession, out_dir: str, columns: list[str]) -> DataFrame:
    """``columns`` of every transaction as judged on its first valid message."""
    rows = spark.read.parquet(out_dir)
    return rows.groupBy("transaction_id").agg(F.min_by(F.struct(*columns), "position").alias("_r")).select("_r.*")


def start_scoring(stream: DataFrame, read_rates: Callable[[], DataFrame], alerts_dir: str, scored_dir: str,
                  checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Score each transaction with the screening rules and append alerts.

    ``read_rates`` is called for every batch, so a running stream sees new days' rates.
    """
    def judge(messages: DataFrame) -> DataFrame:
        return rule_flags(with_usd_amount(messages, read_rates()), keep=["customer_id", "timestamp", "currency", *FIRST_MESSAGE])

    return start_judging(stream, judge, F.col("score") >= ALERT_MIN_SCORE, alerts_dir, scored_dir, checkpoint_dir, available_now)


def read_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    cols = ["transaction_id", "customer_id", "timestamp", "currency", "amount_usd", *FLAG_NAMES, "score"]
    return read_judged(spark, alerts_dir, cols).where(F.col("score") >= ALERT_MIN_SCORE)


def start_model_scoring(stream: DataFrame, model: PipelineModel, read_rates: Callable[[], DataFrame], scores_dir: str, scored_dir: str,
                        checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append the fraud probability that ``model`` gives each transaction from its own fields."""
    def judge(messages: DataFrame) -> DataFrame:
        rows = payment_inputs(with_usd_amount(messages, read_rates()), keep=["customer_id", "timestamp", *FIRST_MESSAGE])
        return with_score(model, rows).select("customer_id", "timestamp", *FIRST_MESSAGE, "score")

    return start_judging(stream, judge, F.lit(True), scores_dir, scored_dir, checkpoint_dir, available_now)


def read_scores(spark: SparkSession, scores_dir: str) -> DataFrame:
    return read_judged(spark, scores_dir, ["transaction_id", "customer_id", "timestamp", "score"])


def velocity_counts(stream: DataFrame, delay: str = "3 hours", size: str = "1 hour") -> DataFrame:
    """Per customer and clock hour: de-duplicated transactions, closed windows only (append mode).

    Spark drops events by their own time, while the allowance counts from the
    end of their window: ``delay`` is the allowance of two hours plus ``size``.
    """
    valid = (feed_ops.valid_messages(stream).where(F.col("timestamp").isNotNull())
             .select("transaction_id", "customer_id", "timestamp"))
    timed = valid.withColumn("_event", event_time("timestamp")).withWatermark("_event", delay)
    unique = timed.dropDuplicatesWithinWatermark(["transaction_id"])
    counts = unique.groupBy(F.window("_event", size).alias("_w"), "customer_id").agg(
        F.count(F.lit(1)).alias("n_transactions"))
    return counts.select("customer_id", ntz_from_event_time(F.col("_w.start")).alias("window_start"),
                         ntz_from_event_time(F.col("_w.end")).alias("window_end"), "n_transactions")


def start_velocity(stream: DataFrame, out_dir: str, checkpoint_dir: str, delay: str = "3 hours",
                   available_now: bool = True) -> StreamingQuery:
    """Write each closed hourly window once, as its micro-batch closes it."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    writer = (velocity_counts(stream, delay).writeStream.outputMode("append").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def open_windows(feed: DataFrame, closed: DataFrame, size_hours: int = 1) -> DataFrame:
    """The windows of a bounded feed that its stream has not written to ``closed``: counted from the feed itself.

    A finite feed never advances the watermark past its last windows; this
    batch step counts the first valid message of every transaction in them,
    which is what the stream would emit once later events closed them.
    """
    valid = feed_ops.first_per_transaction(feed_ops.valid_messages(feed).where(F.col("timestamp").isNotNull()))
    start = F.date_trunc("hour", F.col("timestamp"))
    counts = (valid.groupBy("customer_id", start.alias("window_start"))
              .agg(F.count(F.lit(1)).alias("n_transactions"))
              .withColumn("window_end", F.col("window_start") + F.expr(f"INTERVAL {size_hours} HOURS")))
    return (counts.join(closed, ["customer_id", "window_start"], "left_anti")
            .select("customer_id", "window_start", "window_end", "n_transactions"))
