"""Comparing each payment that arrives on the feed with its customer's earlier ones.

The history of a customer has two parts: the labelled transactions, fixed when
the job starts, and the payments of the feed, which grow with every batch.  Both
are kept in a few narrow columns.  A batch reads the rows of the customers that it
names, so no state has to fit into memory, and a customer with very many payments
is split by hour like everywhere else in the library.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardlens.operators.currency import with_usd_amount
from cardlens.operators.features import hour_chunk
from cardlens.operators.sequence import prefix_sums
from cardlens.streaming import feed as feed_ops
from cardlens.streaming.jobs import POSITION

COMPARED = ["country", "device_fingerprint"]
KNOWN = ["customer_id", "timestamp", "amount_usd", *COMPARED]
PAYMENT = ("transaction_id string, customer_id string, timestamp timestamp_ntz, amount_usd double, country string, "
           "device_fingerprint string, position struct<received_at: timestamp_ntz, topic_partition: int, offset: bigint>")
RESULT = ["transaction_id", "customer_id", "timestamp", "n_earlier", "amount_usd", "amount_ratio", "new_country", "new_device"]


def with_history(rows: DataFrame, events: DataFrame, at: str, time: str, name: str) -> DataFrame:
    """Add what each row's customer did in ``events`` before the row's own ``at``.

    ``{name}_n`` counts the events, ``{name}_priced`` those with a dollar amount and ``{name}_usd`` sums
    these amounts; ``{name}_country`` and ``{name}_device_fingerprint`` say when the row's own value first
    occurred.  ``time`` names the timestamp by which ``at`` sorts first.
    """
    asked = rows.select("customer_id", F.col(at).alias("_at"), F.col(time).alias("_time"), F.lit(0).alias("_event"), F.struct("*").alias("_row"))
    past = events.select("customer_id", F.col(at).alias("_at"), F.col(time).alias("_time"), F.lit(1).alias("_event"), "amount_usd")
    sums = {f"{name}_n": F.col("_event"), f"{name}_priced": F.col("amount_usd").isNotNull().cast("int"), f"{name}_usd": F.col("amount_usd")}
    # At equal times the asking row comes before the events, so these don't count.
    rows = (prefix_sums(asked.unionByName(past, allowMissingColumns=True), ["customer_id"], ["_at", "_event"], sums, hour_chunk("_time"))
            .where("_event = 0").select("_row.*", *sums))
    for field in COMPARED:
        first = events.groupBy("customer_id", field).agg(F.min(at).alias(f"{name}_{field}"))
        rows = rows.join(first, ["customer_id", field], "left")
    return rows


def compare_with_habits(payments: DataFrame, known: DataFrame, earlier: DataFrame) -> DataFrame:
    """The columns of ``RESULT`` for ``payments``, which have the columns of ``PAYMENT``.

    ``known`` payments count if their timestamp is smaller, ``earlier`` ones from the feed if
    their position there is.  Without an earlier amount there is no ratio, and a missing
    country or device is neither new nor old.
    """
    rows = with_history(payments, known, "timestamp", "timestamp", "known")
    rows = with_history(rows.withColumn("_received", F.col("position.received_at")),
                        earlier.withColumn("_received", F.col("position.received_at")), "position", "_received", "feed")
    usual = F.try_divide(F.col("known_usd") + F.col("feed_usd"), F.col("known_priced") + F.col("feed_priced"))

    def unseen(field: str):
        seen = (F.coalesce(F.col(f"known_{field}") < F.col("timestamp"), F.lit(False))
                | F.coalesce(F.col(f"feed_{field}") < F.col("position"), F.lit(False)))
        return F.when(F.col(field) != "", ~seen)

    return (rows.withColumn("n_earlier", (F.col("known_n") + F.col("feed_n")).cast("bigint"))
            .withColumn("amount_ratio", F.try_divide("amount_usd", usual))
            .withColumn("new_country", unseen("country")).withColumn("new_device", unseen("device_fingerprint")).select(*RESULT))


def changed_since(messages: DataFrame, batch_id: int) -> DataFrame:
    """``(customer_id, since)``: from which position on a batch changes what is known of a customer.

    A transaction counts by its earliest message.  If the batch brings an earlier one than was
    known, the customers of both are affected; a message that only repeats an earlier one changes nothing.
    """
    place = F.struct("position", "customer_id")
    ids = messages.where(F.col("batch") == batch_id).select("transaction_id")
    firsts = (messages.join(ids, "transaction_id", "left_semi").groupBy("transaction_id")
              .agg(F.min(F.when(F.col("batch") == batch_id, place)).alias("now"), F.min(F.when(F.col("batch") < batch_id, place)).alias("before"))
              .where("before is null or now.position < before.position"))
    return (firsts.select(F.explode(F.array("now", "before")).alias("_p")).where("_p is not null")
            .groupBy("_p.customer_id").agg(F.min("_p.position").alias("since")))


def start_habit_checks(stream: DataFrame, known: DataFrame, read_rates: Callable[[], DataFrame], checks_dir: str, history_dir: str,
                       checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Compare each transaction's first valid message with the customer's earlier payments.

    ``known`` has the columns of ``KNOWN``.  Messages may arrive in any order: if one comes after
    later ones of its customer, those are compared again, and :func:`read_habit_checks` takes the last result.
    """
    spark = stream.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        first = feed_ops.first_per_transaction(feed_ops.valid_messages(batch)).withColumn("position", F.struct(*POSITION))
        (with_usd_amount(first, read_rates()).select("transaction_id", *KNOWN, "position")
         .write.mode("overwrite").parquet(f"{history_dir}/messages/batch={batch_id}"))
        messages = spark.read.schema(f"{PAYMENT}, batch bigint").parquet(f"{history_dir}/messages").where(F.col("batch") <= batch_id)
        changed_since(messages, batch_id).write.mode("overwrite").parquet(f"{history_dir}/changes/{batch_id}")
        changes = spark.read.schema("customer_id string, since struct<received_at: timestamp_ntz, topic_partition: int, offset: bigint>").parquet(f"{history_dir}/changes/{batch_id}")
        ids = messages.join(changes, "customer_id", "left_semi").select("transaction_id").distinct()
        columns = [c for c in messages.columns if c != "batch"]
        (messages.join(ids, "transaction_id", "left_semi").groupBy("transaction_id").agg(F.min_by(F.struct(*columns), "position").alias("_m"))
         .select("_m.*").join(changes, "customer_id").write.mode("overwrite").parquet(f"{history_dir}/customers/{batch_id}"))
        payments = spark.read.parquet(f"{history_dir}/customers/{batch_id}")
        checked = compare_with_habits(payments.where("position >= since").drop("since"), known.join(changes, "customer_id", "left_semi"), payments)
        checked.write.mode("overwrite").parquet(f"{checks_dir}/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_habit_checks(spark: SparkSession, checks_dir: str) -> DataFrame:
    """One row for each transaction, as compared last."""
    rows = spark.read.parquet(checks_dir)
    return rows.groupBy("transaction_id").agg(F.max_by(F.struct(*RESULT), "batch").alias("_r")).select("_r.*")
