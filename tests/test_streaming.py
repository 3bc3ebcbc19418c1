"""Streaming jobs: results equal the batch computation, whatever the batching and restarts."""

import datetime as dt
import itertools
import json
import os
import tempfile

import pyspark.sql.functions as F
import pytest
from cardlens.plans import inputs, streams
from cardlens.sources.tables import FEED_SCHEMA
from cardlens.streaming import feed as feed_ops
from cardlens.streaming import jobs
from tests.compare import rows_of_spark


@pytest.fixture(scope="module")
def split_feed(spark, sf001):
    """The sf0.01 feed written as four files in arrival order, so a stream sees four batches."""
    folder = tempfile.mkdtemp(prefix="feed-parts-")
    feed = inputs.feed(spark, sf001).toPandas().sort_values(["received_at", "topic_partition", "offset"])
    parts = 4
    size = -(-len(feed) // parts)
    for i in range(parts):
        chunk = feed.iloc[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, inputs.feed(spark, sf001).schema).coalesce(1).write.parquet(
            os.path.join(folder, f"part{i}"))
        src = [f for f in os.listdir(os.path.join(folder, f"part{i}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(folder, f"part{i}", src), os.path.join(folder, f"txn_feed_{i}.parquet"))
    return folder


def _same(a, b):
    ca, ra = rows_of_spark(a)
    cb, rb = rows_of_spark(b.select(*ca))
    assert sorted(map(repr, ra)) == sorted(map(repr, rb))


def _run_in_two_goes(start, stream_of):
    """Run one batch, stop, then resume from the checkpoint until the feed is drained."""
    q = start(stream_of(files=1), available_now=False)
    q.processAllAvailable()
    q.stop()
    q = start(stream_of(files=1), available_now=True)
    q.awaitTermination()


def test_ingestion_matches_batch_and_survives_restart(spark, sf001, split_feed):
    base = tempfile.mkdtemp(prefix="ingest-")
    stream_of = lambda files: jobs.feed_stream(spark, split_feed, "txn_feed_*.parquet", files)
    start = lambda s, available_now: jobs.start_ingestion(s, f"{base}/t", f"{base}/q", f"{base}/c", available_now)
    _run_in_two_goes(start, stream_of)
    feed = inputs.feed(spark, sf001)
    expected = feed_ops.latest_per_transaction(feed_ops.valid_messages(feed))
    got = jobs.read_ingested(spark, f"{base}/t")
    _same(got, expected)
    assert got.count() == got.select("transaction_id").distinct().count()
    quarantined = jobs.read_quarantine(spark, f"{base}/q")
    assert quarantined.count() + feed_ops.valid_messages(feed).count() == feed.count()
    # Reading the feed again changes nothing.
    q = jobs.start_ingestion(stream_of(None), f"{base}/t", f"{base}/q", f"{base}/c")
    q.awaitTermination()
    _same(jobs.read_ingested(spark, f"{base}/t"), expected)


def test_one_pass_equals_batched(spark, sf001):
    single = streams.ingest_transaction_feed(spark, sf001)
    feed = inputs.feed(spark, sf001)
    _same(single, feed_ops.latest_per_transaction(feed_ops.valid_messages(feed)))


def test_velocity_counts_within_bounds(spark, sf001):
    got = streams.stream_velocity(spark, sf001)
    first = feed_ops.first_per_transaction(feed_ops.valid_messages(inputs.feed(spark, sf001)))
    every = (first.groupBy("customer_id", F.date_trunc("hour", "timestamp").alias("window_start"))
             .agg(F.count(F.lit(1)).alias("all_events")))
    joined = got.join(every, ["customer_id", "window_start"], "left")
    assert joined.where("all_events IS NULL OR n_transactions > all_events").count() == 0
    assert got.count() == got.select("customer_id", "window_start").distinct().count()
    assert got.where("window_end <> window_start + INTERVAL 1 HOUR").count() == 0


OFFSETS = itertools.count()


def deliver(spark, folder, messages):
    """Append made-up messages ``(id, timestamp)`` to a feed that is a folder of files; offsets rise, as in any feed."""
    payloads = [json.dumps({"transaction_id": i, "customer_id": "CUST_00000001", "timestamp": at, "amount": 5000.0, "currency": "MXN",
                            "channel": "pos"}) for i, at in messages]
    rows = [(0, next(OFFSETS), dt.datetime(2025, 3, 5), m[0], p) for m, p in zip(messages, payloads)]
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/txn_feed.parquet")


def test_velocity_counts_late_events_across_restarts(spark, tmp_path):
    """Each delivery is read by a new query that continues the state of the one before."""
    for messages in ([("a", "2025-03-01T10:01:00"), ("b", "2025-03-01T12:30:01")],
                     [("c", "2025-03-01T10:05:00"), ("a", "2025-03-01T10:01:00")], [("d", "2025-03-01T23:00:00")]):
        deliver(spark, tmp_path, messages)
        jobs.start_velocity(jobs.feed_stream(spark, str(tmp_path), streams.FEED_FILES), f"{tmp_path}/out",
                            f"{tmp_path}/state").awaitTermination()
    closed = {r["window_start"].hour: r["n_transactions"] for r in spark.read.parquet(f"{tmp_path}/out").collect()}
    assert closed == {10: 2, 12: 1}


def test_impossible_dates_and_later_copies(spark, tmp_path):
    """A date that no calendar has doesn't end the jobs, and a copy in a later batch raises no second alert."""
    rates = spark.createDataFrame([(dt.date(2025, 3, 1), 20.0, 1)], "date date, MXN double, USD bigint")
    for messages in ([("a", "2025-02-30T10:00:00"), ("b", "2025-03-01T10:00:00")],
                     [("b", "2025-03-01T10:00:00"), ("a", "2025-02-30T10:00:00"), ("c", "2025-03-01T11:00:00")]):
        deliver(spark, tmp_path, messages)
        stream = jobs.feed_stream(spark, str(tmp_path), streams.FEED_FILES)
        jobs.start_scoring(stream, lambda: rates, f"{tmp_path}/alerts", f"{tmp_path}/scored", f"{tmp_path}/s1").awaitTermination()
        jobs.start_ingestion(stream, f"{tmp_path}/table", f"{tmp_path}/bad", f"{tmp_path}/s2").awaitTermination()
    assert sorted(r["transaction_id"] for r in jobs.read_ingested(spark, f"{tmp_path}/table").collect()) == ["a", "b", "c"]
    scored = spark.read.parquet(f"{tmp_path}/scored").collect()
    assert sorted(r["transaction_id"] for r in scored) == ["a", "b", "c"]
    alerts = [r["transaction_id"] for r in jobs.read_alerts(spark, f"{tmp_path}/alerts").collect()]
    assert len(alerts) == len(set(alerts)) and {"b", "c"} <= set(alerts)


def test_a_second_run_repeats_no_window(spark, sf001, tmp_path):
    once = streams.stream_velocity(spark, sf001, str(tmp_path)).collect()
    again = streams.stream_velocity(spark, sf001, str(tmp_path)).collect()
    assert sorted(once) == sorted(again)
    assert len({(r["customer_id"], r["window_start"]) for r in again}) == len(again)


def test_model_scores_each_transaction_once(spark, sf001, split_feed, tmp_path):
    """The same scores in one go and in parts with a restart, also for values that training never saw."""
    whole = streams.stream_model_scoring(spark, sf001, f"{tmp_path}/one")
    model = streams.PipelineModel.load(f"{tmp_path}/one/model")
    start = lambda s, available_now: jobs.start_model_scoring(s, model, lambda: inputs.rates(spark, sf001), f"{tmp_path}/p", f"{tmp_path}/s", f"{tmp_path}/c", available_now)
    _run_in_two_goes(start, lambda files: jobs.feed_stream(spark, split_feed, "txn_feed_*.parquet", files))
    _same(jobs.read_scores(spark, f"{tmp_path}/p"), whole)
    feed = inputs.feed(spark, sf001)
    first = feed_ops.first_per_transaction(feed_ops.valid_messages(feed))
    joined = first.select("transaction_id", "is_outside_home_country").join(whole, "transaction_id")
    assert whole.count() == first.count() == joined.count()
    assert whole.where("score is null or not score between 0 and 1").count() == 0
    means = {r[0]: r[1] for r in joined.groupBy("is_outside_home_country").agg(F.avg("score")).collect()}
    assert means[True] > means[False]
    _same(streams.stream_model_scoring(spark, sf001, f"{tmp_path}/one"), whole)
    deliver(spark, tmp_path, [("new", "2025-02-30T10:00:00")])
    jobs.start_model_scoring(jobs.feed_stream(spark, str(tmp_path), streams.FEED_FILES), model, lambda: inputs.rates(spark, sf001),
                             f"{tmp_path}/n1", f"{tmp_path}/n2", f"{tmp_path}/n3").awaitTermination()
    assert 0 <= jobs.read_scores(spark, f"{tmp_path}/n1").first()["score"] <= 1
