"""Arriving payments compared with earlier ones: equal to a plain loop, whatever the order of arrival."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from cardlens.plans import inputs, streams
from cardlens.sources.tables import FEED_SCHEMA
from cardlens.streaming import feed as feed_ops
from cardlens.streaming import habits, jobs

START = dt.datetime(2025, 3, 1)


def loop(known, messages):
    """``known``: (customer, time, amount, country, device); ``messages``: (position, id, customer, time, amount, country, device)."""
    firsts = {}
    for m in sorted(messages):
        firsts.setdefault(m[1], m)
    out = {}
    for place, i, customer, at, amount, *own in firsts.values():
        past = [k[2:] for k in known if k[0] == customer and k[1] < at]
        past += [m[4:] for m in firsts.values() if m[2] == customer and m[0] < place]
        priced = [p[0] for p in past if p[0] is not None]
        mean = sum(priced) / len(priced) if priced else None
        ratio = round(amount / mean, 9) if mean and amount is not None else None
        out[i] = (customer, len(past), ratio, *[v not in {p[n] for p in past} if v else None for n, v in enumerate(own, 1)])
    return out


@pytest.fixture(scope="module")
def made_up():
    """Made-up payments of three customers with ties, repeats under other customers, and missing values."""
    dice = random.Random(4)

    def payment():
        return (dice.choice(["CUST_1", "CUST_1", "CUST_2", "CUST_3"]), START + dt.timedelta(minutes=30 * dice.randrange(300)),
                dice.choice([None, 0.0, 5.0, 20.0, 300.0]), dice.choice(["US", "CA", "MX", "", None]), dice.choice(["a", "b", "c", "d", "", None]))

    known = [payment() for _ in range(60)]
    messages = [((START + dt.timedelta(minutes=20 * dice.randrange(200)), 0, n), f"TX_{dice.randrange(60)}", *payment()) for n in range(90)]
    return known, messages


@pytest.mark.parametrize("batches", [1, 4])
def test_equal_to_a_loop_in_any_order_of_arrival(spark, tmp_path, made_up, batches):
    known, messages = made_up
    table = spark.createDataFrame(known, "customer_id string, timestamp timestamp_ntz, amount_usd double, country string, device_fingerprint string")
    rates = spark.createDataFrame([(START.date(), 20.0, 1)], "date date, MXN double, USD bigint")
    rows = []
    for (received, part, offset), i, customer, at, amount, country, device in messages:
        payload = {"transaction_id": i, "customer_id": customer, "timestamp": at.isoformat(), "amount": amount, "currency": "USD",
                   "country": country, "device_fingerprint": device}
        rows.append((part, offset, received, i, json.dumps(payload)))
    for n in range(batches):
        spark.createDataFrame(rows[n::batches], FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/txn_feed.parquet")
        habits.start_habit_checks(jobs.feed_stream(spark, str(tmp_path), streams.FEED_FILES), table, lambda: rates, f"{tmp_path}/out",
                                  f"{tmp_path}/history", f"{tmp_path}/state").awaitTermination()
    found = habits.read_habit_checks(spark, f"{tmp_path}/out").collect()
    got = {r["transaction_id"]: (r["customer_id"], r["n_earlier"], r["amount_ratio"] and round(r["amount_ratio"], 9), r["new_country"], r["new_device"]) for r in found}
    want = loop(known, messages)
    assert len(found) == len(got) == len(want)
    assert {i: (c, n, r or None, *new) for i, (c, n, r, *new) in got.items()} == {i: (c, n, r or None, *new) for i, (c, n, r, *new) in want.items()}


def test_whole_feed_once_and_again(spark, sf001, tmp_path):
    once = streams.stream_habit_checks(spark, sf001, str(tmp_path))
    rows = once.collect()
    valid = feed_ops.valid_messages(inputs.feed(spark, sf001))
    assert len(rows) == valid.select("transaction_id").distinct().count() == len({r["transaction_id"] for r in rows})
    assert sorted(rows, key=str) == sorted(streams.stream_habit_checks(spark, sf001, str(tmp_path)).collect(), key=str)
    assert once.where(F.col("n_earlier") == 0).where("amount_ratio is not null or not new_country or not new_device").count() == 0
