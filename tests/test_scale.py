"""Work on large tables: rows are shuffled rarely, and no block holds too many of them."""

import datetime as dt
import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlens.operators import features
from cardlens.operators.dedupe import dedupe_records, one_record_per_id
from cardlens.operators.sequence import by_size
from cardlens.session import stored, stored_result
from tests import rows as R


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def payments(spark):
    """Made-up payments of a few customers, with equal times, and with gaps in countries and devices."""
    dice = np.random.default_rng(5)
    return R.transactions(spark, [dict(
        customer_id=f"CUST_{dice.integers(4)}", timestamp=dt.datetime(2025, 3, 1) + dt.timedelta(minutes=20 * int(dice.integers(400))),
        vendor=f"Shop {dice.integers(5)}", country=[None, "US", "UK"][dice.integers(3)], device_fingerprint=[None, "", "a", "b"][dice.integers(4)],
        card_number=[None, 1, 2][dice.integers(3)], is_card_present=bool(dice.integers(2)), amount=float(dice.integers(1, 90))) for _ in range(600)]
    ).withColumn("amount_usd", F.col("amount")).localCheckpoint()


def test_records_of_lone_ids_are_not_shuffled(spark):
    tx = R.transactions(spark, [dict(), dict(), dict(transaction_id="TX_1"), dict(transaction_id="TX_0", amount=5.0)])
    unique, conflicts = dedupe_records(tx)
    assert [r.transaction_id for r in unique.collect()] == ["TX_1"] and conflicts.count() == 2
    assert "LeftAnti" in plan(unique)
    assert sorted((r.transaction_id, r.amount) for r in one_record_per_id(tx).collect()) == [("TX_0", 5.0), ("TX_1", 100.0)]


def test_customers_of_any_size_get_the_same_features(payments):
    steps = [features.with_time, features.with_activity, features.with_country_share, features.with_amount_trend]
    for step in steps:
        whole, split = ({r.transaction_id: r for r in by_size(payments, "customer_id", step, features.hour_chunk(), limit).collect()} for limit in (10_000, 150))
        assert len(whole) == 600 and whole.keys() == split.keys()
        for key, row in whole.items():
            assert [pytest.approx(v) if isinstance(v, float) else v for v in row[len(payments.columns):]] == list(split[key][len(payments.columns):]), step


def test_trailing_activity_shuffles_payments_once(payments):
    assert plan(features.trailing_activity(payments)).count("Exchange hashpartitioning") == 1


def test_history_needs_one_shuffle(payments):
    assert plan(features.customer_history(payments)).count("Exchange hashpartitioning") == 1


class Fitting(Exception):
    """Ends a query at its first fit."""


def shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}


def test_only_the_result_stays_stored(spark):
    steps = []

    def build():
        steps.append(stored(spark.range(10), "first-step"))
        return steps[0].where("id > 4")

    folder = os.path.dirname(stored_result(build, "last-step").inputFiles()[0].removeprefix("file:"))
    assert os.path.isdir(folder) and spark.read.parquet(folder).count() == 5
    first = os.path.join(os.path.dirname(os.path.dirname(folder)), "first-step")
    assert os.listdir(first) == []
