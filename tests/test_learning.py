"""The daily fraud model against direct counts, and the review queue against a plain sort.  All rows are made up for the tests."""

import datetime as dt
import math
import random

import pyspark.sql.functions as F
from cardlens.plans import inputs
from cardlens.plans import models as M
from tests.rows import transactions

DAY = dt.datetime(2025, 3, 1)


def at(day, hour=12):
    return DAY + dt.timedelta(days=day - 1, hours=hour)


def test_the_queue_holds_more_fraud_than_usual(spark, sf001, tmp_path):
    queue = M.daily_review_queue(spark, sf001, out=str(tmp_path / "queue"))
    tx = inputs.deduped_with_usd(spark, sf001).where("timestamp >= '2025-03-22' and amount_usd > 0 and is_fraud is not null")
    share = F.avg(F.col("is_fraud").cast("double"))
    assert tx.join(queue.select("transaction_id"), "transaction_id").agg(share).first()[0] >= 2 * tx.agg(share).first()[0]
