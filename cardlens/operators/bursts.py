"""Stolen cards being tested: many small payments at many vendors within minutes, then a large one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.columns import epoch_micros, ntz_from_micros
from cardlens.operators.sequence import latest_within, prefix_sums, previous_row

MINUTE_US = 60_000_000


def trailing_vendors(payments: DataFrame, width: int) -> DataFrame:
    """``(card_number, us, n_small, n_vendors)`` for every moment with a payment of a card.

    Counts its payments from ``width`` microseconds before that moment up to it,
    both included, and their distinct non-null vendors.  Each payment adds one
    when it is made and takes it back after ``width``; a vendor does so once for a run
    of payments that are no further apart.  The counts are running sums of these steps.
    """
    def steps(rows: DataFrame, at: str, kind: int, **changes: int) -> DataFrame:
        """Kind 0 comes before the count of its moment, kind 2 after it."""
        return rows.select("card_number", F.expr(at).alias("us"), F.lit(kind).alias("kind"),
                           *[F.lit(changes.get(c, 0)).alias(c) for c in ("small", "vendors")])

    hour = F.floor(F.col("us") / (60 * MINUTE_US))
    visits = payments.where("vendor is not null").select("card_number", "vendor", "us").distinct()
    runs = previous_row(visits, ["card_number", "vendor"], ["us"], ["us"], hour, name="before")
    apart = F.col("before").isNull() | (F.col("us") - F.col("before.us") > width)
    last = visits.groupBy("card_number", "vendor").agg(F.max("us").alias("us"))
    changes = [
        steps(payments, "us", 0, small=1), steps(payments, f"us + {width}", 2, small=-1), steps(payments, "us", 1),
        steps(runs.where(apart), "us", 0, vendors=1), steps(last, f"us + {width}", 2, vendors=-1),
        steps(runs.where(apart & F.col("before").isNotNull()), f"before.us + {width}", 2, vendors=-1)]
    summed = reduce(DataFrame.unionByName, changes).groupBy("card_number", "us", "kind").agg(F.sum("small").alias("small"), F.sum("vendors").alias("vendors"))
    counted = prefix_sums(summed, ["card_number"], ["us", "kind"], {"n_small": F.col("small"), "n_vendors": F.col("vendors")}, hour, inclusive=True)
    return counted.where("kind = 1").select("card_number", "us", F.col("n_small").cast("bigint"), F.col("n_vendors").cast("bigint"))


def card_testing_bursts(payments: DataFrame, small: float = 5.0, large: float = 100.0, vendors: int = 5,
                        burst_minutes: int = 10, follow_minutes: int = 60) -> DataFrame:
    """Large payments with a burst of small ones on the same card before them.

    ``payments`` has ``auth_id, card_number, paid_at, vendor, amount_usd``, repeats removed.  A burst ends
    with a small payment (above 0 and up to ``small`` dollars) if those of the last ``burst_minutes``
    name at least ``vendors`` vendors.  The latest burst in the ``follow_minutes`` before a payment of ``large``
    dollars or more is given with it.  Payments without a card are left out.
    """
    rows = payments.where(F.col("card_number").isNotNull()).withColumn("us", epoch_micros("paid_at"))
    bursts = (trailing_vendors(rows.where((F.col("amount_usd") > 0) & (F.col("amount_usd") <= small)), burst_minutes * MINUTE_US)
              .where(F.col("n_vendors") >= vendors))
    followed = latest_within(rows.where(F.col("amount_usd") >= large), bursts, "card_number", "us", follow_minutes * MINUTE_US, "burst")
    return followed.where("burst is not null").select(
        "auth_id", "card_number", "paid_at", "amount_usd", ntz_from_micros("burst.us").alias("burst_end"), "burst.n_small", "burst.n_vendors")
