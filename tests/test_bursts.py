"""Card testing against a nested loop over made-up payments, with ties and bursts that cross the edge of a time span."""

import datetime as dt
import random

import pytest

from cardlens.operators.bursts import card_testing_bursts
from cardlens.operators.cleaning import usual_spellings

START = dt.datetime(2025, 3, 1, 9, 40)


def brute(rows):
    small = [r for r in rows if r[1] is not None and r[4] is not None and 0 < r[4] <= 5]
    found = {}
    for auth, card, at, _, usd in rows:
        if card is None or usd is None or usd < 100:
            continue
        best = None
        for end in {s[2] for s in small if s[1] == card and at - dt.timedelta(hours=1) <= s[2] < at}:
            inside = [s for s in small if s[1] == card and end - dt.timedelta(minutes=10) <= s[2] <= end]
            vendors = {s[3] for s in inside} - {None}
            if len(vendors) >= 5 and (best is None or end > best[0]):
                best = (end, len(inside), len(vendors))
        if best:
            found[auth] = best
    return found


@pytest.mark.parametrize("seed", range(3))
def test_bursts_equal_a_nested_loop(spark, seed):
    dice, rows = random.Random(seed), []
    for auth in range(1500):
        minutes = dice.choice([dice.randrange(240), dice.randrange(15, 30), 20])
        rows.append((auth, dice.choice([1, 1, 2, 3, None]), START + dt.timedelta(minutes=minutes), dice.choice([*"abcdefgh", None]),
                     dice.choice([5.0, 0.5, 1.0, 2.0, 0.0, -3.0, 99.9, 100.0, 700.0, None])))
    rows = [r for r in rows if r[1] != 3 or r[0] % 9 == 0]
    frame = spark.createDataFrame(rows, "auth_id bigint, card_number bigint, paid_at timestamp_ntz, vendor string, amount_usd double")
    found = {r["auth_id"]: (r["burst_end"], r["n_small"], r["n_vendors"]) for r in card_testing_bursts(frame).collect()}
    assert found == brute(rows) and found


def test_the_most_frequent_spelling_wins(spark):
    rows = spark.createDataFrame([(v,) for v in ["Shop ", "SHOP", "SHOP", " Shop", "b", "B", None, " "]], "vendor string")
    assert {r["folded"]: r["usual"] for r in usual_spellings(rows, "vendor").collect()} == {"shop": "SHOP", "b": "B", "": ""}
