"""Hand-computed edge cases for the operators, on small tables built here."""

import datetime as dt
import math

import numpy as np
import pyspark.sql.functions as F
import pytest

from cardlens.functions.columns import luhn_valid
from cardlens.operators import currency, distributions, profile, segments
from cardlens.operators.dedupe import dedupe_records
from cardlens.operators.quantiles import exact_quantiles
from cardlens.operators.sequence import last_rows, prefix_sums, previous_row
from cardlens.sources.rates import RateConflictError, validate_rates
from tests import rows as R

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


@pytest.fixture(scope="module")
def conversion(spark):
    rates = validate_rates(R.rates(spark, [(D1, 0.8, 100.0), (D2, 0.5, 0.0)], ["EUR", "JPY"]))
    cases = [
        (dt.datetime(2024, 1, 1, 23, 59, 59, 999999), "EUR", 125.0),
        (dt.datetime(2024, 1, 2), "EUR", 200.0),
        (dt.datetime(2024, 1, 3, 12), "EUR", None),
        (dt.datetime(2024, 1, 3, 12), "USD", 100.0),
        (dt.datetime(2024, 1, 1, 12), "CHF", 100.0),
        (dt.datetime(2024, 1, 1, 12), "GBP", 100.0),
        (dt.datetime(2024, 1, 1, 12), None, 100.0),
        (dt.datetime(2024, 1, 2, 12), "JPY", None),
        (dt.datetime(2024, 1, 1, 12), "eur", 100.0),
        (dt.datetime(2024, 1, 1, 12), " EUR ", 100.0),
    ]
    tx = R.transactions(spark, [dict(timestamp=t, currency=c) for t, c, _ in cases])
    return rates, tx, cases


def test_conversion_rules(spark, conversion):
    rates, tx, cases = conversion
    out = currency.convert_to_usd(tx, rates)
    assert out.columns == tx.columns
    got = {r.transaction_id: r.amount for r in out.collect()}
    for i, (_, _, want) in enumerate(cases):
        assert got[f"TX_{i}"] == (pytest.approx(want) if want is not None else None)


def test_conversion_keeps_nan_as_null_and_sign(spark, conversion):
    rates, _, _ = conversion
    tx = R.transactions(spark, [dict(amount=float("nan"), currency="EUR", timestamp=dt.datetime(2024, 1, 1, 1)),
                                dict(amount=-40.0, currency="EUR", timestamp=dt.datetime(2024, 1, 1, 1))])
    got = [r.amount for r in currency.convert_to_usd(tx, rates).orderBy("transaction_id").collect()]
    assert got[0] is None and got[1] == pytest.approx(-50.0)


def test_rate_statuses(spark, conversion):
    rates, tx, _ = conversion
    got = {r.transaction_id: (r.rate_status, r.rate) for r in currency.exchange_rates(tx, rates).collect()}
    assert got["TX_0"] == ("listed", 0.8)
    assert got["TX_2"] == ("missing", None)
    assert got["TX_3"] == ("unlisted", 1.0)
    assert got["TX_7"] == ("listed", 0.0)


def test_conflicting_rates_rejected_and_repeats_accepted(spark):
    with pytest.raises(RateConflictError):
        validate_rates(R.rates(spark, [(D1, 0.8), (D1, 0.9)], ["EUR"]))
    assert validate_rates(R.rates(spark, [(D1, 0.8), (D1, 0.8)], ["EUR"])).count() == 1


def test_activity_struct_untouched_and_flattened(spark, conversion):
    rates, _, _ = conversion
    tx = R.transactions(spark, [dict(currency="EUR", timestamp=dt.datetime(2024, 1, 1, 1)),
                                dict(last_hour_activity=None), dict(last_hour_activity=(2, None, 1, 1, 3.0))])
    out = currency.convert_to_usd(tx, rates).orderBy("transaction_id").collect()
    assert out[0].last_hour_activity.total_amount == 10.0
    from cardlens.functions.columns import flatten_activity_columns
    flat = tx.select("transaction_id", *flatten_activity_columns()).orderBy("transaction_id").collect()
    assert tuple(flat[1])[1:] == (0, 0.0, 0, 0, 0.0)
    assert flat[2].last_hour_total_amount is None


def test_missing_values_counts_nan(spark):
    tx = R.transactions(spark, [dict(amount=1.0), dict(amount=float("nan")), dict(amount=None), dict(amount=3.0)])
    got = {r.column_name: (r.n_missing, r.pct_missing) for r in profile.missing_values(tx).collect()}
    assert got["amount"] == (2, 50.0)
    assert got["transaction_id"] == (0, 0.0)


def test_label_rate_skips_null_keys_and_labels(spark):
    tx = R.transactions(spark, [dict(channel="pos", is_fraud=True), dict(channel="web", is_fraud=False),
                                dict(channel="web", is_fraud=True), dict(channel=None, is_fraud=True),
                                dict(channel="web", is_fraud=None)])
    got = {r.channel: r.fraud_pct for r in segments.fraud_rate_by(tx, "channel").collect()}
    assert got == {"pos": 100.0, "web": 50.0}
    balance = {r.is_fraud: r.pct for r in segments.class_balance(tx).collect()}
    assert balance[True] == pytest.approx(60.0) and balance[False] == pytest.approx(20.0)


def test_describe_interpolates_and_uses_sample_std(spark):
    tx = R.transactions(spark, [dict(amount=a) for a in (1.0, 2.0, 3.0, 10.0)] + [dict(amount=5.0, is_fraud=True)])
    got = {r.is_fraud: r for r in distributions.amount_describe_by_label(tx).collect()}
    legit = got[False]
    assert (legit["count"], legit.mean, legit.q25, legit.median, legit.q75) == (4, 4.0, 1.75, 2.5, 4.75)
    assert legit["std"] == pytest.approx(4.082483, rel=1e-6)
    assert got[True]["std"] is None


def test_histogram_edges_and_last_bin(spark):
    tx = R.transactions(spark, [dict(amount=a) for a in (1.0, 2.0, 3.0, 10.0)] + [dict(amount=7.0, is_fraud=True)])
    rows = distributions.amount_histogram(tx, bins=3).orderBy("is_fraud", "bin").collect()
    legit = [r for r in rows if not r.is_fraud]
    assert [(r.lo, r.hi, r.n) for r in legit] == [(1.0, 4.0, 3), (4.0, 7.0, 0), (7.0, 10.0, 1)]
    fraud = [r for r in rows if r.is_fraud]
    assert fraud[0].lo == 6.5 and fraud[-1].hi == 7.5 and sum(r.n for r in fraud) == 1


def test_box_whiskers_clamped(spark):
    tx = R.transactions(spark, [dict(amount=a) for a in (1.0, 2.0, 3.0, 10.0)])
    r = distributions.amount_box_stats(tx).collect()[0]
    assert (r.lower_fence, r.upper_fence) == (-2.75, 9.25)
    assert (r.lower_whisker, r.upper_whisker, r.n_outliers) == (1.0, 4.75, 1)


def test_ranking_ties_by_key(spark):
    tx = R.transactions(spark, [dict(country=f"C{i:02d}", is_fraud=(j == 0)) for i in range(12) for j in range(2)])
    got = [r.country for r in segments.top_by_fraud_rate(tx, "country", 10).orderBy("rank").collect()]
    assert got == [f"C{i:02d}" for i in range(10)]


def test_weekday_always_seven(spark):
    tx = R.transactions(spark, [dict(timestamp=dt.datetime(2024, 1, 1, 9))])
    rows = segments.fraud_rate_by_weekday(tx).orderBy("day_index").collect()
    assert [r.day_of_week for r in rows][:2] == ["Monday", "Tuesday"] and len(rows) == 7
    assert sum(r.n_total == 0 and r.fraud_pct is None for r in rows) == 6


def test_dedupe_treats_nan_and_null_as_equal(spark):
    tx = R.transactions(spark, [dict(amount=float("nan"), device=None), dict(amount=float("nan"), device=None),
                                dict(), dict(amount=5.0)])
    tx = tx.withColumn("transaction_id", F.when(F.col("transaction_id").isin("TX_0", "TX_1"), "A").otherwise("B"))
    unique, conflicts = dedupe_records(tx)
    assert [r.transaction_id for r in unique.collect()] == ["A"]
    assert conflicts.count() == 2


def test_luhn(spark):
    df = spark.createDataFrame([(4111111111111111,), (4111111111111112,), (None,)], "n long")
    assert [r.ok for r in df.select(luhn_valid("n").alias("ok")).collect()] == [True, False, None]


def test_exact_quantiles_with_hot_value(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([np.full(3000, 1.0), rng.normal(size=2000)])
    groups = np.where(np.arange(len(values)) % 3 == 0, "a", "b")
    df = spark.createDataFrame([(g, float(v)) for g, v in zip(groups, values)], "g string, v double")
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", [0.1, 0.5, 0.99], ["a", "b", "c"], 6).collect()}
    for g in ("a", "b"):
        want = np.percentile(values[groups == g], [10, 50, 99])
        assert [got[g].a, got[g].b, got[g].c] == pytest.approx(list(want))


def test_chunked_primitives_equal_plain_windows(spark):
    rng = np.random.default_rng(3)
    base = dt.datetime(2024, 1, 1)
    rows = [("hot" if rng.random() < 0.5 else f"k{rng.integers(5)}", f"id{i:04d}",
             base + dt.timedelta(minutes=int(rng.integers(0, 600))), float(rng.integers(0, 5)) if i % 7 else None)
            for i in range(400)]
    df = spark.createDataFrame(rows, "k string, id string, ts timestamp_ntz, v double")
    chunk = F.date_trunc("hour", "ts")
    sums = prefix_sums(df, ["k"], ["ts", "id"], {"s": F.col("v")}, chunk)
    prev = previous_row(df, ["k"], ["ts", "id"], ["id"], chunk)
    recent = last_rows(df, ["k"], ["ts", "id"], ["v"], 3, chunk)
    pdf = df.toPandas().sort_values(["k", "ts", "id"])
    pdf["s"] = pdf.groupby("k")["v"].transform(lambda s: s.fillna(0).cumsum().shift(fill_value=0))
    pdf["prev"] = pdf.groupby("k")["id"].shift()
    got_s = {r.id: r.s for r in sums.collect()}
    got_p = {r.id: (r.prev.id if r.prev else None) for r in prev.collect()}
    got_r = {r.id: [x.id for x in r.recent] for r in recent.collect()}
    for _, r in pdf.iterrows():
        assert got_s[r.id] == pytest.approx(r.s)
        assert got_p[r.id] == (r.prev if isinstance(r.prev, str) else None)
    for k, g in pdf.groupby("k"):
        ids = list(g.id)
        for i, tid in enumerate(ids):
            assert got_r[tid] == ids[max(0, i - 2):i + 1]
