"""Per-transaction model features that only look at a row and earlier rows.

A row is earlier than another when its (timestamp, transaction_id) is
smaller.  All running quantities come from the primitives of
:mod:`cardlens.operators.sequence`.  Most customers and cards are handled by plain
windows, which share one shuffle; one with very many rows is spread over one
task per (key, hour).

The ``with_...`` functions add columns to rows of either kind: ``chunk`` is null or the hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.columns import epoch_micros, haversine_km, hour_of_day, ntz_from_micros, seconds_between
from cardlens.operators.sequence import by_size, last_rows, prefix_sums, previous_row
from cardlens.session import stored

ORDER = ["timestamp", "transaction_id"]
HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US


def hour_chunk(ts: str = "timestamp") -> Column:
    return F.date_trunc("hour", F.col(ts))


def with_time(rows: DataFrame, chunk: Column | None) -> DataFrame:
    prev = previous_row(rows.withColumn("_hod", hour_of_day("timestamp")), ["customer_id"], ORDER, ["timestamp"], chunk)
    counted = prefix_sums(prev, ["customer_id", "_hod"], ORDER, {"_same_hour": F.lit(1)}, chunk)
    return counted.select(
        *rows.columns, F.month("timestamp").alias("month"),
        seconds_between(F.col("prev.timestamp"), F.col("timestamp")).alias("secs_since_prev"),
        F.col("_same_hour").cast("bigint").alias("n_prev_same_hour"))


def time_features(tx: DataFrame) -> DataFrame:
    """month, seconds since the customer's previous row, earlier rows at the same hour of day."""
    base = tx.select("transaction_id", "customer_id", "timestamp")
    return by_size(base, "customer_id", with_time, hour_chunk()).drop("timestamp")


DELTAS = ["tx1h", "tx24h", "v1h", "v24h", "c1h", "c24h"]
WIDTHS = {"1h": HOUR_US, "24h": DAY_US}


def _event(customer: Column, t: Column, kind: int, tie: Column, tid: Column, deltas: dict[str, Column]) -> list[Column]:
    """Columns of one counting event: position (customer, t, kind, tie) and its changes to the counters."""
    return [customer.alias("customer_id"), t.alias("_t"), F.lit(kind).alias("_k"), tie.alias("_tie"),
            tid.alias("transaction_id"),
            *[deltas.get(d, F.lit(0)).cast("int").alias(d) for d in DELTAS]]


def _run_events(rows: DataFrame, attr: str, short: str) -> list[DataFrame]:
    """Start (+1) and end (-1) events of the runs of one attribute value per customer, for both widths.

    Consecutive rows of the same (customer, value) closer than the window
    width form one run, covered from its first row to its last row plus the
    width.  A start event sorts directly after the row that starts the run,
    so that row does not count its own value but every later row does.  One
    previous-row pass serves both widths.
    """
    keyed = rows.where(F.col(attr).isNotNull()).select("customer_id", attr, "transaction_id", "timestamp", "_us")
    prev = previous_row(keyed, ["customer_id", attr], ORDER, ["_us"], hour_chunk(), name="_p")
    gap = F.col("_us") - F.col("_p._us")
    first = F.col("_p").isNull()
    starts = {label: first | (gap > width) for label, width in WIDTHS.items()}
    after_row = F.concat(F.coalesce(F.col("transaction_id"), F.lit("")), F.lit("\u0001"))
    start_events = (prev.where(starts["1h"] | starts["24h"])
                    .select(*_event(F.col("customer_id"), F.col("_us"), 0, after_row, F.lit(None).cast("string"),
                                    {f"{short}{label}": starts[label] for label in WIDTHS})))
    none = F.lit(None).cast("string")
    out = [start_events]
    for label, width in WIDTHS.items():
        run_ends = prev.where(~first & (gap > width)).select(
            *_event(F.col("customer_id"), F.col("_p._us") + width, 1, F.lit(""), none, {f"{short}{label}": F.lit(-1)}))
        out.append(run_ends)
    last = keyed.groupBy("customer_id", attr).agg(F.max("_us").alias("_m"))
    for label, width in WIDTHS.items():
        out.append(last.select(
            *_event(F.col("customer_id"), F.col("_m") + width, 1, F.lit(""), none, {f"{short}{label}": F.lit(-1)})))
    return out


def _activity_from_events(tx: DataFrame) -> DataFrame:
    """The counts of :func:`trailing_activity` for customers with any number of rows.

    Counting runs as a running sum over events: each row adds +1 when it
    arrives and -1 when it falls out of the window; a vendor (or country)
    adds +1 when a run of its rows starts and -1 a window width after the
    run's last row.  Expiry events sort after arrivals at the same instant,
    so a row exactly one width back still counts.  All events are one union
    keyed by customer, so the only shuffles are the running sums' own.
    """
    rows = tx.select("transaction_id", "customer_id", "timestamp", "vendor", "country",
                     epoch_micros("timestamp").alias("_us"))
    tie = F.coalesce(F.col("transaction_id"), F.lit(""))
    none = F.lit(None).cast("string")
    events = rows.select(*_event(F.col("customer_id"), F.col("_us"), 0, tie, F.col("transaction_id"),
                                 {"tx1h": F.lit(1), "tx24h": F.lit(1)}))
    for label, width in WIDTHS.items():
        events = events.unionByName(rows.select(
            *_event(F.col("customer_id"), F.col("_us") + width, 1, F.lit(""), none, {f"tx{label}": F.lit(-1)})))
    for attr, short in (("vendor", "v"), ("country", "c")):
        for e in _run_events(rows, attr, short):
            events = events.unionByName(e)
    chunk = F.date_trunc("hour", ntz_from_micros("_t"))
    summed = prefix_sums(events, ["customer_id"], ["_t", "_k", "_tie"],
                         {f"_sum_{d}": F.col(d) for d in DELTAS}, chunk)
    out = summed.where((F.col("_k") == 0) & F.col("transaction_id").isNotNull())
    return out.select(
        "transaction_id", "customer_id",
        *[F.col(f"_sum_{d}").cast("bigint").alias(n) for d, n in [
            ("tx1h", "n_tx_1h"), ("v1h", "n_vendors_1h"), ("c1h", "n_countries_1h"),
            ("tx24h", "n_tx_24h"), ("v24h", "n_vendors_24h"), ("c24h", "n_countries_24h")]])


def with_activity(rows: DataFrame, chunk: Column | None) -> DataFrame:
    """Without a chunk each row looks through the customer's rows of the past day."""
    if chunk is not None:
        return rows.join(_activity_from_events(rows).drop("customer_id"), "transaction_id")
    day = Window.partitionBy("customer_id").orderBy("_us").rangeBetween(-DAY_US, 0)
    near = rows.withColumn("_us", epoch_micros("timestamp")).withColumn(
        "_day", F.collect_list(F.struct("_us", "transaction_id", "vendor", "country")).over(day))
    near = near.withColumn("_24h", F.filter("_day", lambda r: (r["_us"] < F.col("_us")) | (r["transaction_id"] < F.col("transaction_id"))))
    near = near.withColumn("_1h", F.filter("_24h", lambda r: r["_us"] >= F.col("_us") - HOUR_US))

    def distinct(label: str, attr: str) -> Column:
        return F.size(F.array_compact(F.array_distinct(F.col(f"_{label}")[attr])))

    counts = [c.cast("bigint").alias(f"{name}_{label}") for label in WIDTHS for c, name in (
        (F.size(f"_{label}"), "n_tx"), (distinct(label, "vendor"), "n_vendors"), (distinct(label, "country"), "n_countries"))]
    return near.select(*rows.columns, *counts)


def trailing_activity(tx: DataFrame) -> DataFrame:
    """Earlier rows, distinct vendors and distinct countries in the past hour and day."""
    base = tx.select("transaction_id", "customer_id", "timestamp", "vendor", "country")
    return by_size(base, "customer_id", with_activity, hour_chunk()).drop("timestamp", "vendor", "country")


def _slope(recent: Column) -> Column:
    """Least-squares slope of amount against position 1..m over the non-null amounts."""
    ys = F.filter(F.transform(recent, lambda r: r["amount_usd"]), lambda y: y.isNotNull())
    m = F.size(ys).cast("double")
    sum_i = m * (m + 1) / 2
    sum_ii = m * (m + 1) * (2 * m + 1) / 6
    sum_y = F.aggregate(ys, F.lit(0.0), lambda a, y: a + y)
    sum_iy = F.aggregate(F.sequence(F.lit(1), F.greatest(F.size(ys), F.lit(1))), F.lit(0.0),
                         lambda a, i: a + F.coalesce(i * F.element_at(ys, i), F.lit(0.0)))
    den = m * sum_ii - sum_i * sum_i
    return F.when(m >= 2, (m * sum_iy - sum_i * sum_y) / den)


def with_amount_trend(rows: DataFrame, chunk: Column | None) -> DataFrame:
    sums = prefix_sums(rows, ["customer_id"], ORDER,
                       {"_s": F.col("amount_usd"), "_c": F.col("amount_usd").isNotNull().cast("int")}, chunk)
    recent = last_rows(sums, ["customer_id"], ORDER, ["amount_usd"], 5, chunk)
    mean = F.when(F.col("_c") > 0, F.col("_s") / F.col("_c"))
    ratio = F.when(F.col("amount_usd").isNotNull() & mean.isNotNull() & (mean != 0), F.col("amount_usd") / mean)
    return recent.select(*rows.columns, ratio.alias("ratio_to_prior_mean"), _slope(F.col("recent")).alias("slope_last_5"))


def amount_features(tx_usd: DataFrame) -> DataFrame:
    """Ratio to the customer's earlier mean amount; slope over the last five rows."""
    base = tx_usd.select("transaction_id", "customer_id", "timestamp", "amount_usd")
    return by_size(base, "customer_id", with_amount_trend, hour_chunk()).drop("timestamp")


def _with_uses(rows: DataFrame, chunk: Column | None) -> DataFrame:
    uses = prefix_sums(rows, ["card_number"], ORDER,
                       {"_uses": F.lit(1), "_present": F.col("is_card_present").cast("int")}, chunk)
    return prefix_sums(uses, ["card_number", "device_fingerprint"], ORDER, {"_seen": F.lit(1)}, chunk)


def with_card_usage(rows: DataFrame) -> DataFrame:
    """Rows without a card get nulls."""
    used = by_size(rows.where("card_number is not null"), "card_number", _with_uses, hour_chunk())
    found = used.select(
        *rows.columns, F.col("_uses").cast("bigint").alias("card_prev_uses"),
        F.when(F.col("_uses") > 0, F.col("_present") / F.col("_uses")).alias("card_present_share"),
        F.when(F.col("device_fingerprint") != "", F.col("_seen") == 0).alias("first_device_use"))
    return found.unionByName(rows.where("card_number is null"), allowMissingColumns=True)


def card_usage_features(tx: DataFrame) -> DataFrame:
    """Earlier uses of the card, their card-present share, and first use of this device on the card."""
    base = tx.select("transaction_id", "card_number", "timestamp", "is_card_present", "device_fingerprint")
    return with_card_usage(base).drop("timestamp", "is_card_present", "device_fingerprint")


def homes_in_force(tx: DataFrame, homes: DataFrame, columns: list[str]) -> DataFrame:
    """Attach the customer's home record in force at each row (latest updated_at at or before it).

    Home versions become validity intervals [updated_at, next updated_at),
    so every row matches at most one version with an equi-join on the
    customer and a range condition.  The versions are written before the
    join: Spark then knows their size and picks a broadcast or a shuffle join,
    and in a shuffle join it can split the rows of a very large customer.
    """
    w = Window.partitionBy("customer_id").orderBy("updated_at")
    versions = homes.select("customer_id", *columns, F.col("updated_at").alias("_from"),
                            F.lead("updated_at").over(w).alias("_to"))
    versions = stored(versions, "home-versions")
    cond = ((tx["customer_id"] == versions["customer_id"]) & (tx["timestamp"] >= versions["_from"])
            & (versions["_to"].isNull() | (tx["timestamp"] < versions["_to"])))
    return tx.join(versions, cond, "left").select(tx["*"], *[versions[c] for c in columns])


def with_place_coordinates(tx: DataFrame, places: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Attach city coordinates by exact (country, city); the city table is tiny and broadcast."""
    p = places.select(F.col("country").alias("_pc"), F.col("city").alias("_pcity"),
                      F.col("lat").alias(lat), F.col("lon").alias(lon))
    cond = (tx["country"] == p["_pc"]) & (tx["city"] == p["_pcity"])
    return tx.join(F.broadcast(p), cond, "left").drop("_pc", "_pcity")


def with_country_share(rows: DataFrame, chunk: Column | None) -> DataFrame:
    known = F.col("country").isNotNull()
    placed = prefix_sums(rows, ["customer_id"], ORDER, {"_all": known.cast("int")}, chunk)
    counted = prefix_sums(placed, ["customer_id", "country"], ORDER, {"_same": F.lit(1)}, chunk)
    return counted.select(*rows.columns, F.when(known & (F.col("_all") > 0), F.col("_same") / F.col("_all")).alias("prior_country_share"))


def with_home_distance(rows: DataFrame, homes: DataFrame, places: DataFrame) -> DataFrame:
    located = with_place_coordinates(homes_in_force(rows, homes, ["home_lat", "home_lon"]), places)
    return located.select(*rows.columns, haversine_km(F.col("home_lat"), F.col("home_lon"), F.col("lat"), F.col("lon")).alias("home_distance_km"))


def geo_features(tx: DataFrame, homes: DataFrame, places: DataFrame) -> DataFrame:
    """Earlier share of the customer's activity in this country; distance from home in km."""
    base = tx.select("transaction_id", "customer_id", "timestamp", "country", "city")
    shares = by_size(base, "customer_id", with_country_share, hour_chunk())
    return with_home_distance(shares, homes, places).drop("timestamp", "country", "city")


def customer_history(rows: DataFrame) -> DataFrame:
    """``rows`` with all features that come from the customer's earlier rows."""
    def add(part: DataFrame, chunk: Column | None) -> DataFrame:
        for step in (with_time, with_activity, with_country_share, with_amount_trend):
            part = step(part, chunk)
            if chunk is not None:  # the next step reads these rows several times
                part = stored(part, "large-customers")
        return part

    return by_size(rows, "customer_id", add, hour_chunk())


def impossible_travel(tx: DataFrame, places: DataFrame, max_kmh: float = 900.0) -> DataFrame:
    """Consecutive rows of a customer too far apart for the time between them."""
    base = with_place_coordinates(
        tx.select("transaction_id", "customer_id", "timestamp", "country", "city"), places)
    prev = previous_row(base, ["customer_id"], ORDER, ["transaction_id", "timestamp", "lat", "lon"], hour_chunk())
    dist = haversine_km(F.col("prev.lat"), F.col("prev.lon"), F.col("lat"), F.col("lon"))
    hours = seconds_between(F.col("prev.timestamp"), F.col("timestamp")) / 3600.0
    pairs = prev.select("customer_id", F.col("prev.transaction_id").alias("prev_transaction_id"),
                        "transaction_id", dist.alias("distance_km"), hours.alias("hours"))
    return pairs.where(F.col("distance_km").isNotNull() & (F.col("distance_km") > 0)
                       & ((F.col("hours") == 0) | (F.col("distance_km") / F.col("hours") > max_kmh)))
