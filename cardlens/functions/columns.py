"""Column expressions shared by the operators.

All of these are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none of them calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first, as the weekday breakdowns report them.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Fields of the last-hour activity record, in record order.
ACTIVITY_FIELDS = ["num_transactions", "total_amount", "unique_merchants",
                   "unique_countries", "max_single_amount"]
ACTIVITY_COLUMNS = [f"last_hour_{f}" for f in ACTIVITY_FIELDS]

EARTH_RADIUS_KM = 6371.0
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null, so aggregates skip it as missing."""
    x = col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def txn_date(ts: str | Column = "timestamp") -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(col(ts))


def hour_of_day(ts: str | Column = "timestamp") -> Column:
    return F.hour(col(ts))


def day_index(ts: str | Column = "timestamp") -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(col(ts)) + 1).cast("int")


def day_name(ts: str | Column = "timestamp") -> Column:
    """English weekday name, independent of the JVM locale."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, day_index(ts))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock (zoneless) timestamp."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), col(ts))


def ntz_from_micros(micros: str | Column) -> Column:
    """Zoneless timestamp ``micros`` microseconds after 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", col(micros), F.expr(_EPOCH_NTZ))


def event_time(ts: str | Column) -> Column:
    """A zone-aware timestamp whose UTC reading equals the zoneless ``ts``.

    Watermarks need a zone-aware type; going through epoch microseconds keeps
    the wall-clock reading whatever the session time zone is.
    """
    return F.timestamp_micros(epoch_micros(ts))


def ntz_from_event_time(c: str | Column) -> Column:
    """Inverse of :func:`event_time`."""
    return ntz_from_micros(F.unix_micros(col(c)))


def seconds_between(earlier: str | Column, later: str | Column) -> Column:
    """Seconds, with fraction, from ``earlier`` to ``later``."""
    return F.timestamp_diff("MICROSECOND", col(earlier), col(later)).cast("double") / 1_000_000.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371 km, null if any input is null."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def luhn_valid(number: str | Column) -> Column:
    """True when the decimal digits of ``number`` pass the Luhn check; null for null."""
    digits = F.reverse(F.split(col(number).cast("string"), ""))
    doubled = F.transform(
        digits,
        lambda d, i: F.when(i % 2 == 1,
                            F.when(d.cast("int") * 2 > 9, d.cast("int") * 2 - 9)
                            .otherwise(d.cast("int") * 2))
        .otherwise(d.cast("int")))
    total = F.aggregate(doubled, F.lit(0), lambda acc, x: acc + x)
    return F.when(col(number).isNull(), F.lit(None).cast("boolean")).otherwise(
        (col(number) >= 0) & (total % 10 == 0))


def flatten_activity_columns(struct: str = "last_hour_activity") -> list[Column]:
    """Five ``last_hour_*`` columns; a null record gives zeros, a null field stays null."""
    s = F.col(struct)
    out = []
    for field, name in zip(ACTIVITY_FIELDS, ACTIVITY_COLUMNS):
        zero = F.lit(0).cast("bigint") if field in ("num_transactions", "unique_merchants",
                                                     "unique_countries") else F.lit(0.0)
        out.append(F.when(s.isNull(), zero).otherwise(s[field]).alias(name))
    return out


def bool_to_int(c: str | Column) -> Column:
    """1 for true, 0 for false, null stays null."""
    return col(c).cast("int")

