"""Removing repeated transaction records and setting aside conflicting ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.session import stored


def once_and_again(tx: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``(once, again)``: the records of ids that occur once, and those of the ids that are repeated.

    Ids are counted by their hash, so only hashes are shuffled and the records of most ids stay
    where they are.  An id that shares its hash with another one counts as repeated.  The hashes
    are written first: Spark then knows whether they are few enough to broadcast.
    """
    number = F.xxhash64(key)
    counts = tx.groupBy(number.alias("_number")).agg(F.count(F.lit(1)).alias("_n"))
    repeated = stored(counts.where("_n > 1").select("_number"), "repeated-ids")
    return tuple(tx.join(repeated, number == F.col("_number"), how) for how in ("left_anti", "left_semi"))


def one_record_per_id(tx: DataFrame, key: str = "transaction_id", label: str = "is_fraud") -> DataFrame:
    """One record for every id, ids with conflicting records included.

    It is the smallest by all columns in table order, the label last, so that
    labels never decide which amounts are seen.
    """
    record = F.struct(*[c for c in tx.columns if c != label], label)
    once, again = once_and_again(tx, key)
    return once.unionByName(again.groupBy(key).agg(F.min(record).alias("_r")).select("_r.*"))


def dedupe_records(tx: DataFrame, key: str = "transaction_id") -> tuple[DataFrame, DataFrame]:
    """``(unique, conflicts)``.

    ``unique`` holds one row per id that has exactly one distinct record,
    unchanged.  ``conflicts`` holds every stored record of the ids with two
    or more different records.  Records are equal when all columns are equal,
    nulls and NaNs included (Spark's ordering treats them as equal).

    A repeated id has exactly one distinct record when the smallest and the
    largest of its records are equal.  Both extremes combine map-side, so an
    id with many exact copies collapses before the shuffle.
    """
    rec = F.struct(*[F.col(c) for c in tx.columns])
    once, again = once_and_again(tx, key)
    per_id = again.groupBy(key).agg(F.min(rec).alias("_lo"), F.max(rec).alias("_hi"))
    same = F.col("_lo").eqNullSafe(F.col("_hi"))
    unique = once.unionByName(per_id.where(same).select("_lo.*"))
    bad_ids = per_id.where(~same).select(key)
    conflicts = again.join(bad_ids, key, "left_semi")
    return unique, conflicts
