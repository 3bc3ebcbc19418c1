"""Combinations of transaction properties that carry much more fraud than each alone."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.session import stored

# Codes of conditions have this many bits, so that three of them fit into one number.
BITS = 20


def fraud_patterns(tx: DataFrame, properties: Mapping[str, Column], per_mille: int = 5, lift: int = 2, gain_pct: int = 110) -> DataFrame:
    """Sets of one to three conditions ``property=value`` with much fraud among the rows that meet them all.

    A pattern needs ``per_mille`` of all labelled rows, ``lift`` times their fraud rate and ``gain_pct`` per cent
    of the rate of every smaller pattern that is a part of it.  Null values make no condition.

    Only conditions that are frequent by themselves can be part of a frequent pattern: at most
    1000 / ``per_mille`` values of each property.  Rows that agree in all of these are counted
    as one before they are spread over their patterns, and rates are compared in whole numbers.
    """
    names = sorted(properties)
    rows = tx.where(F.col("is_fraud").isNotNull()).select("is_fraud", *[properties[p].cast("string").alias(p) for p in names])
    counts = [F.count(F.lit(1)).alias("n"), F.count_if("is_fraud").alias("f")]
    combined = stored(rows.groupBy(*names).agg(*counts), "property-combinations")
    total = combined.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("f"), F.lit(0)).alias("f")).first()

    each = combined.select("n", F.explode(F.array(*[F.struct(F.lit(p).alias("property"), F.col(p).alias("value")) for p in names])).alias("c"))
    frequent = (each.where("c.value is not null").groupBy("c.property", "c.value").agg(F.sum("n").alias("n"))
                .where(F.col("n") * 1000 >= total["n"] * per_mille).collect())
    conditions = sorted(f"{r['property']}={r['value']}" for r in frequent)

    def code(name: str) -> Column:
        """The place of the row's condition among all frequent ones, from 1, or 0."""
        return F.array_position(F.lit(conditions or [""]), F.concat(F.lit(f"{name}="), F.col(name)))

    codes = F.array_sort(F.filter(F.array(*[F.coalesce(code(p), F.lit(0)) for p in names]), lambda c: c > 0))
    coded = combined.groupBy(codes.alias("codes")).agg(F.sum("n").alias("n"), F.sum("f").alias("f"))

    def longer(sets: DataFrame) -> DataFrame:
        """Each set with each condition of its rows that comes after the set's last one."""
        last = F.col("key").bitwiseAND((1 << BITS) - 1)
        after = F.filter("codes", lambda c: c > last)
        return sets.select("codes", "n", "f", F.explode(F.transform(after, lambda c: F.shiftleft("key", BITS) + c)).alias("key"))

    one = longer(coded.withColumn("key", F.lit(0).cast("bigint")))
    two = longer(one)
    every = one.unionByName(two).unionByName(longer(two)).groupBy("key").agg(F.sum("n").alias("n"), F.sum("f").alias("f"))
    found = stored(every.where(F.col("n") * 1000 >= total["n"] * per_mille), "frequent-patterns")

    def whole(value: Column) -> Column:
        return value.cast("decimal(19,0)")

    low, a, b, c = (1 << BITS) - 1, F.shiftright("key", 2 * BITS), F.shiftright("key", BITS), F.col("key")
    a, b, c = a.bitwiseAND(low), b.bitwiseAND(low), c.bitwiseAND(low)
    parts = F.array_distinct(F.array(a, b, c, F.shiftleft(a, BITS) + b, F.shiftleft(a, BITS) + c, F.shiftleft(b, BITS) + c))
    rich = found.where((F.col("f") > 0) & (whole(F.col("f")) * total["n"] >= whole(F.col("n")) * (lift * total["f"])))
    smaller = found.select(F.col("key").alias("part"), F.col("n").alias("part_n"), F.col("f").alias("part_f"))
    beaten = (rich.withColumn("part", F.explode(parts)).where("part <> key").join(smaller, "part")
              .where(whole(F.col("f")) * 100 * whole(F.col("part_n")) < whole(F.col("part_f")) * gain_pct * whole(F.col("n"))))
    kept = rich.join(beaten.select("key"), "key", "left_anti")
    texts = F.transform(F.filter(F.array(a, b, c), lambda x: x > 0), lambda x: F.element_at(F.lit(conditions or [""]), x.cast("int")))
    rate = 100.0 * F.col("f") / F.col("n")
    return kept.select(texts.alias("conditions"), F.col("n").alias("n_total"), F.col("f").alias("n_fraud"), rate.alias("fraud_pct"),
                       (rate / F.lit(100.0 * total["f"] / max(total["n"], 1))).alias("lift"))
