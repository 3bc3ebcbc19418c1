"""Total orders over tables of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.session import stored

PART_BITS = 33


def placed(rows: DataFrame, *order: Column | str, name: str = "place") -> DataFrame:
    """Write ``rows`` in order and add ``name``: numbers that rise along it, with gaps.

    The sort splits by value ranges, so no task holds more than its range, and
    the numbers are written with the rows: a repeated task can't change them.
    """
    return stored(rows.orderBy(*order).withColumn(name, F.monotonically_increasing_id()), "placed-rows")


def ranked(rows: DataFrame, *order: Column | str, name: str = "rank") -> DataFrame:
    """Add ``name``: 1, 2, 3 and so on over all ``rows`` in order.

    A task knows its rows' places in its own range; the number of rows in the
    ranges before it comes from a table with one row per range.
    """
    rows = placed(rows, *order, name="_place")
    part = F.shiftright("_place", PART_BITS).alias("_part")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(part).agg(F.count(F.lit(1)).alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")))
    inside = F.col("_place").bitwiseAND(F.lit((1 << PART_BITS) - 1))
    return (rows.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + inside + 1).drop("_part", "_place", "_offset"))
