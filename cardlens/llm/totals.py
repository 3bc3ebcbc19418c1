"""Running totals inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def running_total(rows: DataFrame, group: str, key: str, size: str, name: str = "before",
                  bucket: Column | None = None) -> DataFrame:
    """Add ``name``: the sum of ``size`` over the rows of the same ``group`` that come earlier.

    The order inside a group is by a hash of ``key``, then ``key``, then
    ``size``: shuffled, but the same on every run.  A group is summed in
    ``BUCKETS`` parts, and each part starts from the total of the parts before
    it, so a group with a third of all rows is spread over as many tasks as
    any other rows.  ``group`` must not be null; null sizes count as zero.
    With ``bucket``, numbers that rise with ``key``, the order is that of ``key`` itself.
    """
    cut = (rows.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(BUCKETS)) if bucket is None else bucket)
           .repartition(F.col(group), F.col("_bucket")))
    inside = Window.partitionBy(group, "_bucket").orderBy(key, size).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (cut.groupBy(group, "_bucket").agg(F.sum(size).alias("_sum"))
               .select(group, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset")))
    return (cut.withColumn("_inside", F.coalesce(F.sum(size).over(inside), F.lit(0)))
            .join(offsets, [group, "_bucket"])
            .withColumn(name, F.col("_offset") + F.col("_inside"))
            .drop("_bucket", "_offset", "_inside"))
