"""Exact quantiles by linear interpolation, computed without gathering a group.

Spark's ``percentile`` keeps every value of a group in one aggregation
buffer; grouped by a label with two values that is two buffers holding the
whole table.  Here:

1. equal values collapse to (value, multiplicity) with map-side
   aggregation, so a value repeated in a third of the rows is one row;
2. the distinct values are range-partitioned and sorted by (group, value)
   across all tasks;
3. one pass over each sorted partition adds the running multiplicity of the
   earlier values of the same group (``mapInPandas``, a sequential scan);
4. that result is checkpointed to the shared checkpoint folder, so the row
   counts per (partition, group) and the ranks are read from the same
   partitions, and executor loss does not recompute the sort;
5. the counts (at most partitions + groups rows) give every partition its
   first rank per group, and only the rows covering the wanted ranks remain.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _quantile_name(p: float) -> str:
    return "q" + f"{p:.6f}".rstrip("0").rstrip(".").replace(".", "_")


def _running_counts(groups: list[str]):
    """Per sorted partition: rows of the same group that come earlier (sum of ``_c``)."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry_key, carry_total = None, 0
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(_local_start=pd.Series([], dtype="int64"))
                continue
            keys = pdf[groups]
            new_group = np.zeros(len(pdf), dtype=bool)
            new_group[0] = True
            for g in groups:
                col = keys[g].to_numpy()
                new_group[1:] |= col[1:] != col[:-1]
            gid = np.cumsum(new_group)
            c = pdf["_c"].to_numpy(dtype="int64")
            before = pd.Series(c).groupby(gid).cumsum().to_numpy() - c
            first_key = tuple(keys.iloc[0].tolist())
            if carry_key is not None and first_key == carry_key:
                before[gid == 1] += carry_total
            last_key = tuple(keys.iloc[-1].tolist())
            carry_total = int(before[-1] + c[-1])
            carry_key = last_key
            yield pdf.assign(_local_start=before)

    return scan


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str,
                    probs: Sequence[float], names: Sequence[str] | None = None,
                    num_partitions: int | None = None) -> DataFrame:
    """``(groups..., n, <names>...)``: exact linear-interpolation quantiles per group.

    The quantile at ``p`` is ``x[lo] + (pos - lo) * (x[hi] - x[lo])`` with
    ``pos = p * (n - 1)`` over the sorted non-null, non-NaN values, ranks
    counted from 0.  Rows with a null group are left out.  The broadcast
    count table has at most ``num_partitions + number of groups`` rows, so
    groups should be few (labels, metrics, dates by channel).
    """
    spark = df.sparkSession
    groups = list(groups)
    names = list(names) if names else [_quantile_name(p) for p in probs]
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    v = F.col(value).cast("double")
    vals = df.select(*groups, v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    for g in groups:
        vals = vals.where(F.col(g).isNotNull())
    distinct = vals.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c"))
    ordered = (distinct.repartitionByRange(parts, *groups, "_v").sortWithinPartitions(*groups, "_v")
               .withColumn("_pid", F.spark_partition_id()))
    out_schema = T.StructType(ordered.schema.fields + [T.StructField("_local_start", T.LongType())])
    scanned = ordered.mapInPandas(_running_counts(groups), out_schema).checkpoint(eager=True)
    totals = scanned.groupBy("_pid", *groups).agg(F.sum("_c").alias("_pc"))
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid", *groups, F.coalesce(F.sum("_pc").over(earlier), F.lit(0)).alias("_start"),
        F.sum("_pc").over(Window.partitionBy(*groups)).alias("_n"))
    ranked = (scanned.join(F.broadcast(offsets), ["_pid", *groups])
              .withColumn("_first", F.col("_start") + F.col("_local_start"))
              .withColumn("_last", F.col("_first") + F.col("_c") - 1))
    positions = [F.lit(float(p)) * (F.col("_n") - 1) for p in probs]
    covers = lambda r: (F.col("_first") <= r) & (r <= F.col("_last"))
    wanted: Column = F.lit(False)
    for pos in positions:
        wanted = wanted | covers(F.floor(pos)) | covers(F.ceil(pos))
    picked = ranked.where(wanted)
    aggs = [F.max("_n").alias("n")]
    for i, pos in enumerate(positions):
        aggs.append(F.max(F.when(covers(F.floor(pos)), F.col("_v"))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when(covers(F.ceil(pos)), F.col("_v"))).alias(f"_hi{i}"))
        aggs.append(F.max(pos - F.floor(pos)).alias(f"_fr{i}"))
    per_group = picked.groupBy(*groups).agg(*aggs)
    out = [F.col(g) for g in groups] + [F.col("n").cast("long").alias("n")]
    for i, name in enumerate(names):
        lo, hi, fr = F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col(f"_fr{i}")
        out.append(F.when(fr == 0, lo).otherwise(lo + (hi - lo) * fr).alias(name))
    return per_group.select(*out)


def approx_quantiles(df: DataFrame, groups: Sequence[str], value: str,
                     probs: Sequence[float], names: Sequence[str] | None = None,
                     accuracy: int = 10_000) -> DataFrame:
    """``(groups..., n, <names>...)`` from a bounded-memory quantile sketch.

    Each result is one of the group's values and its rank is within
    ``1 / accuracy`` of the target; ``n`` is exact.
    """
    names = list(names) if names else [_quantile_name(p) for p in probs]
    v = F.col(value).cast("double")
    vals = df.select(*groups, v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    for g in groups:
        vals = vals.where(F.col(g).isNotNull())
    agg = vals.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", [float(p) for p in probs], accuracy).alias("_q"))
    return agg.select(*groups, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])
