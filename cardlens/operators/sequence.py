"""Per-key running aggregates over ordered rows, without one task per key.

A window partitioned by customer puts all of a customer's rows in one task;
a corporate account with a tenth of the rows would make that task a tenth of
the job.  These primitives split each key's timeline into chunks (an hour of
timestamps, say): a window runs inside each (key, chunk), and a small table
with one row per (key, chunk) carries what earlier chunks contribute.  Each
task then holds at most one key's chunk, and the chunk table holds one row
per non-empty (key, chunk).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def by_size(rows: DataFrame, key: str, add: Callable[[DataFrame, Column | None], DataFrame], chunk: Column,
            limit: int = 10_000) -> DataFrame:
    """``add(rows, None)`` for keys with up to ``limit`` rows, together with ``add(rows, chunk)`` for larger ones.

    The driver gets the larger keys, at most one for every ``limit`` rows.
    """
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    large = [r[key] for r in counts.where(F.col("_n") > limit).collect()]
    if not large:
        return add(rows, None)
    is_large = F.coalesce(F.col(key).isin(large), F.lit(False))
    return add(rows.where(~is_large), None).unionByName(add(rows.where(is_large), chunk))


def prefix_sums(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                values: dict[str, Column], chunk: Column | None, inclusive: bool = False) -> DataFrame:
    """Add one column per entry of ``values``: its running sum over the key's rows.

    Rows are ordered by ``order`` (unique within a key); ``chunk`` must be
    non-decreasing along that order.  With ``inclusive=False`` a row sees
    only strictly earlier rows.  Null values add nothing.
    """
    names = list(values)
    end = 0 if inclusive else -1
    if chunk is None:
        so_far = Window.partitionBy(*keys).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, end)
        return df.select(*df.columns, *[F.coalesce(F.sum(expr.cast("double")).over(so_far), F.lit(0.0)).alias(n) for n, expr in values.items()])
    d = df.withColumn("_chunk", chunk)
    for n, expr in values.items():
        d = d.withColumn(f"_val_{n}", F.coalesce(expr.cast("double"), F.lit(0.0)))
    totals = d.groupBy(*keys, "_chunk").agg(*[F.sum(f"_val_{n}").alias(f"_tot_{n}") for n in names])
    earlier_chunks = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_chunk", *[
        F.coalesce(F.sum(f"_tot_{n}").over(earlier_chunks), F.lit(0.0)).alias(f"_off_{n}") for n in names])
    inside = Window.partitionBy(*keys, "_chunk").orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, end)
    within = d.select(*df.columns, "_chunk", *[
        F.coalesce(F.sum(f"_val_{n}").over(inside), F.lit(0.0)).alias(f"_in_{n}") for n in names])
    joined = within.join(offsets, [*keys, "_chunk"], "left")
    return joined.select(*df.columns, *[(F.coalesce(F.col(f"_off_{n}"), F.lit(0.0)) + F.col(f"_in_{n}")).alias(n)
                                        for n in names])


def previous_row(df: DataFrame, keys: Sequence[str], order: Sequence[str], fields: Sequence[str],
                 chunk: Column | None, name: str = "prev") -> DataFrame:
    """Add ``name``: a struct of ``fields`` from the key's directly preceding row (null for the first).

    ``order`` names columns, unique within a key; ``chunk`` must be
    non-decreasing along it.
    """
    rec = F.struct(*[F.col(f).alias(f) for f in fields])
    if chunk is None:
        return df.withColumn(name, F.lag(rec).over(Window.partitionBy(*keys).orderBy(*order)))
    d = df.withColumn("_chunk", chunk)
    pos = F.struct(*[F.col(o).alias(o) for o in order])
    last_of_chunk = d.groupBy(*keys, "_chunk").agg(F.max_by(rec, pos).alias("_last"))
    chunks = Window.partitionBy(*keys).orderBy("_chunk")
    carried = last_of_chunk.select(*keys, "_chunk", F.lag("_last").over(chunks).alias("_carry"))
    inside = Window.partitionBy(*keys, "_chunk").orderBy(*[F.col(o) for o in order])
    within = d.withColumn("_lag", F.lag(rec).over(inside))
    joined = within.join(carried, [*keys, "_chunk"], "left")
    return joined.select(*df.columns, F.coalesce(F.col("_lag"), F.col("_carry")).alias(name))


def last_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], fields: Sequence[str], n: int,
              chunk: Column | None, name: str = "recent") -> DataFrame:
    """Add ``name``: an array of the key's last ``n`` rows up to and including this one, oldest first.

    Each element is a struct of ``order`` and ``fields``.  Rows near the
    start of a chunk take their predecessors from the last rows of up to
    ``n - 1`` earlier non-empty chunks.
    """
    rec = F.struct(*[F.col(o).alias(o) for o in order], *[F.col(f).alias(f) for f in fields])
    if chunk is None:
        return df.withColumn(name, F.collect_list(rec).over(Window.partitionBy(*keys).orderBy(*order).rowsBetween(-(n - 1), 0)))
    d = df.withColumn("_chunk", chunk)
    inside = Window.partitionBy(*keys, "_chunk").orderBy(*[F.col(o) for o in order])
    newest_first = Window.partitionBy(*keys, "_chunk").orderBy(*[F.col(o).desc() for o in order])
    within = (d.withColumn("_rec", rec)
              .withColumn("_recent_in", F.collect_list("_rec").over(inside.rowsBetween(-(n - 1), 0)))
              .withColumn("_from_end", F.row_number().over(newest_first)))
    tails = (within.where(F.col("_from_end") < n).groupBy(*keys, "_chunk")
             .agg(F.array_sort(F.collect_list("_rec")).alias("_tail")))
    chunks = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(-(n - 1), -1)
    context = tails.select(*keys, "_chunk", F.flatten(F.collect_list("_tail").over(chunks)).alias("_ctx"))
    joined = within.join(context, [*keys, "_chunk"], "left")
    ctx = F.array_sort(F.coalesce(F.col("_ctx"), F.array().cast(joined.schema["_recent_in"].dataType)))
    combined = F.concat(ctx, F.col("_recent_in"))
    size = F.size(combined)
    tail = F.slice(combined, F.greatest(size - n + 1, F.lit(1)), n)
    return joined.select(*df.columns, tail.alias(name))


def latest_within(rows: DataFrame, events: DataFrame, key: str, at: str, width: int, name: str = "latest") -> DataFrame:
    """Add ``name``: the latest of ``events`` of the same ``key`` before a row, at most ``width`` back, or null.

    Both tables have ``key`` and ``at``, a time in whole units; events at the row's
    own time don't count, and an event's time should be its own within its key.
    The timeline is cut into spans of ``width``, and an event is listed in its own
    span and in the next, so a key with very many rows is spread over its spans.
    """
    span = F.floor(F.col(at) / width)
    listed = events.select(key, at, F.explode(F.array(span, span + 1)).alias("_span"), F.lit(True).alias("_event"),
                           F.struct(*events.columns).alias(name))
    asked = rows.select(key, at, span.alias("_span"), F.lit(False).alias("_event"), F.struct(*rows.columns).alias("_row"))
    before = Window.partitionBy(key, "_span").orderBy(at, "_event").rowsBetween(Window.unboundedPreceding, -1)
    found = (asked.unionByName(listed, allowMissingColumns=True)
             .withColumn(name, F.last(name, ignorenulls=True).over(before)).where("not _event"))
    near = F.col(at) - F.col(f"{name}.{at}") <= width
    return found.withColumn(name, F.when(near, F.col(name))).select("_row.*", name)
