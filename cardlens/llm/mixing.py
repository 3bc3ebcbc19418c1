"""Interleaving sources so that every stretch of the corpus follows target weights."""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.totals import running_total

SCHEDULE = "source string, first bigint, last bigint, slots array<bigint>, period bigint"


def exact(weight: float) -> Fraction:
    """The weight as a fraction: a short one if it gives the same number (0.1 is 1/10), else its binary value."""
    short = Fraction(weight).limit_denominator(1_000_000)
    return short if float(short) == weight else Fraction(weight)


def to_shares(weights: Mapping[str, float]) -> dict[str, int]:
    """The smallest whole shares in exactly the proportions of the weights."""
    ratios = {s: exact(w) for s, w in weights.items()}
    unit = math.lcm(*[r.denominator for r in ratios.values()])
    whole = {s: int(r * unit) for s, r in ratios.items()}
    common = math.gcd(*whole.values())
    return {s: n // common for s, n in whole.items()}


def fair_period(shares: Mapping[str, int], blocks: Mapping[str, int] | None = None) -> list[str]:
    """The order of sources in one period, as long as the sum of the shares.

    With ``blocks`` it ends early, once a source has had as many turns as it has blocks.

    Block ``i`` of a source with ``k`` of ``n`` shares is released at slot
    ``i * n // k`` and due by ``ceil((i + 1) * n / k)``; each slot goes to the
    released block that is due first.  After every slot each source is less than
    one block away from its exact part.
    """
    n = sum(shares.values())
    waiting, ready, order = [(0, s, 0) for s in sorted(shares)], [], []
    heapq.heapify(waiting)
    for slot in range(n):
        while waiting and waiting[0][0] <= slot:
            _, s, i = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(i + 1) * n // shares[s]), s, i))
        _, s, i = heapq.heappop(ready)
        order.append(s)
        if blocks and i + 1 == blocks[s]:
            break
        if i + 1 < shares[s]:
            heapq.heappush(waiting, ((i + 1) * n // shares[s], s, i + 1))
    return order


def schedule(blocks: Mapping[str, int], shares: Mapping[str, int]) -> list[tuple]:
    """Slots for all blocks of all sources: one row for each source and phase.

    A phase is a number of whole periods, or the part of one until a source runs
    out; the others then share its part.  So no more turns are planned than there
    are blocks, however long the period of the weights is.  Row
    ``(source, first, last, slots, period)``: a block from ``first`` to ``last``
    (exclusive), ``i`` blocks into the phase, is at slot
    ``slots[i % len(slots)] + i // len(slots) * period``.
    """
    rows, done, slot = [], dict.fromkeys(blocks, 0), 0
    while left := {s: n - done[s] for s, n in blocks.items() if n > done[s]}:
        common = math.gcd(*[shares[s] for s in left])
        parts = {s: shares[s] // common for s in left}
        periods = min(n // parts[s] for s, n in left.items())
        order = fair_period(parts, None if periods else left)
        slots = {s: [] for s in left}
        for place, s in enumerate(order, slot):
            slots[s].append(place)
        for s in left:
            end = done[s] + max(1, periods) * len(slots[s])
            if slots[s]:
                rows.append((s, done[s], end, slots[s], len(order)))
            done[s] = end
        slot += max(1, periods) * len(order)
    return rows


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, block_chars: int = 16_384,
                doc_id: str = "doc_id", source: str = "source", text: str = "text", size: str | None = None) -> DataFrame:
    """``(doc_id, source, n_chars, block, slot, position)`` for every document; reading by ``position`` gives the mix.

    A source's documents, in a fixed shuffled order, form blocks of
    ``block_chars`` characters, and the blocks take turns by Pfair scheduling.
    As long as all sources last, every prefix of the slots holds each source's
    weight to within one block; when a source ends, the others go on in
    proportion.  No document is dropped or repeated.  A document longer than a
    block takes the slots of all the blocks that it fills.

    ``weights`` names the target of each source; sources without one weigh as
    much as the smallest that has.  Without weights all sources weigh the same.
    A null source counts as the source named ``""``; a null text has no
    characters.  ``size`` names a column to measure by instead of the characters
    of the text.  Only one row per source (its size) goes to the driver.
    """
    sized = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"),
                        F.coalesce(F.col(size) if size else F.length(text), F.lit(0)).cast("bigint").alias("n_chars"))
    blocks = {r["source"]: -(-(r["n"] + 1) // block_chars)
              for r in sized.groupBy("source").agg(F.sum("n_chars").alias("n")).collect()}
    given = {s: w for s, w in (weights or {}).items() if w > 0}
    shares = to_shares({s: given.get(s, min(given.values(), default=1.0)) for s in blocks}) if blocks else {}
    plan = docs.sparkSession.createDataFrame(schedule(blocks, shares), SCHEDULE)
    placed = running_total(sized, "source", "doc_id", "n_chars").withColumn("block", F.floor(F.col("before") / block_chars))
    ahead, turns = F.col("block") - F.col("first"), F.size("slots")
    slot = F.get("slots", (ahead % turns).cast("int")) + F.floor(ahead / turns) * F.col("period")
    return (placed.join(F.broadcast(plan), "source")
            .where((F.col("block") >= F.col("first")) & (F.col("block") < F.col("last"))).withColumn("slot", slot)
            .select("doc_id", "source", "n_chars", "block", "slot",
                    (F.col("slot") * block_chars + F.col("before") % block_chars).alias("position")))


def in_mixed_order(docs: DataFrame, weights: Mapping[str, float] | None = None, position: str | None = None, **names: str) -> DataFrame:
    """The rows and columns of ``docs``, sorted by their position in the mix.

    Rows with a null id come last.  Rows that repeat an id stay, side by side.
    ``position`` names a column to add with that position, null for rows without an id: a
    table that is written and read again has no order of its own.
    """
    doc_id = names.get("doc_id", "doc_id")
    places = (mix_sources(docs, weights, **names).where("doc_id is not null")
              .groupBy(F.col("doc_id").alias("_id")).agg(F.min("position").alias("_position")))
    return (docs.select(F.col(doc_id).alias("_id"), F.struct("*").alias("_row")).join(places, "_id", "left")
            .orderBy(F.col("_position").asc_nulls_last(), "_id")
            .select("_row.*", *[F.col("_position").cast("bigint").alias(position)] if position else []))
