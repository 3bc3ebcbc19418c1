"""Packing tokenized documents into training sequences by best-fit decreasing."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.mixing import mix_sources
from cardlens.llm.tokens import encoder
from cardlens.llm.totals import BUCKETS, running_total
from cardlens.session import stored

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PLACES = "length bigint, first bigint, last bigint, sequence_id bigint, per_sequence bigint, place bigint"


class OpenCapacities:
    """A segment tree over remaining capacities that finds the tightest one in use."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.used = [False] * (2 * self.leaves)

    def mark(self, remaining: int, used: bool) -> None:
        node = self.leaves + remaining
        self.used[node] = used
        while node > 1:
            node //= 2
            self.used[node] = self.used[2 * node] or self.used[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest capacity in use that is at least ``length``."""
        node = self.leaves + length
        if self.used[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.used[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.used[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return None


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length; pieces of one length are placed as runs.

    Rows are ``(length, first, last, sequence_id, per_sequence, place)``: the
    pieces numbered ``first`` to ``last`` (exclusive) of that length go to
    consecutive sequences from ``sequence_id``, ``per_sequence`` to each, from
    offset ``place`` on.  Equal pieces fill a sequence until no more fit, as the
    sequence just used stays the tightest, so a run is placed in one step and
    the result is that of placing the pieces one by one.  The number of rows
    depends on the lengths that occur, not on the number of pieces.
    """
    tree, runs, rows, opened = OpenCapacities(capacity), defaultdict(list), [], 0

    def put(remaining: int, first: int, n: int) -> None:
        if n and remaining:
            runs[remaining].append((first, n))
            tree.mark(remaining, True)

    for length in sorted(counts, reverse=True):
        done, left = 0, counts[length]
        while left:
            remaining = tree.tightest(length)
            if remaining is None:
                n = -(-left // (capacity // length))
                put(capacity, opened, n)
                opened, remaining = opened + n, capacity
            first, n = runs[remaining].pop()
            if not runs[remaining]:
                tree.mark(remaining, False)
            each = min(remaining // length, left)
            filled = min(n, left // each)
            rows.append((length, done, done + filled * each, first, each, capacity - remaining))
            put(remaining - each * length, first, filled)
            put(remaining, first + filled, n - filled)
            done, left = done + filled * each, left - filled * each
    return rows


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int,
                 doc_id: str = "doc_id", text: str = "text", position: str | None = None) -> DataFrame:
    """Encode every text, close it with ``end_id`` and cut what is longer than ``capacity`` into pieces.

    The first piece of a cut document takes the remainder, so all others fill a
    sequence exactly.  A null text counts as empty: its one piece is ``end_id``.
    With ``position`` each piece keeps that column of its document.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            rows = []
            for i, t, at in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                ids = np.array([*encode(t.as_py() or ""), end_id], "<u4")
                start, end = 0, len(ids) % capacity or capacity
                for piece in range(-(-len(ids) // capacity)):
                    rows.append((i, piece, start, end - start, zlib.crc32(ids[start:end].tobytes()), at))
                    start, end = end, end + capacity
            columns = zip(*rows) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), *[pa.int64()] * 4))],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "position"])

    at = F.col(position) if position else F.lit(None)
    pieces = docs.select(F.col(doc_id).cast("bigint"), F.col(text).cast("string"), at.cast("bigint").alias("_at")).mapInArrow(cut, f"{PIECES}, position bigint")
    return pieces if position else pieces.drop("position")


def mixed_pieces(pieces: DataFrame, docs: DataFrame, weights: Mapping[str, float], block: int,
                 doc_id: str, source: str) -> DataFrame:
    """``pieces`` with their ``position`` in a mix of the sources by tokens.

    Pieces of documents without an id have no source that could be looked up.
    """
    sources = docs.groupBy(F.col(doc_id).cast("bigint").alias("doc_id")).agg(F.min(source).alias("source"))
    known = pieces.join(sources, "doc_id", "left").select(F.struct(*pieces.columns).alias("piece"), "source", "length")
    return mix_sources(known, weights, block, doc_id="piece", size="length").select("doc_id.*", "position")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                   doc_id: str = "doc_id", text: str = "text", weights: Mapping[str, float] | None = None,
                   source: str = "source", position: str | None = None) -> DataFrame:
    """Give every piece of every document its sequence and its offset there.

    Best-fit decreasing depends on the lengths alone.  The texts are encoded
    once; the number of pieces of each length (at most ``capacity`` rows) goes
    to the driver, which decides where runs of equal pieces go, and every piece
    finds its place from its number among the pieces of its length.

    With ``weights`` the sequences are numbered so that reading them in order
    follows the target weights of the sources: equal pieces are placed in the
    order of the mix, and a sequence comes when the mix reaches its last piece.
    The more pieces share a length, the closer the sequences keep to the weights.
    ``position`` names a column with the documents' places in an order that they already
    have, and the sequences then follow that one; documents without a place come last.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    Documents that are repeated or have a null id are packed like any other;
    an empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id, doc_id, text, position), "packing-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = spark.createDataFrame(best_fit_decreasing(counts, capacity), PLACES)
    key, stretch = ["doc_id", "piece", "ids_crc32"], None
    if position is None and weights is not None:
        pieces = stored(mixed_pieces(pieces, docs, weights, capacity, doc_id, source), "packing-mix")
    ordered = "position" in pieces.columns
    if ordered:
        key = ["position", *key]
        last = (pieces.agg(F.max("position")).first()[0] or 0) + 1
        pieces, end = pieces.fillna(last, "position"), last + 1
        stretch = F.floor(F.col("position") / end * BUCKETS)
    numbered = running_total(pieces.withColumn("key", F.struct(*key)).withColumn("one", F.lit(1)), "length", "key", "one", "number", stretch)
    turn = F.col("number") - F.col("first")
    packed = (numbered.join(F.broadcast(places), "length")
            .where((F.col("number") >= F.col("first")) & (F.col("number") < F.col("last")))
            .select(*pieces.columns,
                    (F.col("sequence_id") + F.floor(turn / F.col("per_sequence"))).cast("bigint").alias("sequence_id"),
                    (F.col("place") + turn % F.col("per_sequence") * F.col("length")).cast("bigint").alias("offset")))
    if not ordered:
        return packed
    packed = stored(packed, "packing-placed")
    reached = (packed.groupBy("sequence_id").agg(F.max("position").alias("position"))
               .select("sequence_id", "position", F.struct("position", "sequence_id").alias("key"), F.lit(1).alias("one"), F.lit(0).alias("all")))
    order = running_total(reached, "all", "key", "one", "turn", stretch).select("sequence_id", "turn")
    return packed.join(order, "sequence_id").select("doc_id", "piece", "start", "length", "ids_crc32",
                                                    F.col("turn").cast("bigint").alias("sequence_id"), "offset")
