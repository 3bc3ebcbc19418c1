"""Exact top-k search by inner product, by refining histograms of all scores."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows of a block of candidates and of a block of queries that are scored together.
CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 1024
# Score ranges are cut into this many bins, and the bin of the kth score again.
BIN_BITS = 10
COUNTS = "query_id bigint, low bigint, n bigint"
HITS = "query_id bigint, vec_id bigint, score bigint"


def integer_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """``(vec_id, vector)`` with every component x as the integer ``floor(scale * x)``.

    Rows whose id or vector is null, or whose vector holds a null or non-finite
    component, are left out.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(vec_id).isNotNull() & F.coalesce(finite, F.lit(False)))
            .select(F.col(vec_id).cast("bigint").alias("vec_id"),
                    F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows; where their lengths differ, short ones end in zeros."""
    width = vectors.map(len).max()
    return np.array([v if len(v) == width else np.pad(v, (0, width - len(v))) for v in vectors], np.float64)


def scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    width = min(queries.shape[1], candidates.shape[1])
    return (queries[:, :width] @ candidates[:, :width].T).astype(np.int64)


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query among all ``vectors`` but those with its own id.

    Both tables are ``(vec_id, vector)`` as from :func:`integer_vectors`; squared
    norms must stay under 2**52, where floating point is exact.  Returns ``(query_id, rank, vec_id, score)``, ranks from 1, equal
    scores by smaller ``vec_id``; a query with fewer candidates gets them all.

    Every block of queries meets every block of candidates, and every pass
    scores all pairs anew rather than keeping them.  A pass counts scores in
    bins; the counts of all blocks give the bin that holds the kth score, which
    the next pass divides, until the kth score is known.  A block reports only
    its bins down to its own kth score, as lower ones can't matter.  The last
    pass returns the scores above the kth and, of those equal to it, the smallest
    ids that each block has, so ties of any number stay few rows.
    """
    size = vectors.agg(F.count(F.lit(1)).alias("n"),
                       F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)).alias("norm")).first()
    if (size["norm"] or 0) >= 1 << 52:
        raise ValueError("vectors are too long for exact scores; use a smaller scale")
    n_queries = queries.count()
    slices, groups = -(-size["n"] // CANDIDATE_BLOCK) or 1, -(-n_queries // QUERY_BLOCK) or 1
    bits = int(size["norm"] or 1).bit_length() + 1
    vectors = vectors.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(slices)).alias("slice"),
                             F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(groups - 1))).alias("group"))
    asked = (queries.groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector"))
             .withColumn("group", F.pmod(F.xxhash64("query_id"), F.lit(groups))))
    state = asked.select("query_id", F.lit(-(1 << bits)).cast("bigint").alias("low"), F.lit(k).cast("bigint").alias("need"))

    def blocks(function, schema: str) -> DataFrame:
        spread = (asked.join(state, "query_id")
                  .withColumn("slice", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(slices - 1)))))
        return (spread.groupBy("slice", "group").cogroup(vectors.groupBy("slice", "group"))
                .applyInPandas(function, schema))

    def parts(q: pd.DataFrame, c: pd.DataFrame) -> Iterator[tuple]:
        """Scores of a few queries at a time, those of a query with itself marked."""
        if len(q) and len(c):
            asked, given, ids = matrix(q["vector"]), matrix(c["vector"]), c["vec_id"].to_numpy()
            for at in range(0, len(q), 128):
                some = q.iloc[at:at + 128]
                yield some, scores(asked[at:at + 128], given), some["query_id"].to_numpy()[:, None] == ids

    def histogram(step: int, bins: int):
        def count(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
            rows = []
            for some, score, own in parts(q, c):
                low, need = some["low"].to_numpy()[:, None], some["need"].to_numpy()
                place = (score - low) >> step
                place[own | (place < 0) | (place >= bins)] = bins
                n = len(some)
                counts = np.bincount((place + np.arange(n)[:, None] * (bins + 1)).ravel(), minlength=n * (bins + 1))
                counts = counts.reshape(n, bins + 1)[:, :bins]
                above = counts[:, ::-1].cumsum(1)[:, ::-1] - counts
                i, b = np.nonzero((counts > 0) & (above < need[:, None]))
                rows.append(pd.DataFrame({"query_id": some["query_id"].to_numpy()[i], "low": low[i, 0] + (b << step), "n": counts[i, b]}))
            return pd.concat(rows) if rows else pd.DataFrame({"query_id": [], "low": [], "n": []}, dtype="int64")
        return count

    def select(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        rows, c = [], c.sort_values("vec_id")
        ids = c["vec_id"].to_numpy()
        for some, score, own in parts(q, c):
            low, need = some["low"].to_numpy()[:, None], some["need"].to_numpy()[:, None]
            tied = (score == low) & ~own
            i, j = np.nonzero((score > low) & ~own | tied & (tied.cumsum(1) <= need))
            rows.append(pd.DataFrame({"query_id": some["query_id"].to_numpy()[i], "vec_id": ids[j], "score": score[i, j]}))
        return pd.concat(rows) if rows else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    width = bits + 1
    while width > 0:
        step = max(0, width - BIN_BITS)
        counted = blocks(histogram(step, 1 << width - step), COUNTS).groupBy("query_id", "low").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("query_id").orderBy(F.desc("low"))
        reached = (counted.withColumn("above", F.sum("n").over(down) - F.col("n")).join(state.select("query_id", "need"), "query_id")
                   .where("above < need").groupBy("query_id")
                   .agg(F.min(F.struct("low", (F.col("need") - F.col("above")).alias("need"))).alias("bin")))
        state, width = reached.select("query_id", "bin.low", "bin.need").checkpoint(), step
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (blocks(select, HITS).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
