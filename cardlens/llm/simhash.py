"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.operators.graph import connected_components
from cardlens.session import stored

SEED = 42
# A bucket with more fingerprints than this is linked through shared variants instead of pairs.
PAIRED_BUCKET = 64
# Shingles hashed at a time, so that a very long text needs little memory.
STEP = 1 << 16


def fingerprint(text: str, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles: a bit is set if it is set in over half of their hashes.

    Words are runs without ASCII white space, A-Z in lower case; repeated
    shingles count each time.  A text with fewer words is one shingle, and a
    text without words gives 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n, ones = max(1, len(words) - shingle + 1), np.zeros(64, np.int64)
    for at in range(0, n, STEP):
        part = words[at:at + STEP + shingle - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(min(shingle, len(words))))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, simhash)``; a null text counts as empty."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(t.as_py() or "", shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.int64())], names=["doc_id", "simhash"])

    return docs.select(F.col(doc_id).cast("bigint"), F.col(text).cast("string")).mapInArrow(
        sign, "doc_id bigint, simhash bigint")


def block_keys(mark: Column, distance: int) -> Column:
    """Keys that two fingerprints share if they differ in at most ``distance`` bits.

    The 64 bits are cut into ``distance + 2`` blocks.  Bits that differ lie in
    at most ``distance`` of them, so two blocks at least are equal; there is a key
    for every choice of two.
    """
    n = distance + 2
    cuts = [64 * i // n for i in range(n + 1)]
    part = [F.shiftrightunsigned(mark, a).bitwiseAND(F.lit((1 << b - a) - 1)) for a, b in zip(cuts, cuts[1:])]
    return F.array(*[F.xxhash64(F.lit(i * n + j), part[i], part[j]) for i, j in combinations(range(n), 2)])


def close_links(marks: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints in ``mark`` (distinct) at ``distance`` bits or less.

    Fingerprints meet in the buckets of :func:`block_keys`, and their Hamming
    distance is verified.  Pairs would grow with the square of a bucket, so a
    bucket of over ``PAIRED_BUCKET`` fingerprints takes an exact way of linear
    size: each member is listed under every variant within half the distance of
    it.  Two fingerprints at an even distance or less share a variant exactly if
    they are close enough, so each links to the smallest under the same variant.
    """
    if distance % 2 or distance < 0:
        raise ValueError("the distance must be an even number of bits")
    keyed = marks.select("mark", F.explode(block_keys(F.col("mark"), distance)).alias("key"))
    sizes = stored(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "simhash-buckets")
    shared = stored(keyed.join(sizes, "key"), "simhash-shared")
    small = shared.where(F.col("n") <= PAIRED_BUCKET)
    pairs = (small.select("key", F.col("mark").alias("a")).join(small.select("key", F.col("mark").alias("b")), "key")
             .where((F.col("a") > F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).select("a", "b"))
    flips = [0]
    for size in range(1, distance // 2 + 1):
        flips += [sum(1 << b for b in bits) for bits in combinations(range(64), size)]
    signed = F.array(*[F.lit(f - (1 << 64) if f >> 63 else f) for f in flips])
    variants = (shared.where(F.col("n") > PAIRED_BUCKET).select("mark").distinct()
                .select("mark", F.explode(signed).alias("flip"))
                .select(F.col("mark").alias("a"), F.col("mark").bitwiseXOR(F.col("flip")).alias("variant")))
    least = variants.groupBy("variant").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return pairs.union(variants.join(least, "variant").where("a <> b").select("a", "b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, simhash, component_id, root)`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest id that links lead to, the document's
    own included, and ``root`` the smallest fingerprint, which tells groups apart even
    if documents share an id.  Equal fingerprints are handled as one, so exact copies cost
    nothing beyond their own row.  Null ids keep their row but never name a component.
    """
    signed = stored(fingerprints(docs, shingle, doc_id, text), "simhash-fingerprints")
    marks = stored(signed.groupBy(F.col("simhash").alias("mark")).agg(F.min("doc_id").alias("first")), "simhash-marks")
    linked = connected_components(close_links(marks, distance)).withColumnRenamed("node", "mark")
    grouped = marks.join(linked, "mark", "left").withColumn("root", F.coalesce("root", "mark"))
    named = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    names = stored(grouped.join(named, "root").select(F.col("mark").alias("simhash"), "component_id", "root"), "simhash-components")
    return signed.join(names, "simhash").select("doc_id", "simhash", "component_id", "root")


def one_of_each_group(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """One row of ``docs`` (with ``doc_id`` and ``text``) for each group of near-duplicates, that of the smallest id.

    Documents that share an id but no group all stay: where an id has several
    fingerprints, those of its rows are computed again to tell them apart.  Rows with a
    null id can't be named and stay.
    """
    found = near_duplicates(docs, shingle, distance).where("doc_id is not null")
    mixed = found.groupBy("doc_id").agg((F.min("simhash") < F.max("simhash")).alias("mixed"))
    first = found.where("doc_id = component_id").groupBy("root").agg(F.min(F.struct("doc_id", "simhash")).alias("_f")).select("_f.*")
    kept = stored(first.join(mixed, "doc_id"), "simhash-kept")
    plain = docs.join(kept.where("not mixed").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])

    @F.pandas_udf("bigint")
    def mark(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint(t or "", shingle)).astype("int64")

    # Both are written: Spark then knows that the few ids can be broadcast, and computes marks for their rows alone.
    chosen = stored(kept.where("mixed").select(F.col("doc_id").alias("_id"), F.col("simhash").alias("_mark")), "simhash-shared-ids")
    shared = stored(docs.join(chosen.select(F.col("_id").alias("doc_id")), "doc_id", "left_semi").select(F.struct("*").alias("_row")), "simhash-shared-rows")
    told = (shared.select("_row", F.col("_row.doc_id").alias("_id"), mark("_row.text").alias("_mark"))
            .join(chosen, ["_id", "_mark"], "left_semi").dropDuplicates(["_id", "_mark"]).select("_row.*"))
    return plain.select(*docs.columns).unionByName(told).unionByName(docs.where("doc_id is null"))
