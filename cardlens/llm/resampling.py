"""Drawing documents that resemble a target corpus, by hashed n-gram importance weights."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.batches import by_bytes
from cardlens.llm.order import ranked

# Words are runs of digits, lower-case letters and characters beyond ASCII.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LONGEST = 3
BUCKETS = 10_000
# Bytes of text whose n-grams are numbered together.
STEP = 1 << 21
SPACE = crc32(b" ")


@lru_cache(maxsize=256)
def carried(length: int) -> np.ndarray:
    """What each byte of a CRC-32 becomes in the CRC once ``length`` more bytes follow: ``[position, value]``."""
    zeros = bytes(length)
    return np.array([[crc32(zeros, value << 8 * at) ^ crc32(zeros) for value in range(256)] for at in range(4)])


def joined_hashes(before: np.ndarray, after: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of texts put together, from those of their parts and the lengths of the second ones."""
    sizes, size = np.unique(lengths, return_inverse=True)
    tables = np.array([carried(n) for n in sizes.tolist()]).reshape(-1, 4, 256)
    for at in range(4):
        after = after ^ tables[size, at, before >> 8 * at & 255]
    return after


def ngram_buckets(texts: pa.Array, buckets: int = BUCKETS, longest: int = LONGEST) -> tuple[np.ndarray, list[np.ndarray]]:
    """Hash all runs of 1 to ``longest`` words of ``texts``.

    Returns ``ends``, where text ``i`` holds the words ``ends[i]`` to ``ends[i + 1]``, and for
    each length the bucket of the run that begins at a word: its CRC-32, words
    joined by a space, modulo ``buckets``, or -1 if it would leave its text.

    Words become indices into a dictionary, and a run is the pair of the run
    before it and its last word, so each distinct run is hashed once, from the hashes of
    those two.
    """
    parts = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), GAP)
    words = pc.list_flatten(parts)
    real = pc.greater(pc.binary_length(words), 0)
    ends = np.concatenate(([0], np.cumsum(real.to_numpy(zero_copy_only=False))))[parts.offsets.to_numpy()]
    coded = words.filter(real).dictionary_encode()
    last = coded.indices.to_numpy().astype(np.int64)
    terms = coded.dictionary.cast(pa.binary()).to_pylist()
    left = np.repeat(ends[1:], np.diff(ends)) - np.arange(len(last))
    hashes = np.fromiter(map(crc32, terms), np.int64, len(terms))
    tails = np.fromiter((crc32(t, SPACE) for t in terms), np.int64, len(terms))
    sizes = np.fromiter(map(len, terms), np.int64, len(terms)) + 1
    runs, found = last, []
    for n in range(1, longest + 1):
        if n > 1:
            pairs = pa.array(runs[:-1] * len(terms) + last[n - 1:]).dictionary_encode()
            distinct = pairs.dictionary.to_numpy()
            before, word = np.divmod(distinct, max(len(terms), 1))
            hashes = joined_hashes(hashes[before], tails[word], sizes[word])
            runs = pairs.indices.to_numpy().astype(np.int64)
        found.append(np.where(left[:len(runs)] >= n, hashes[runs] % buckets, -1))
    return ends, found


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """``(bucket, n)``: how many n-grams of all texts fall into each bucket; buckets without any are left out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in by_bytes(batch.column(0), STEP):
                for run in ngram_buckets(batch.column(0)[part], buckets)[1]:
                    total += np.bincount(run[run >= 0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], names=["bucket", "n"])

    return (texts.select(F.col(text).cast("string")).mapInArrow(count, "bucket int, n bigint")
            .groupBy("bucket").agg(F.sum("n").alias("n")))


def bucket_gains(source: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``(bucket, gain)`` for every bucket: 1,000 times the log of how much likelier the target is to hold it, rounded down.

    ``source`` and ``target`` are results of :func:`bucket_counts`; every count is one higher, so none is zero.
    """
    both = (source.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
            .join(source.withColumnRenamed("n", "s"), "bucket", "left").join(target.withColumnRenamed("n", "t"), "bucket", "left")
            .select("bucket", *[F.coalesce(c, F.lit(0)).cast("double").alias(c) for c in "st"]))
    sums = both.agg(F.sum("s").alias("all_s"), F.sum("t").alias("all_t"))
    odds = (F.col("t") + 1) * (F.col("all_s") + buckets) / ((F.col("s") + 1) * (F.col("all_t") + buckets))
    return both.join(F.broadcast(sums)).select("bucket", F.floor(1000 * F.log(odds)).alias("gain"))


def importance_weights(docs: DataFrame, gains: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_features, weight)``: the sum of the gains of each document's n-grams."""
    found = gains.collect()
    table = np.zeros(len(found) + 1, np.int64)  # the last entry is for runs that leave their text
    for bucket, gain in found:
        table[bucket] = gain

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch.column(1), STEP):
                ends, runs = ngram_buckets(batch.column(1)[part], len(table) - 1)
                weight = n_features = 0
                for run in runs:
                    for_run = np.zeros((2, ends[-1] + 1), np.int64)
                    np.cumsum([table[run], run >= 0], axis=1, out=for_run[:, 1:len(run) + 1])
                    for_run[:, len(run) + 1:] = for_run[:, len(run), None]
                    gained, counted = np.diff(for_run[:, ends], axis=1)
                    weight, n_features = weight + gained, n_features + counted
                yield pa.RecordBatch.from_arrays([batch.column(0)[part], *map(pa.array, (np.diff(ends), n_features, weight))],
                                                 names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col(doc_id).cast("bigint"), F.col(text).cast("string")).mapInArrow(
        weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents of ``least_words`` or more, the likelier the more they resemble ``target``.

    Returns ``(doc_id, n_features, weight, score, rank)`` for every row of ``docs``.
    Adding Gumbel noise to the weights and taking the highest scores draws without
    replacement in proportion to the weights.  The noise comes from a hash of
    ``seed`` and the id, so a rerun draws the same.  ``rank`` is null unless the
    document is drawn.

    Null texts have no words and null ids count as empty in the hash.  Rows of one id are
    drawn one by one, and ties go to the smaller id.  The gains are a table of ``BUCKETS`` rows.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    drawn_from = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn_from.cast("double") + 0.5) / 4294967296)))
    scored = (importance_weights(docs, gains).withColumn("score", F.col("weight") + noise)
              .withColumn("eligible", F.col("n_words") >= least_words))
    rows = ranked(scored, F.desc("eligible"), F.desc("score"), "doc_id", "weight", "n_features")
    drawn = rows.agg(F.count_if("eligible")).first()[0] * percent // 100
    return rows.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
