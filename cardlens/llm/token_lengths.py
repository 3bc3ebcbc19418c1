"""Exact token counts of a corpus for every context limit."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.llm.tokens import encoder
from cardlens.session import stored

# Lengths are summed in blocks of this many, so no task holds all of them.
BLOCK = 1024


def encoded_lengths(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """One row ``n_tokens`` per document; a null text has no tokens."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([len(encode(t.as_py() or "")) for t in batch.column(0)], pa.int64())], names=["n_tokens"])

    return docs.select(F.col(text).cast("string")).mapInArrow(measure, "n_tokens bigint")


def length_histogram(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """One row per length that occurs, with what a context limit of that length would keep.

    - ``n_docs``: documents of exactly this length; ``n_longer``: longer ones.
    - ``tokens_up_to``: tokens of the documents that fit the limit whole.
    - ``tokens_truncated``: tokens left when every document is cut at the limit.
    - ``quantile``: share of documents that fit the limit whole.

    The rows answer every other limit too: nothing changes between two lengths
    but the part ``limit * n_longer`` of the truncated total.
    """
    # Written once, as it is read twice and the texts behind it are slow to encode.
    counted = stored(lengths.groupBy(F.col(length).cast("bigint").alias("n_tokens")).agg(F.count(F.lit(1)).alias("n_docs"))
                     .withColumn("block", F.floor(F.col("n_tokens") / BLOCK)), "token-lengths")
    tokens = F.col("n_tokens") * F.col("n_docs")
    after = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = (counted.groupBy("block").agg(F.sum("n_docs").alias("docs"), F.sum(tokens).alias("tokens"))
              .select("block", F.coalesce(F.sum("docs").over(whole), F.lit(0)).alias("docs_after"),
                      F.coalesce(F.sum("tokens").over(whole), F.lit(0)).alias("tokens_after"),
                      F.sum("docs").over(every).alias("all_docs"), F.sum("tokens").over(every).alias("all_tokens")))
    longer = F.col("docs_after") + F.coalesce(F.sum("n_docs").over(after), F.lit(0))
    beyond = F.col("tokens_after") + F.coalesce(F.sum(tokens).over(after), F.lit(0))
    return (counted.join(blocks, "block").withColumn("n_longer", longer).withColumn("beyond", beyond)
            .select("n_tokens", "n_docs", "n_longer", (F.col("all_tokens") - F.col("beyond")).alias("tokens_up_to"),
                    (F.col("all_tokens") - F.col("beyond") + F.col("n_tokens") * F.col("n_longer")).alias("tokens_truncated"),
                    (1 - F.col("n_longer") / F.col("all_docs")).alias("quantile")))
