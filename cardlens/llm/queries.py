"""The corpus operators with production settings, applied to the tables of a folder.

Each function takes (spark, tables_dir) and returns one row for every row, piece
or query of its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm import chat, mixing, packing, pii, quality, repair, resampling, simhash, suffixes, token_lengths, topk, toxicity, urls

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
# Known hosts: what a rule doesn't cover is judged by the address itself.
URL_RULES = [("org/", urls.ALLOW), ("example.org/es/", urls.BLOCK), ("example.org/en/1", urls.BLOCK),
             ("com/fr/", urls.ALLOW), ("com/de/", urls.BLOCK)]
# Prose weighs more the less of it a source repeats; sources not named here weigh as much as the lightest.
SOURCE_WEIGHTS = {"src0": 4.0, "src1": 2.0, "src2": 2.0, "src3": 2.0, "src4": 1.0}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation, read back from its formatted tokens."""
    path = tokenizer_path()
    return chat.conversation_digests(chat.format_conversations(turns, path), path)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth vector with all others."""
    vectors = topk.integer_vectors(table(spark, tables_dir, "embeddings"))
    return topk.exact_top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside a fixed fifth of the ids."""
    docs, labels = (table(spark, tables_dir, t) for t in ("documents", "labels"))

    def held_out(doc_id: Column) -> Column:
        return F.crc32(doc_id.cast("string")) % 5 == 0

    model = toxicity.toxicity_model(docs, labels, ~held_out(F.col("doc_id")))
    return (toxicity.score_toxicity(docs, model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in the mix of sources."""
    return mixing.mix_sources(table(spark, tables_dir, "documents"), SOURCE_WEIGHTS)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much personal data each document holds, and where."""
    base = ("email", "ip", "card", "phone")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    found = pii.find_pii(table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", *map(count, base),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near-duplicates that it belongs to."""
    return (simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle=3, distance=2)
            .select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to allow or block each page, by its address."""
    return urls.judge_urls(table(spark, tables_dir, "pages"), URL_RULES)


def token_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens that every context limit keeps."""
    return token_lengths.length_histogram(token_lengths.encoded_lengths(table(spark, tables_dir, "documents"), tokenizer_path()))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    docs = table(spark, tables_dir, "documents")
    return quality.judge_quality(docs, quality.quality_model(docs, table(spark, tables_dir, "labels")))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document piece in training sequences."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer_path(), SEQUENCE_TOKENS)


def repaired_conversations(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and repaired hash for every ``conv_id`` of ``conversations``, also without turns."""
    audit = repair.repair_audit(repair.repair_conversations(turns)).withColumnRenamed("conv_id", "id")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return (conversations.join(audit, F.col("conv_id").eqNullSafe(F.col("id")), "left")
            .select("conv_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A twentieth of the documents, drawn by how much they resemble the benchmark texts."""
    return resampling.resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages of 100 bytes or more that came before."""
    return (suffixes.without_repeats(table(spark, tables_dir, "documents"), length=100)
            .select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")))
