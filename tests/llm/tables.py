"""Small document tables with odd rows.  All texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, "
          "_id bigint, key string, count int, spans string, block bigint, position double, simhash bigint, score double")


def documents(spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None,
              sources: list[str | None] | None = None) -> DataFrame:
    """One row per text; the columns after ``n_chars`` have names that operators use themselves."""
    ids = list(range(len(texts))) if ids is None else ids
    sources = [f"src{i % 3}" for i in range(len(texts))] if sources is None else sources
    return spark.createDataFrame(
        [(i, t, None, s, None if t is None else len(t), None, "k", 1, "x", 2, 0.5, 7, None)
         for i, t, s in zip(ids, texts, sources, strict=True)], SCHEMA).repartition(3)


def prose(words: int, seed: int, vocabulary: int = 400) -> str:
    """Random sentences over invented words."""
    dice = random.Random(seed)
    out = []
    for i in range(words):
        n = int(vocabulary * dice.random() ** 2)
        word = "".join("bdfgklmnprstvz"[n // 14 ** k % 14] + "aeiou"[(n + k) % 5] for k in range(1 + n % 3))
        out.append(word + (".\n" if i % 11 == 10 else ""))
    return " ".join(out)
