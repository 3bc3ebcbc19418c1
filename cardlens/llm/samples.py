"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, limit: int, usable: Column | None = None,
                   doc_id: str = "doc_id", text: str = "text", longest: int = 50_000) -> list[tuple[str, int]]:
    """Up to ``limit`` pairs ``(text, label)``, picked by a hash of the id, the same on every run.

    Texts of over ``longest`` characters are scored like any other but not used
    for fitting, and ``usable`` restricts the label rows.  Null labels and texts are left out.
    """
    named = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull() & (F.lit(True) if usable is None else usable))
    picked = (named.groupBy(F.col(doc_id).alias("_id")).agg(F.max(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(limit))
    rows = (docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).where(F.length("_text") <= longest)
            .join(F.broadcast(picked), "_id").select("_id", "_text", "_label").limit(2 * limit).collect())
    return [(r["_text"], r["_label"]) for r in sorted(rows)]
