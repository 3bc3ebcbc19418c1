"""The registered queries over whole tables, against direct computation."""

import hashlib
import os

import pytest

from cardlens.llm import queries
from tests.llm.test_resampling import brute as drawn
from tests.llm.test_suffixes import brute as cut


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def texts(spark, tables):
    return sorted((r["doc_id"], r["text"]) for r in queries.table(spark, tables, "documents").select("doc_id", "text").collect())


def test_benchmark_like_documents(spark, tables):
    target = [r["text"] for r in queries.table(spark, tables, "benchmark").collect()]
    rows = queries.benchmark_like_documents(spark, tables)
    assert rows.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r["doc_id"]: tuple(r)[1:] for r in rows.collect()} == drawn(dict(texts(spark, tables)), target)


def test_repeated_passages(spark, tables):
    docs = texts(spark, tables)
    want = {i: (len((dict(docs)[i] or "").encode()), gone, len(spans), hashlib.sha256(kept).hexdigest()) for i, (gone, spans, kept) in cut(docs, 100).items()}
    rows = queries.repeated_passages(spark, tables)
    assert rows.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    assert {r["doc_id"]: tuple(r)[1:] for r in rows.collect()} == want
