"""Importance resampling against direct computation."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from pyspark.sql import functions as F

from cardlens.llm import resampling
from tests.llm.tables import documents, prose


def features(text):
    """Number of words, and the bucket of every run of one to three words."""
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return len(words), [crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def brute(texts, target, percent=5):
    s, t = Counter(), Counter()
    for counts, group in ((s, texts.values()), (t, target)):
        for text in group:
            counts.update(features(text)[1])
    rows, all_s, all_t = {}, s.total(), t.total()
    for i, text in texts.items():
        n, found = features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1.0) * (all_s + 10_000) / ((s[b] + 1.0) * (all_t + 10_000)))) for b in found)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n]
    able = sorted((i for i in rows if rows[i][4] >= 20), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(able[:percent * len(able) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r[:4]) for i, r in rows.items()}


def test_scores_and_ranks(spark, monkeypatch):
    monkeypatch.setattr(resampling, "STEP", 3000)
    texts = [None, "", " . ", "One", "two WORDS", "É x1 y Zé 9", "w" * 5000 + " tail", prose(60_000, 1)]
    texts += [prose(10 + i, i) for i in range(150)] + [prose(40, 7)] * 5
    target = [prose(300, 5), None, "One two"]
    found = resampling.resample(documents(spark, texts), documents(spark, target), percent=15)
    assert {r["doc_id"]: tuple(r)[1:] for r in found.collect()} == brute(dict(enumerate(texts)), target, 15)


def test_drawn_documents_resemble_the_target(spark):
    """Documents share a vocabulary with the target or have their own."""
    near, far = [prose(60, i, 100) for i in range(100)], [prose(60, i, 100).upper().replace("A", "ö") for i in range(300)]
    rows = resampling.resample(documents(spark, near + far), documents(spark, [prose(2000, 999, 100)]), percent=20)
    drawn = [r["doc_id"] for r in rows.where("rank is not null").collect()]
    assert len(drawn) == 80 and all(i < 100 for i in drawn)


def test_odd_rows(spark):
    docs = documents(spark, [prose(50, 1)] * 4, ids=[None, 3, 3, 2])
    ranks = resampling.resample(docs, documents(spark, []), percent=100)
    assert sorted(r["rank"] for r in ranks.collect()) == [1, 2, 3, 4]
    assert resampling.resample(docs.limit(0), docs).count() == 0
    assert resampling.resample(docs, docs.where(F.lit(False)), percent=0).where("rank is not null").count() == 0
