"""Text statistics against direct counting, and the classifier on texts that it hasn't seen."""

import random
import re
from collections import Counter

from cardlens.llm import quality
from tests.llm.tables import documents, prose

WORD = r"[^\x20\x09-\x0D]+"


def statistics(text):
    words = re.findall(WORD, text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


def test_statistics(spark):
    dice = random.Random(2)
    texts = [None, "", " \n\t", "a b", "é x y # | <>", "a\r\nb\na\r\n \n \n", "x " * 300, prose(60_000, 1)]
    for seed in range(60):
        text = prose(dice.randrange(10, 200), seed, 30)
        texts += [text, text + "\n" + text[:dice.randrange(len(text))]]
    model = quality.fit_quality([])
    rows = quality.judge_quality(documents(spark, texts), model).collect()
    assert len(rows) == len(texts)
    for r in rows:
        *counts, failed = statistics(texts[r["doc_id"]] or "")
        assert tuple(r[1:6]) == tuple(counts) and r["base_failed"] == failed
        assert r["kept"] == (not failed)  # without labels only the fixed rules decide


def test_learned_verdicts_on_unseen_texts(spark):
    """Good texts use one set of invented words, bad ones another with few in common."""
    texts = [prose(80, i) if i % 2 else prose(80, i).replace("a", "xq") for i in range(400)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(200)] + [(201, None, 0), (None, 1, 0), (3, 1, 1)],
                                   "doc_id bigint, quality int, text int")
    model = quality.quality_model(docs, labels)
    unseen = quality.judge_quality(docs, model).where("doc_id >= 200").collect()
    assert sum(r["kept"] == bool(r["doc_id"] % 2) for r in unseen) >= 196
    assert all(0 <= r["probability"] <= 1 for r in unseen)
    kept = quality.kept_documents(docs, model)
    assert kept.schema == docs.schema
    assert {r["doc_id"] for r in kept.where("doc_id >= 200").collect()} == {r["doc_id"] for r in unseen if r["kept"]}
    assert quality.kept_documents(docs.limit(0), model).count() == quality.judge_quality(docs.limit(0), model).count() == 0


def test_very_few_labels_leave_the_fixed_rules(spark):
    for n in (1, 2, 3, 5):
        model = quality.fit_quality([(prose(80, i), i % 2) for i in range(n)])
        assert all(r["kept"] for r in quality.judge_quality(documents(spark, [prose(90, i) for i in range(50, 60)]), model).collect())
