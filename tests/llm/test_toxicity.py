"""The tagger's marginals against summing over all tag sequences, and its scores on unseen texts."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from cardlens.llm import toxicity
from tests.llm.tables import documents, prose


def test_marginals_match_enumeration():
    dice = np.random.default_rng(5)
    sizes = [1, 4, 7, 2]
    emission, moves = dice.normal(0, 2, sum(sizes)), np.exp(dice.normal(0, 1, (2, 2)))
    first = np.zeros(sum(sizes), bool)
    first[np.cumsum([0, *sizes[:-1]])] = True
    toxic, _ = toxicity.forward_backward(emission, first, moves)
    at = 0
    for n in sizes:
        total, marked = 0.0, np.zeros(n)
        for tags in itertools.product((0, 1), repeat=n):
            weight = np.exp(emission[at:at + n] @ tags) * np.prod([moves[a, b] for a, b in itertools.pairwise(tags)])
            total, marked = total + weight, marked + weight * np.array(tags)
        assert np.allclose(toxic[at:at + n], marked / total)
        at += n


def test_scores_and_spans_on_unseen_texts(spark):
    """Toxic texts hold an invented insult among ordinary invented words."""
    dice, texts = random.Random(1), []
    for i in range(500):
        words = prose(60, i).split(" ")
        if i % 4 == 0:
            words.insert(dice.randrange(len(words)), dice.choice(["grumblox", "grumbloxes", "vilefist"]))
        texts.append(" ".join(words))
    texts += [None, "", "...", "grumblox", prose(50_000, 9), prose(50_000, 9) + " vilefist"]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0), "x") for i in range(500)] + [(1, None, "x"), (None, 1, "x")],
                                   "doc_id bigint, toxic int, text string")
    model = toxicity.toxicity_model(docs, labels, F.col("doc_id") < 300)
    rows = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(rows) == len(texts) and all(0 <= r["score"] <= 1 for r in rows.values())
    assert sum((rows[i]["score"] >= 0.5) == (i % 4 == 0) for i in range(300, 500)) >= 196
    assert [rows[i]["score"] >= 0.5 for i in range(500, 506)] == [False, False, False, True, False, True]
    span = rows[505]["spans"][0]
    assert texts[505][span["start"]:span["end"]] == "vilefist"


def test_nothing_to_learn_and_nothing_to_score(spark):
    docs = documents(spark, ["a", None])
    labels = spark.createDataFrame([(0, 1)], "doc_id bigint, toxic int")
    model = toxicity.toxicity_model(docs, labels)
    assert [r["score"] for r in toxicity.score_toxicity(docs, model).collect()] == [0.0, 0.0]
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_labelled_texts_without_words_give_no_model():
    assert toxicity.fit_toxicity([("", 0), ("12 34", 1)]) is None
