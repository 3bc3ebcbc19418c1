"""Toxic spans by a linear-chain conditional random field, and document scores from its marginals."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.llm.quality import descend
from cardlens.llm.samples import labelled_texts

WORD = re.compile(r"[^\W\d_]+")
BITS = 18
PREFIXES = (3, 4, 5, 6, 7)
# Words that are looked up are remembered up to this many, per Python process.
REMEMBERED = 200_000
# Words whose marginals are computed together.
TOGETHER = 200_000
SCORES = "doc_id bigint, score double, spans array<struct<start:int,end:int,probability:double>>"


def word_features(word: str) -> list[int]:
    """Hashed features of a word: itself and how it begins."""
    word = word.lower()
    names = [f"={word}", *(f"{n}{word[:n]}" for n in PREFIXES if len(word) >= n)]
    return [zlib.crc32(name.encode("utf-8", "replace")) >> (32 - BITS) for name in names]


def chain(steps: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Normalised row vectors ``v[t] = v[t-1] @ steps[t]`` for 2 x 2 matrices.

    The sequence is cut into equal stretches whose products are built side by
    side; then each stretch gets the vector that it begins with.
    """
    n = len(steps)
    width = max(1, int(n ** 0.5))
    rows = -(-n // width)
    padded = np.concatenate([steps, np.broadcast_to(np.eye(2), (rows * width - n, 2, 2))]).reshape(rows, width, 2, 2)
    products, product = np.empty((width, rows, 2, 2)), np.broadcast_to(np.eye(2), (rows, 2, 2))
    for i in range(width):
        step = padded[:, i]
        product = product[:, :, :1] * step[:, :1] + product[:, :, 1:] * step[:, 1:]
        product = product / product.sum((1, 2), keepdims=True)
        products[i] = product
    vector, first = start, np.empty((rows, 2))
    for r in range(rows):
        first[r] = vector
        vector = vector @ products[-1, r]
        vector = vector / vector.sum()
    out = (first[None, :, :1] * products[:, :, 0] + first[None, :, 1:] * products[:, :, 1]).transpose(1, 0, 2).reshape(-1, 2)[:n]
    return out / out.sum(1, keepdims=True)


def forward_backward(emission: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of the toxic tag and of tag pairs for many texts in a row.

    ``emission`` is each word's log odds of being toxic, ``first`` marks the first
    word of a text, ``moves[i, j]`` weighs tag j after tag i.
    """
    odds = np.exp(np.clip(emission, -30, 30))
    steps = np.where(first[:, None, None], 1.0, moves[None]) * np.stack([np.ones_like(odds), odds], 1)[:, None]
    before = chain(steps, np.array([0.5, 0.5]))
    after = np.full((len(odds), 2), 0.5)
    after[:-1] = chain(steps[:0:-1].transpose(0, 2, 1), np.array([0.5, 0.5]))[::-1]
    both = before * after
    toxic = both[:, 1] / both.sum(1)
    pairs = before[:-1, :, None] * steps[1:] * after[1:, None]
    pairs = pairs / pairs.sum((1, 2), keepdims=True)
    return toxic, pairs[~first[1:]]


@dataclass
class ToxicityModel:
    """``weights`` and ``bias`` give a word's log odds, ``moves`` the tag transitions, ``calibration`` a document's score."""

    weights: np.ndarray
    bias: float
    moves: np.ndarray
    calibration: np.ndarray


def evidence(toxic: np.ndarray, starts: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Per document: 1, the log of its expected number of toxic words, and its largest marginal."""
    total = np.concatenate([[0.0], toxic.cumsum()])
    most = np.zeros(len(n))
    some = n > 0
    if some.any():
        most[some] = np.maximum.reduceat(toxic, starts[some])
    return np.stack([np.ones(len(n)), np.log1p(total[starts + n] - total[starts]), most], 1)


def token_labels(texts: list[list[int]], label: np.ndarray, features: list[list[int]]) -> np.ndarray:
    """Which words are toxic: those with a feature that is frequent in toxic texts and very rare in others.

    Document labels say that a text is toxic, not where.  Returns a flag per known word.
    """
    counts = Counter(), Counter()
    for words, toxic in zip(texts, label):
        counts[toxic].update({f for w in set(words) for f in features[w]})
    n = np.maximum(np.bincount(label, minlength=2), 1)
    least = max(4, n[1] / 100)
    marked = {f for f, c in counts[1].items() if c >= least and c / n[1] > 30 * (counts[0][f] + 0.5) / n[0]}
    return np.array([not marked.isdisjoint(f) for f in features], bool)


def fit_toxicity(sample: list[tuple[str, int]], steps: int = 25) -> ToxicityModel | None:
    """Label the words of toxic texts, fit the tagger to them, then a score on its marginals.

    Gives no model unless both classes occur and some text has a word.
    """
    if len({y for _, y in sample}) < 2 or not any(WORD.search(t) for t, _ in sample):
        return None
    known: dict[str, int] = {}
    texts = [[known.setdefault(w.lower(), len(known)) for w in WORD.findall(t)] for t, _ in sample]
    label = np.array([y for _, y in sample])
    features = [word_features(w) for w in known]
    flat = np.array([f for fs in features for f in fs])
    starts = np.concatenate([[0], np.cumsum([len(f) for f in features])[:-1]]).astype(np.int64)
    owner = np.repeat(np.arange(len(features)), [len(f) for f in features])
    word = np.array([w for t in texts for w in t], np.int64)
    n = np.array([len(t) for t in texts])
    begins = np.concatenate([[0], n.cumsum()[:-1]])
    first = np.zeros(len(word) + 1, bool)
    first[begins] = True
    first = first[:-1]
    tag = token_labels(texts, label, features)[word] & np.repeat(label == 1, n)
    follows = ~first[1:]
    seen = np.bincount(2 * tag[:-1][follows] + tag[1:][follows], minlength=4)
    size = 1 << BITS

    def emissions(x: np.ndarray) -> np.ndarray:
        return (np.add.reduceat(x[flat], starts) + x[size])[word]

    def gradient(x: np.ndarray) -> np.ndarray:
        toxic, pairs = forward_backward(emissions(x), first, np.exp(x[size + 1:]).reshape(2, 2))
        error = np.bincount(word, toxic - tag, len(features))
        return np.concatenate([np.bincount(flat, error[owner], size), [error.sum()], pairs.sum(0).ravel() - seen]) + 0.01 * x

    begin = np.zeros(size + 5)
    begin[size] = -4.0
    x = descend(gradient, begin, steps, 0.4)
    moves = np.exp(x[size + 1:]).reshape(2, 2)
    facts = evidence(forward_backward(emissions(x), first, moves)[0], begins, n)

    def doubt(c: np.ndarray) -> np.ndarray:
        return facts.T @ (1 / (1 + np.exp(-facts @ c)) - label) / len(label) + 1e-3 * c

    return ToxicityModel(x[:size].astype(np.float32), float(x[size]), moves, descend(doubt, np.zeros(3), 400, 0.1))


class Emissions(dict):
    """Log odds by word, computed when first asked for."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = float(self.model.weights[word_features(word)].sum() + self.model.bias)
        return value


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, score, spans)`` for every whole text.

    ``spans`` lists runs of words that are more likely toxic than not, by offsets
    in code points (the end exclusive) with their highest marginal.  A null text
    counts as empty.  Without a model every score is 0.
    """
    def spans(text: str, toxic: np.ndarray) -> list[dict]:
        found, last = [], -2
        if not (toxic > 0.5).any():
            return found
        for i, (m, p) in enumerate(zip(WORD.finditer(text), toxic.tolist())):
            if p > 0.5:
                if last == i - 1:
                    found[-1] |= {"end": m.end(), "probability": max(p, found[-1]["probability"])}
                else:
                    found.append({"start": m.start(), "end": m.end(), "probability": p})
                last = i
        return found

    def score_texts(texts: list[str], values: list[np.ndarray]) -> tuple[list[float], list[list[dict]]]:
        n = np.array([len(v) for v in values])
        starts = np.concatenate([[0], n.cumsum()[:-1]])
        first = np.zeros(n.sum() + 1, bool)
        first[starts] = True
        toxic = forward_backward(np.concatenate(values), first[:-1], model.moves)[0] if n.sum() else np.zeros(0)
        score = 1 / (1 + np.exp(-evidence(toxic, starts, n) @ model.calibration))
        return score.tolist(), [spans(t, toxic[s:s + k]) for t, s, k in zip(texts, starts, n)]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        emission = Emissions(model)
        for batch in batches:
            scores, found, texts, values, n = [], [], [], [], 0
            for i, item in enumerate(batch.column(1), 1):
                texts.append(item.as_py() or "")
                values.append(np.array([emission[w] for w in WORD.findall(texts[-1])], np.float64))
                n += len(values[-1])
                if n >= TOGETHER or i == batch.num_rows:
                    more = score_texts(texts, values)
                    scores, found, texts, values, n = scores + more[0], found + more[1], [], [], 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()),
                 pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())])))],
                names=["doc_id", "score", "spans"])

    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    if model is None:
        return rows.select("doc_id", F.lit(0.0).alias("score"), F.array().cast(SCORES.split(", ")[2][6:]).alias("spans"))
    return rows.mapInArrow(score, SCORES)


def toxicity_model(docs: DataFrame, labels: DataFrame, usable: Column | None = None, limit: int = 4000, longest: int = 50_000) -> ToxicityModel | None:
    """The model fitted on at most ``limit`` documents with a ``toxic`` label and up to ``longest`` characters.

    ``usable`` restricts the label rows.
    """
    return fit_toxicity(labelled_texts(docs, labels, "toxic", limit, usable, longest=longest))
