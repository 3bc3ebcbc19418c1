"""Quality rules: fixed text statistics and a calibrated classifier over hashed n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.samples import labelled_texts

# Hashed features of each kind: single words, word pairs, three bytes in a row.
LEAST_EXAMPLES = 8
BITS = 18
STEP = 1 << 20
SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
WINDOW = 8
ODD = np.uint64(0x9E3779B97F4A7C15)
VERDICTS = ("doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
            "n_repeat_words bigint, probability double, base_failed boolean, kept boolean")


def word_hashes(data: bytes) -> np.ndarray:
    words = data.split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(0)), np.uint64, len(words))


def feature_blocks(data: bytes, words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """``(kind, features)`` of a text, long texts in several blocks."""
    yield 0, words >> np.uint64(64 - BITS)
    yield 1, (words[:-1] * ODD + words[1:]) >> np.uint64(64 - BITS)
    raw = np.frombuffer(data, np.uint8)
    for at in range(0, max(0, len(raw) - 2), STEP):
        part = raw[at:at + STEP + 2].astype(np.uint32)
        packed = part[:-2] | part[1:-1] << 8 | part[2:] << 16
        yield 2, packed * np.uint32(2654435761) >> np.uint32(32 - BITS)


def repeated_words(words: np.ndarray) -> int:
    """Words that lie in a window of ``WINDOW`` words which occurs more than once."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    windows = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        windows = windows * ODD + words[i:i + n]
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += twice
    edges[WINDOW:] -= twice
    return int((edges.cumsum() > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACES.decode())]
    return len(lines) - len(set(lines))


@dataclass
class QualityModel:
    """Logistic regression on the shares of hashed n-grams; ``slope`` and ``shift`` calibrate its margin."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def probability(self, data: bytes, words: np.ndarray) -> float:
        total, n = np.zeros(3), np.zeros(3)
        for kind, features in feature_blocks(data, words):
            total[kind] += self.weights[kind, features].sum(dtype=np.float64)
            n[kind] += len(features)
        margin = self.bias + (total / np.maximum(n, 1)).sum()
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -500, 500))))


def descend(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Adam: gradient steps scaled by each parameter's recent gradients."""
    x, mean, square = start.astype(np.float64), 0.0, 0.0
    for i in range(1, steps + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x = x - rate * (mean / (1 - 0.9 ** i)) / (np.sqrt(square / (1 - 0.99 ** i)) + 1e-8)
    return x


def fit_quality(sample: list[tuple[str, int]], steps: int = 80) -> QualityModel:
    """Fit on three quarters of the sample and calibrate on the rest.

    With fewer than ``LEAST_EXAMPLES`` of either class, every text gets a
    probability of 1, so only the fixed rules decide.
    """
    size = 1 << BITS
    if min(sum(y == label for _, y in sample) for label in (0, 1)) < LEAST_EXAMPLES:
        return QualityModel(np.zeros((3, size), np.float32), 0.0, 0.0, 500.0)
    columns, values, ends = [], [], [0]
    for text, _ in sample:
        data = text.encode("utf-8", "replace")
        kinds = [[], [], []]
        for kind, features in feature_blocks(data, word_hashes(data)):
            kinds[kind].append(features.astype(np.int64))
        found = [np.unique(np.concatenate(k), return_counts=True) if k else (np.zeros(0, np.int64),) * 2 for k in kinds]
        columns += [f + kind * size for kind, (f, _) in enumerate(found)]
        values += [n / max(1, n.sum()) for _, n in found]
        ends.append(ends[-1] + sum(len(f) for f, _ in found))
    column, value = np.concatenate(columns).astype(np.int32), np.concatenate(values).astype(np.float32)
    row = np.repeat(np.arange(len(sample)), np.diff(ends))
    label = np.array([y for _, y in sample], np.float64)
    fitted = np.arange(len(sample)) % 4 != 3

    def margins(x: np.ndarray) -> np.ndarray:
        return np.bincount(row, x[column] * value, len(sample)) + x[-1]

    def gradient(x: np.ndarray) -> np.ndarray:
        error = np.where(fitted, 1 / (1 + np.exp(-margins(x))) - label, 0) / fitted.sum()
        return np.append(np.bincount(column, error[row] * value, 3 * size), error.sum()) + 1e-7 * x

    x = descend(gradient, np.zeros(3 * size + 1), steps, 0.5)
    held, truth = margins(x)[~fitted], label[~fitted]

    def miscalibration(line: np.ndarray) -> np.ndarray:
        error = 1 / (1 + np.exp(-(line[0] * held + line[1]))) - truth
        return np.array([(error * held).mean() + 1e-3 * (line[0] - 1), error.mean()])

    slope, shift = descend(miscalibration, np.array([1.0, 0.0]), 300, 0.05)
    return QualityModel(x[:-1].reshape(3, size).astype(np.float32), float(x[-1]), float(slope), float(shift))


def verdict(text: str, model: QualityModel, threshold: float) -> tuple:
    """The values of :func:`judge_quality` for one text."""
    data = text.encode("utf-8", "replace")
    words = word_hashes(data)
    n, repeats = len(words), repeated_words(words)
    failed = n < 20 or 100 * repeats > 30 * n
    probability = model.probability(data, words)
    return (n, len(text) - len(data) + len(data.translate(None, SPACES)), len(data) - len(data.translate(None, SYMBOLS)),
            repeated_lines(text), repeats, probability, failed, not failed and probability >= threshold)


def judge_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.5,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Statistics and verdict for every whole text.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, probability, base_failed, kept``.  ``base_failed`` marks texts
    under 20 words or with over 30 % of their words in repeated windows; ``kept``
    needs the probability of good quality to reach ``threshold`` as well.  A null
    text counts as empty.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [*[pa.int64()] * 5, pa.float64(), pa.bool_(), pa.bool_()]
        for batch in batches:
            rows = [verdict(item.as_py() or "", model, threshold) for item in batch.column(1)]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                                             names=[f.split()[0] for f in VERDICTS.split(", ")])

    return docs.select(F.col(doc_id).cast("bigint"), F.col(text).cast("string")).mapInArrow(judge, VERDICTS)


def kept_documents(docs: DataFrame, model: QualityModel, threshold: float = 0.5, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([verdict(t.as_py() or "", model, threshold)[-1] for t in batch[text]], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def quality_model(docs: DataFrame, labels: DataFrame, limit: int = 3000, longest: int = 50_000) -> QualityModel:
    """The classifier fitted on at most ``limit`` documents with a ``quality`` label and up to ``longest`` characters."""
    return fit_quality(labelled_texts(docs, labels, "quality", limit, longest=longest))
