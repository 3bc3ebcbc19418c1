"""Passages that repeat across documents, by sorting suffixes only as deep as a passage is long.

A passage is repeated if a window of ``length`` bytes is found twice.  Windows are
put in order digit by digit, the most significant first, and whatever shares its
digits with nothing else drops out after each pass; what is still equal after the
last one is exactly the repeated windows.

The first digit of a window is its anchor, the piece of ``GRAM`` bytes with the
smallest hash in it.  Neighbouring windows mostly have the same one, so one row stands
for about thirty of them in the passes that shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.batches import by_bytes
from cardlens.session import stored

GRAM = 32
# Windows whose anchors are looked up together.
STEP = 1 << 16
# An anchor with more different surroundings than this has its windows compared by Spark instead of inside a task.
CROWDED = 20_000
# Bytes of text that are joined to look for anchors.
JOINED = 1 << 22
WORDS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
# A null id comes before all others.
NO_ID = -1 << 63
PLACE = ["doc", "tag", "at"]


def words_at(data: bytes, start: int, count: int) -> np.ndarray:
    """The eight bytes from each of ``count`` places, as numbers."""
    return np.ndarray((count,), "<u8", data, start, (1,)).copy()


def least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return values if size == width else np.minimum(values[:size - width], values[width - size:])


def anchored_runs(data: bytes, ends: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of neighbouring windows with the same anchor: ``(gram, context, text, at, n)`` arrays.

    Text ``i`` is ``data[ends[i]:ends[i + 1]]``; eight more bytes must follow the last.  ``gram`` is the hash
    of the anchor and ``context`` that of all bytes in the run's ``n`` windows, which begin at ``data[at]``.
    """
    low = np.uint64((1 << 20) - 1)
    for start in range(int(ends[0]), int(ends[-1]) - length + 1, STEP):
        count = min(STEP, int(ends[-1]) - length + 1 - start)
        size = count + length - GRAM
        words = words_at(data, start, size + GRAM - 8)
        grams = np.zeros(size, np.uint64)
        for at in range(0, GRAM, 8):
            grams += words[at:at + size]
            grams *= WORDS[0]
            grams ^= grams >> np.uint64(29)
        grams *= WORDS[1]
        grams ^= grams >> np.uint64(32)
        # The place breaks ties: of equal hashes, the leftmost in the window wins.
        anchors = least(grams & ~low | np.arange(size, dtype=np.uint64), length - GRAM + 1) & low
        first, last = np.searchsorted(ends, (start, start + count - 1), "right") - 1
        bounds = np.clip(ends[first:last + 2], start, start + count) - start
        text = np.repeat(np.arange(first, last + 1), np.diff(bounds))
        whole = np.flatnonzero(np.arange(start + length, start + length + count) <= ends[1:][text])
        if not len(whole):
            continue
        anchors, text = anchors[whole], text[whole]
        cuts = np.concatenate(([0], np.flatnonzero((anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])) + 1))
        n = np.diff(cuts, append=len(whole))
        at = whole[cuts] + start
        context = np.fromiter((xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(at.tolist(), (at + n + length - 1).tolist())), np.uint64, len(at))
        yield grams[anchors[cuts].astype(np.int64)].view(np.int64), context.view(np.int64), text[cuts], at, n


def window_runs(texts: DataFrame, length: int) -> DataFrame:
    """``(gram, context, doc, tag, at, n)``: the runs of :func:`anchored_runs` of all texts, ``at`` counted from the start of each."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch.column(2), JOINED):
                doc, tag, text = (batch.column(i)[part] for i in range(3))
                data = b"".join([*text.cast(pa.binary()).to_pylist(), bytes(8)])
                ends = np.concatenate(([0], np.cumsum(pc.binary_length(text).to_numpy(), dtype=np.int64)))
                for gram, context, i, at, n in anchored_runs(data, ends, length):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(gram), pa.array(context), doc.take(pa.array(i)), tag.take(pa.array(i)), pa.array(at - ends[i]), pa.array(n, pa.int32())],
                        names=["gram", "context", *PLACE, "n"])

    return texts.mapInArrow(scan, "gram bigint, context bigint, doc bigint, tag int, at bigint, n int")


def sifted_runs(runs: DataFrame) -> DataFrame:
    """``(gram, doc, tag, at, n, known)``: the runs with repeats, after a sort by anchor, then by surroundings.

    Runs that equal an earlier one whole are ``known`` to repeat.  Others go on if their anchor has more
    surroundings than one, and so do the first and the last of a task, whose neighbours are elsewhere.
    """
    def sift(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, near = None, True
        for rows in frames:
            rows = rows if held is None else pd.concat([held, rows], ignore_index=True)
            if not len(rows):
                continue
            digits = rows[["gram", "context", *PLACE]].to_numpy()
            same = np.concatenate((np.zeros((1, 5), bool), digits[1:] == digits[:-1]))
            fresh = ~same[:, :2].all(axis=1)
            first = rows[fresh]
            linked = first["gram"].to_numpy()[1:] == first["gram"].to_numpy()[:-1]
            goes_on = np.append(near, linked) | np.append(linked, False)
            yield pd.concat([rows[~fresh & ~same.all(axis=1)].assign(known=True), first[:-1][goes_on[:-1]].assign(known=False)])[found]
            held, near = first[-1:], bool(goes_on[-1])
        if held is not None:
            yield held.assign(known=False)[found]

    found = ["gram", *PLACE, "n", "known"]
    return runs.orderBy("gram", "context", *PLACE).mapInPandas(sift, "gram bigint, doc bigint, tag int, at bigint, n int, known boolean")


def passages(texts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """``(gram, doc, tag, at, passage)``: the bytes that the windows of each run cover."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, tag, text, found in zip(*batch.columns):
                text, found = text.as_py().encode(), found.values.flatten()
                gram, at = found[0], pc.divide(found[1], length)
                n = pc.subtract(found[1], pc.multiply(at, length))
                pieces = [text[a:a + m + length - 1] for a, m in zip(at.to_pylist(), n.to_pylist())]
                yield pa.RecordBatch.from_arrays([gram, pa.repeat(doc, len(at)), pa.repeat(tag, len(at)), at, pa.array(pieces, pa.binary())],
                                                 names=["gram", *PLACE, "passage"])

    listed = runs.groupBy("doc", "tag").agg(F.collect_list(F.struct("gram", F.col("at") * length + F.col("n"))).alias("runs"))
    return (texts.join(listed, ["doc", "tag"]).select("doc", "tag", "text", "runs")
            .mapInArrow(cut, "gram bigint, doc bigint, tag int, at bigint, passage binary"))


def later_windows(data: bytes, starts: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """Indices of the windows ``data[starts[i]:starts[i] + length]`` that equal one before them in the same group.

    One pass sorts by the next eight bytes inside what was equal so far.
    """
    words = words_at(data, 0, len(data) - 7)
    left = np.arange(len(starts))
    for at in (*range(0, length - 8, 8), length - 8):
        digit = words[starts[left] + at]
        order = np.lexsort((digit, groups))
        left, groups, digit = left[order], groups[order], digit[order]
        new = np.append(True, (groups[1:] != groups[:-1]) | (digit[1:] != digit[:-1]))[:len(left)]
        several = ~(new & np.append(new[1:], True)[:len(left)])
        left, groups = left[several], np.cumsum(new)[several]
    return left[1:][groups[1:] == groups[:-1]]


def repeats_by_anchor(found: DataFrame, length: int) -> DataFrame:
    """``(doc, tag, at, n)``: runs of windows that repeat, from all passages of each anchor in one task."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["gram", *PLACE])
        sizes = rows["passage"].str.len().to_numpy(np.int64)
        n = sizes - length + 1
        row = np.repeat(np.arange(len(rows)), n)
        inside = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        later = np.sort(later_windows(b"".join(rows["passage"]), (np.cumsum(sizes) - sizes)[row] + inside, rows["gram"].to_numpy()[row], length))
        cuts = np.flatnonzero(np.append(True, (np.diff(later) != 1) | (np.diff(row[later]) != 0))[:len(later)])
        first = rows.iloc[row[later[cuts]]]
        return pd.DataFrame({"doc": first["doc"].to_numpy(), "tag": first["tag"].to_numpy(), "at": first["at"].to_numpy() + inside[later[cuts]],
                             "n": np.diff(cuts, append=len(later))})

    def by_group(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = []
        for rows in frames:
            gram = rows["gram"].to_numpy()
            whole = np.searchsorted(gram, gram[-1]) if len(gram) else 0
            if whole or rest and len(gram) and rest[-1]["gram"].iloc[-1] != gram[0]:
                yield compare(pd.concat([*rest, rows[:whole]]))
                rest = []
            rest.append(rows[whole:])
        if rest:
            yield compare(pd.concat(rest))

    return (found.repartition("gram").sortWithinPartitions("gram", *PLACE)
            .mapInPandas(by_group, "doc bigint, tag int, at bigint, n int"))


def repeats_by_window(found: DataFrame, length: int) -> DataFrame:
    """The same as :func:`repeats_by_anchor` with one row for each window, however many passages an anchor has."""
    inside = found.select("doc", "tag", "at", "passage", F.explode(F.sequence(F.lit(0), F.length("passage") - length)).alias("i"))
    windows = stored(inside.select(F.struct("doc", "tag", (F.col("at") + F.col("i")).alias("at")).alias("place"),
                                   F.md5(F.substring("passage", F.col("i") + 1, F.lit(length))).alias("window")), "passage-windows")
    first = windows.groupBy("window").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
    return windows.join(first, "window").where("place > first").select("place.*", F.lit(1).alias("n"))


def without_repeats(docs: DataFrame, length: int = 100, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every byte that a passage of ``length`` bytes covers which also starts earlier.

    Earlier is a smaller id, or a place further up in the same text.  Passages may overlap,
    never cross documents, and are compared on the texts as given.  Returns ``(doc_id, n_bytes,
    n_removed, spans, kept)`` for every row: ``spans`` lists the removed byte ranges
    ``(start, end)``, and ``kept`` holds the remaining bytes, which may begin or end inside a character.

    Null texts are empty.  A null id comes first.  Rows with the same id and text are one document and
    get the same result; different texts under one id are in the order of a 32-bit hash that tells them apart.
    """
    if length <= GRAM:
        raise ValueError(f"a passage must have more than {GRAM} bytes")
    texts = docs.select(F.coalesce(F.col(doc_id).cast("bigint"), F.lit(NO_ID)).alias("doc"), F.hash(text).alias("tag"),
                        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    runs = stored(sifted_runs(window_runs(texts, length)), "passage-runs")
    calm = unsure = runs.where("not known")
    crowded = stored(unsure.groupBy("gram").agg(F.count(F.lit(1)).alias("times")).where(F.col("times") > CROWDED).select("gram"), "passage-anchors")
    repeats = runs.where("known").select(*PLACE, "n")
    if not crowded.isEmpty():
        calm = unsure.join(crowded, "gram", "left_anti")
        repeats = repeats.union(repeats_by_window(passages(texts, unsure.join(crowded, "gram", "left_semi"), length), length))
    repeats = repeats.union(repeats_by_anchor(passages(texts, calm, length), length))
    # A run has fewer windows than a passage has bytes, so place and size fit one number.
    spans = repeats.groupBy("doc", "tag").agg(F.array_sort(F.collect_list(F.col("at") * length + F.col("n"))).alias("found"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, words, found in zip(*batch.columns):
                words, merged = words.as_py().encode(), []
                for start, n in (divmod(run, length) for run in found.as_py() or ()):
                    if merged and start <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], start + n + length - 1)
                    else:
                        merged.append({"start": start, "end": start + n + length - 1})
                edges = [0, *[e for m in merged for e in m.values()], len(words)]
                kept = b"".join(words[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((doc.as_py(), len(words), len(words) - len(kept), merged, kept))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)],
                                             names=["doc_id", "n_bytes", "n_removed", "spans", "kept"])

    return (texts.join(spans, ["doc", "tag"], "left").select("doc", "text", "found")
            .mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>, kept binary")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID))))
