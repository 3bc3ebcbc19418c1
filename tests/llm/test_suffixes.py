"""Repeated passages against comparing every window."""

import random

import numpy as np
import pytest

from cardlens.llm import suffixes
from tests.llm.tables import documents, prose


def brute(rows, length):
    """``id -> (bytes removed, spans, kept)`` for ``(id, text)`` in order."""
    seen, out = set(), {}
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            window = data[at:at + length]
            if window in seen:
                gone[at:at + length] = b"\1" * length
            seen.add(window)
        edges = np.flatnonzero(np.diff(np.frombuffer(b"\0" + bytes(gone) + b"\0", np.uint8).astype(int))).tolist()
        out[i] = (sum(gone), list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(data, gone) if not g))
    return out


def found(frame):
    return {r["doc_id"]: (r["n_removed"], [tuple(s) for s in r["spans"]], bytes(r["kept"])) for r in frame.collect()}


def copies(seed):
    """Texts that share whole bodies, passages with changed surroundings, single edits and periodic stretches."""
    dice = random.Random(seed)
    base, passage = prose(120, seed), prose(25, seed + 1)
    texts = [None, "", "é" * 120, "ab" * 300, "x" * 99, "x" * 100, "x" * 101, base, base, base + "!", passage]
    for i in range(40):
        at = dice.randrange(len(base))
        texts += [base[:at] + dice.choice(["", "?", "öä"]) + base[at + 1:], prose(20, 100 + i) + passage[dice.randrange(9):] + prose(20, 200 + i)]
    dice.shuffle(texts)
    return texts


@pytest.mark.parametrize("crowded", [suffixes.CROWDED, 3])
@pytest.mark.parametrize("length", [100, 33])
def test_repeats_equal_comparing_all_windows(spark, monkeypatch, crowded, length):
    monkeypatch.setattr(suffixes, "CROWDED", crowded)
    texts = copies(length)
    docs = documents(spark, texts)
    assert found(suffixes.without_repeats(docs, length)) == brute(list(enumerate(texts)), length)


def test_windows_meet_across_the_parts_of_a_scan(monkeypatch):
    """Every window lies in exactly one run, whatever the size of the parts."""
    text = (prose(400, 3) * 2).encode()
    ends = np.array([0, 70, 1000, 1000, len(text)])
    want = {w for a, b in zip(ends, ends[1:]) for w in range(a, b - 99)}
    for step in (50, 333, 1 << 16):
        monkeypatch.setattr(suffixes, "STEP", step)
        got = [w for _, _, _, at, n in suffixes.anchored_runs(text + bytes(8), ends, 100) for a, m in zip(at, n) for w in range(a, a + m)]
        assert len(got) == len(set(got)) and set(got) == want


def test_odd_rows(spark):
    text, other = prose(60, 1), prose(60, 2)
    docs = documents(spark, [text, text, other, other, text + other], ids=[4, 4, None, 9, 9])
    rows = sorted((r["doc_id"] or 0, r["n_bytes"], r["n_removed"]) for r in suffixes.without_repeats(docs).collect())
    a, b = len(text.encode()), len(other.encode())
    assert rows == sorted([(4, a, 0), (4, a, 0), (0, b, 0), (9, b, b), (9, a + b, a + b)])
    assert suffixes.without_repeats(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        suffixes.without_repeats(docs, 20)
