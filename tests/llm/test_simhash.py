"""SimHash fingerprints and groups against direct computation."""

import random
import re

import pytest
import xxhash

from cardlens.llm import simhash
from tests.llm.tables import documents, prose


def brute_mark(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(marks, distance):
    """Smallest id reachable, by comparing every pair."""
    root = {i: i for i in marks}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    items = list(marks.items())
    for n, (i, a) in enumerate(items):
        for j, b in items[:n]:
            if (a ^ b).bit_count() <= distance:
                x, y = sorted((top(i), top(j)))
                root[y] = x
    return {i: top(i) for i in marks}


def test_fingerprints_and_groups(spark):
    texts = [None, "", " \n", "one", "One", "two words", "É x\u00a0y z", prose(90_000, 2)]
    for seed in range(40):
        text = prose(300, seed)
        texts += [text, text.upper(), text + " tail", text.replace("a", "e", 1)]
    found = simhash.near_duplicates(documents(spark, texts)).collect()
    marks = {i: brute_mark(t) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["simhash"] % (1 << 64) for r in found} == marks
    assert {r["doc_id"]: r["component_id"] for r in found} == components(marks, 2)


@pytest.mark.parametrize("paired", [0, 3, 64])
@pytest.mark.parametrize("distance", [0, 2, 4])
def test_links_connect_what_is_close(spark, monkeypatch, paired, distance):
    """Chains of close fingerprints in crowded buckets, with and without pairing."""
    monkeypatch.setattr(simhash, "PAIRED_BUCKET", paired)
    dice, marks = random.Random(distance), set()
    for _ in range(12):
        mark = dice.getrandbits(64)
        for _ in range(15):
            marks.add(mark)
            for _ in range(dice.randrange(1, 4)):
                mark ^= 1 << dice.randrange(64)
    signed = {m - (1 << 64) if m >> 63 else m for m in marks}
    links = simhash.close_links(spark.createDataFrame([(m,) for m in signed], "mark bigint"), distance).collect()
    assert all((r["a"] ^ r["b"]) % (1 << 64) and ((r["a"] ^ r["b"]) % (1 << 64)).bit_count() <= distance for r in links)
    want, got = components({m: m % (1 << 64) for m in sorted(signed)}, distance), {m: m for m in signed}
    changed = True
    while changed:
        changed = False
        for r in links:
            low = min(got[r["a"]], got[r["b"]])
            changed |= (got[r["a"]], got[r["b"]]) != (low, low)
            got[r["a"]] = got[r["b"]] = low
    assert got == want


def test_one_document_of_each_group_stays(spark):
    text = prose(200, 5)
    docs = documents(spark, [text, text, text.upper(), prose(200, 6), None, "", text, text],
                     ids=[7, 3, 5, 4, 9, 8, None, 3])
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] is None, r["doc_id"]) for r in kept.collect()) == [(False, 3), (False, 4), (False, 8), (True, None)]
    assert simhash.one_of_each_group(docs.limit(0)).count() == 0
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_documents_that_share_an_id_stay_apart(spark):
    """Made-up ids that repeat: other texts under one id stay, near-duplicates and exact repeats go."""
    a, b, c = (prose(200, i) for i in (1, 2, 3))
    docs = documents(spark, [a, b, b, a.upper(), c, None, a], ids=[1, 1, 1, 2, 2, 1, 3])
    assert sorted((r["doc_id"], r["text"] or "") for r in simhash.one_of_each_group(docs).collect()) == [(1, ""), *sorted([(1, a), (1, b)]), (2, c)]
