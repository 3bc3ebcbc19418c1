"""Packing against placing one piece after the other, and every token accounted for."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from cardlens.llm import packing
from tests.llm.tables import documents, prose


def one_by_one(lengths, capacity):
    """Best-fit decreasing with a plain list of open bins; gives the number of bins."""
    bins = []
    for n in sorted(lengths, reverse=True):
        fitting = [(room, i) for i, room in enumerate(bins) if room >= n]
        if fitting:
            bins[min(fitting)[1]] -= n
        else:
            bins.append(capacity - n)
    return len(bins)


def test_runs_equal_single_placements():
    dice = random.Random(6)
    for capacity in (1, 2, 10, 37, 64):
        for _ in range(40):
            lengths = [dice.randrange(1, capacity + 1) for _ in range(dice.randrange(120))]
            counts = Counter(lengths)
            held = defaultdict(list)
            for length, first, last, sequence, each, place in packing.best_fit_decreasing(counts, capacity):
                for i in range(last - first):
                    held[sequence + i // each].append((place + i % each * length, length))
            assert sum(map(len, held.values())) == len(lengths)
            for pieces in held.values():
                end = 0
                for at, length in sorted(pieces):
                    assert at == end
                    end += length
                assert end <= capacity
            assert len(held) == one_by_one(lengths, capacity)


def test_all_tokens_of_all_documents_are_placed(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", "", "a <|endoftext|> b", prose(9000, 1), " " * 60_000 + "x"] + [prose(3 * i, i) for i in range(200)] + ["same"] * 90
    encode, capacity = Tokenizer.from_file(path), 256
    encode.encode_special_tokens = True
    rows = packing.pack_documents(documents(spark, texts), path, capacity).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(pieces) == set(range(len(texts)))
    for i, text in enumerate(texts):
        ids, at = np.array([*encode.encode(text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for n, r in enumerate(sorted(pieces[i], key=lambda r: r["piece"])):
            assert (r["piece"], r["start"]) == (n, at) and (r["length"] == capacity or n == 0)
            assert r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    for held in sequences.values():
        end = 0
        for at, length in sorted(held):
            assert at == end
            end += length
        assert end <= capacity


def test_repeated_null_and_missing_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = documents(spark, ["a b c", "a b c", None, "x"], ids=[1, 1, None, None])
    placed = packing.pack_documents(docs, path, 4).collect()
    assert len(placed) == 4 and len({(r["sequence_id"], r["offset"]) for r in placed}) == 4
    assert packing.pack_documents(docs.limit(0), path).count() == 0
