"""Mixed sources keep to their weights in every prefix, and no row is lost."""

import random

from cardlens.llm import mixing
from tests.llm.tables import documents, prose


def test_every_prefix_is_less_than_a_block_off():
    dice = random.Random(7)
    for _ in range(200):
        shares = {f"s{i}": dice.randrange(1, 60) for i in range(dice.randrange(1, 8))}
        order, total, seen = mixing.fair_period(shares), sum(shares.values()), dict.fromkeys(shares, 0)
        assert len(order) == total
        for slot, s in enumerate(order, 1):
            seen[s] += 1
            assert all(abs(seen[x] * total - slot * n) < total for x, n in shares.items())
        assert seen == shares


def test_schedule_gives_each_block_one_slot():
    blocks, shares = {"a": 1000, "b": 7, "c": 130}, {"a": 1, "b": 5, "c": 3}
    used = [slots[i % len(slots)] + i // len(slots) * period
            for _, first, last, slots, period in mixing.schedule(blocks, shares) for i in range(last - first)]
    assert len(used) == len(set(used)) == sum(blocks.values())


def test_long_mixes_keep_to_the_weights_given():
    dice = random.Random(3)
    cases = [{f"s{i}": {0: 4.0, 1: 2.0, 2: 2.0, 3: 2.0}.get(i, 1.0) for i in range(20)}, {f"s{i}": (4.0, 2.0, 1.0)[i % 3] for i in range(1500)},
             {"a": 0.1, "b": 0.7, "c": 1 / 3}, {f"s{i}": dice.random() for i in range(5)}]
    for weights in cases:
        blocks, total = {s: 20_000 // len(weights) * 4 for s in weights}, sum(weights.values())
        turns = {slots[i % len(slots)] + i // len(slots) * period: s
                 for s, first, last, slots, period in mixing.schedule(blocks, mixing.to_shares(weights)) for i in range(last - first)}
        assert sorted(turns) == list(range(sum(blocks.values())))
        seen = dict.fromkeys(weights, 0)
        for slot in range(len(turns)):
            s = turns[slot]
            assert abs(seen[s] - slot * weights[s] / total) < 1 + 1e-6
            seen[s] += 1
            assert abs(seen[s] - (slot + 1) * weights[s] / total) < 1 + 1e-6
            if seen[s] == blocks[s]:
                break


def test_all_documents_are_placed(spark):
    dice = random.Random(1)
    texts = [prose(dice.randrange(1, 60), i) for i in range(600)] + [None, "", prose(20_000, 1)]
    sources = [dice.choice(["big", "big", "big", "small", None, ""]) for _ in texts]
    docs = documents(spark, texts, sources=sources)
    rows = mixing.mix_sources(docs, {"small": 3, "big": 1, "absent": 9}, block_chars=500).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    both = [r for r in sorted(rows, key=lambda r: r["position"]) if r["source"] in ("big", "small")]
    early = [r["n_chars"] for r in both[:100] if r["source"] == "small"]
    assert sum(early) > 0.5 * sum(r["n_chars"] for r in both[:100])

    ordered = mixing.in_mixed_order(docs, {"small": 3})
    assert ordered.columns == docs.columns
    assert sorted(r["doc_id"] for r in ordered.collect()) == list(range(len(texts)))


def test_odd_rows(spark):
    docs = documents(spark, ["a", "a", "b", None], ids=[1, 1, None, None], sources=["x", "x", None, None])
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in mixing.in_mixed_order(docs).collect()) == [(0, ""), (0, "b"), (1, "a"), (1, "a")]
    assert mixing.mix_sources(docs.limit(0)).count() == mixing.in_mixed_order(docs.limit(0)).count() == 0
    assert mixing.mix_sources(docs, {"x": 0}).count() == 4
