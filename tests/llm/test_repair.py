"""Repaired conversations against trying all edits.  All turns are made up, most of them damaged on purpose."""

import hashlib
import random
import re
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from cardlens.llm import queries, repair

COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")


def brute(turns):
    """The audit row of one conversation, from the cheapest and then smallest of all edit strings."""
    turns = sorted(((t, r or (" " if r is None else r), " " if x is None else x) for t, r, x in turns),
                   key=lambda t: (t[0] is not None, t[0] or 0, t[1:]))
    faults, seen = [], set()
    for _, role, text in turns:
        words = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))

    @lru_cache(None)
    def best(i, roles, inserted=0):
        """(cost, edits, repaired turns) from turn ``i`` on; ``roles`` are the last two initials so far."""
        found = []
        if i == len(turns) and roles[-1:] in ("", "a"):
            return 0, "", ()

        def fits(role):
            return role in {"": "su", "s": "u", "u": "a", "a": "u"}[roles[-1:]]

        def add(cost, letter, then, made=()):
            if then:
                found.append((cost + then[0], letter + then[1], made + then[2]))

        if inserted < 2:
            for role in ("user", "assistant"):
                if fits(role[0]):
                    add(2, "I", best(i, role[0], inserted + 1), ((role, ""),))
        if i < len(turns):
            _, role, text = turns[i]
            add(3, "D", best(i + 1, roles))
            if faults[i] not in ("blank", "duplicate"):
                late = faults[i] == "truncated"
                if role and fits(role[0]):
                    add(late, "K", best(i + 1, role[0]), ((role, text),))
                for new in ("user", "assistant"):
                    if fits(new[0]):
                        add(2 + late, "R", best(i + 1, new[0]), ((new, text),))
        return min(found, default=None)

    cost, audit, made = best(0, "")
    numbers = {t for t, *_ in turns if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, COLUMNS[1:4]),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in made).encode()).hexdigest())


@pytest.mark.parametrize("block", [repair.BLOCK, 3])
def test_edits_are_the_cheapest(spark, monkeypatch, block):
    """Also when conversations are cut into short blocks."""
    monkeypatch.setattr(repair, "BLOCK", block)
    monkeypatch.setattr(repair, "isqrt", lambda n: 1)
    dice, talks = random.Random(block), {}
    for conv in range(150):
        talks[conv] = [(dice.choice([i, i, i, i + 2, None]), dice.choice(["system", "user", "assistant", "user", "assistant", "tool", None, ""]),
                        dice.choice(["Yes.", "No!", "Cut of", " \t", "", None, f"Made up {i}? \n", f"Text {i}."])) for i in range(dice.randrange(1, 12))]
    talks[None] = [(0, "user", "Hello.")]
    rows = [(c, t, r, x, "clash", 1) for c, turns in talks.items() for t, r, x in turns]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, edit string, place int").repartition(4)
    found = repair.repair_audit(repair.repair_conversations(turns)).collect()
    assert {r["conv_id"]: tuple(r[c] for c in COLUMNS) for r in found} == {c: brute(t) for c, t in talks.items()}
    for r in found:
        assert re.fullmatch("[DIKR]*", r["audit"])


def test_a_long_conversation_and_an_empty_table(spark):
    turns = spark.range(20_000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
                                       F.concat(F.lit("Made up "), F.col("id").cast("string"), F.lit(".")).alias("text")).where("id <> 9001")
    ids = spark.createDataFrame([(1,), (2,)], "conv_id bigint")
    rows = {r["conv_id"]: r for r in queries.repaired_conversations(ids, turns).collect()}
    assert (rows[1]["gaps"], rows[1]["illegal"], rows[1]["cost"]) == (1, 1, 2)
    assert rows[1]["audit"] == "K" * 9001 + "I" + "K" * 10998
    assert rows[2].asDict() == {"conv_id": 2, **dict.fromkeys(COLUMNS[:6], 0), "audit": "", "repaired_sha256": hashlib.sha256(b"").hexdigest()}
    assert repair.repair_audit(repair.repair_conversations(turns.limit(0))).count() == 0
