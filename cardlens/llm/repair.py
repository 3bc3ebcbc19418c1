"""Conversations whose turns are out of order: the cheapest edits that give them a proper structure.

A proper conversation is empty, or an optional system turn followed by pairs of
user and assistant turns.  Turns are kept (``K``, free), given the other role
(``R``, 2), deleted (``D``, 3) or inserted without text (``I``, 2); blank and repeated
turns have to be deleted, and a truncated turn that stays costs 1 more.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import inf, isqrt

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.order import placed

GAPS = " \t\n\x0b\x0c\r"
ROLES = {"s": "system", "u": "user", "a": "assistant"}
# What may follow: a state is the role of the turn before ("" at the start), and maps a role to the next state.
STATES = ("", "s", "u", "a")
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
# Inserted and changed turns take the one role, user or assistant, that may follow.
GIVEN = (2, 2, 3, 2)
# Costs to finish from each state after the last turn, insertions included.
FINISHED = (0, 4, 2, 0)
# The least number of turns between two checkpoints.
BLOCK = 4096
EDITS = "place bigint, step int, edit string, new_role string"
AUDIT = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
         "cost bigint, audit string, repaired_sha256 string")


def costs_to_go(codes: str, end: tuple) -> list[tuple]:
    """For every place between the turns ``codes``, the cost to finish from each state, given those at their end.

    A code is the initial of a turn's role, a capital if it is truncated, ``x``
    if the turn has to go and ``o`` for a role without a place here.
    """
    vectors = [tuple(end)]
    for code in reversed(codes):
        after, found = vectors[-1], []
        for state in range(4):
            best = 3 + after[state]
            if code != "x":
                late, kept = code.isupper(), NEXT[state].get(code.lower())
                best = min(best, 2 + late + after[GIVEN[state]])
                if kept is not None:
                    best = min(best, late + after[kept])
            found.append(best)
        user, assistant = min(found[2], 2 + found[3]), min(found[3], 2 + found[2])
        vectors.append((min(found[0], 2 + user), min(found[1], 2 + user), user, assistant))
    return vectors[::-1]


def tight_edits(codes: str, state: int, end: tuple | None) -> tuple[int, list[tuple[int, str, str]]]:
    """Walk forward along the cheapest edits: the last state, and ``(turn index, edit, new role)`` for each edit.

    Of equally cheap edits the smallest letter is taken.  ``end`` holds the
    costs to go after these turns, and is None if the conversation ends there.
    """
    vectors = costs_to_go(codes, end or FINISHED)
    edits = []
    for i, code in enumerate(codes):
        now, after = vectors[i], vectors[i + 1]
        while True:
            late = code.isupper()
            if now[state] == 3 + after[state]:
                edits.append((i, "D", ""))
            elif now[state] == 2 + now[GIVEN[state]]:
                state = GIVEN[state]
                edits.append((i, "I", ROLES[STATES[state]]))
                continue
            elif code != "x" and (kept := NEXT[state].get(code.lower())) is not None and now[state] == late + after[kept]:
                state = kept
                edits.append((i, "K", ""))
            else:
                state = GIVEN[state]
                edits.append((i, "R", ROLES[STATES[state]]))
            break
    while end is None and FINISHED[state]:
        state = GIVEN[state]
        edits.append((len(codes) - 1, "I", ROLES[STATES[state]]))
    return state, edits


def checkpoints(blocks: DataFrame) -> DataFrame:
    """``(conv_id, block, state, end)``: the state before each block and the costs to go after it (null after the last).

    Only what a block does to the four states passes between blocks: its
    costs from state to state backwards, then where each state leads forwards.
    """
    def crossing_costs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        units = [tuple(0 if s == t else inf for s in range(4)) for t in range(4)]
        for rows in frames:
            yield rows.assign(costs=[[float(c) for unit in units for c in costs_to_go(codes, unit)[0]] for codes in rows["codes"]])

    def costs_after(rows: pd.DataFrame) -> pd.DataFrame:
        rows, ends, end = rows.sort_values("block", ascending=False), [], FINISHED
        for i, costs in enumerate(rows["costs"]):
            ends.append([float(c) for c in end] if i else None)
            end = tuple(min(costs[4 * t + s] + end[t] for t in range(4)) for s in range(4))
        return rows.assign(end=ends).drop(columns="costs")

    def exits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            yield rows.assign(exits=[[tight_edits(codes, s, None if end is None else tuple(end))[0] for s in range(4)]
                                     for codes, end in zip(rows["codes"], rows["end"])]).drop(columns="codes")

    def states_before(rows: pd.DataFrame) -> pd.DataFrame:
        rows, states = rows.sort_values("block"), [0]
        for leads in rows["exits"]:
            states.append(leads[states[-1]])
        return rows.assign(state=states[:-1])[["conv_id", "block", "state", "end"]]

    key = "conv_id bigint, block bigint"
    return (blocks.mapInPandas(crossing_costs, f"{key}, codes string, costs array<double>")
            .groupBy("conv_id").applyInPandas(costs_after, f"{key}, codes string, end array<double>")
            .mapInPandas(exits, f"{key}, end array<double>, exits array<int>")
            .groupBy("conv_id").applyInPandas(states_before, f"{key}, state int, end array<double>"))


def faulty_turns(turns: DataFrame) -> DataFrame:
    """The turns in order, with ``place`` and ``fault``: blank, duplicate, truncated or null, whichever comes first.

    A turn is blank without a character other than white space, a duplicate if
    its role and text came before in its conversation, and truncated unless it
    ends with ``.``, ``!`` or ``?``.  Turns are ordered by ``turn`` (nulls first), role and
    text; null roles and texts count as one space.
    """
    named = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"),
                         *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = placed(named.withColumn("mark", F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256)),
                  "conv_id", "turn", "role", "text")
    key = F.coalesce("conv_id", F.lit(0)), F.col("conv_id").isNull(), F.col("mark")
    repeated = (rows.groupBy(*[k.alias(n) for k, n in zip(key, "abc")])
                .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    last = F.substring(F.rtrim("text", F.lit(GAPS)), -1, 1)
    fault = (F.when(last == "", "blank").when(F.col("place") > F.col("first"), "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated"))
    return (rows.join(repeated, (key[0] == F.col("a")) & (key[1] == F.col("b")) & (key[2] == F.col("c")), "left")
            .select("conv_id", "turn", "role", "text", "place", fault.alias("fault")))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per edit of ``turns`` (``conv_id, turn, role, text``), in the order ``place, step``.

    ``edit`` is the letter; ``turn``, ``role``, ``text`` and ``fault`` describe the turn it
    treats (null for an inserted one), ``new_role`` and ``new_text`` what the repaired
    conversation holds there (null for a deleted one).

    Conversations are cut into blocks of about the square root of the longest
    one.  Costs to go are stored between blocks only; each block computes its
    own again while it walks forward.  A conversation of any length is spread
    over many tasks that way.  A null ``conv_id`` is a conversation of its own.
    """
    rows = faulty_turns(turns)
    longest = rows.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0
    initial = F.substring("role", 1, 1)
    code = (F.when(F.col("fault").isin("blank", "duplicate"), "x").when(~initial.isin(*ROLES), F.lit("o")).otherwise(initial))
    code = F.when(F.col("fault") == "truncated", F.upper(code)).otherwise(code)
    block = F.floor(F.col("place") / max(BLOCK, isqrt(longest)))
    listed = (rows.groupBy("conv_id", block.alias("block")).agg(F.array_sort(F.collect_list(F.struct("place", code.alias("code")))).alias("t"))
              .select("conv_id", "block", F.col("t.place").alias("places"), F.array_join("t.code", "").alias("codes")))
    several = listed.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("conv_id").alias("id"))
    known = checkpoints(listed.join(several, F.col("conv_id").eqNullSafe(F.col("id")), "left_semi").select("conv_id", "block", "codes"))
    known = known.select(F.col("conv_id").alias("id"), F.col("block").alias("at"), "state", "end")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for places, codes, state, end in zip(*[c.to_pylist() for c in batch.columns]):
                edits = tight_edits(codes, state or 0, end and tuple(end))[1]
                found += [(places[i], step, edit, role) for step, (i, edit, role) in enumerate(edits)]
            yield pa.RecordBatch.from_pylist([dict(zip(("place", "step", "edit", "new_role"), e)) for e in found], pa.schema(
                [("place", pa.int64()), ("step", pa.int32()), ("edit", pa.string()), ("new_role", pa.string())]))

    edits = (listed.join(known, F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("block") == F.col("at")), "left")
             .select("places", "codes", "state", "end").mapInArrow(walk, EDITS))
    inserted, deleted = F.col("edit") == "I", F.col("edit") == "D"
    treated = [F.when(~inserted, F.col(c)).alias(c) for c in ("turn", "role", "text", "fault")]
    return rows.join(edits, "place").select(
        "conv_id", "place", "step", "edit", *treated,
        F.when(F.col("edit") == "K", F.col("role")).when(~deleted, F.col("new_role")).alias("new_role"),
        F.when(inserted, "").when(~deleted, F.col("text")).alias("new_text"))


def repair_audit(edits: DataFrame) -> DataFrame:
    """Sum up the edits of :func:`repair_conversations` in one row per conversation.

    ``gaps`` counts the turn numbers missing between the first and the last,
    ``illegal`` the neighbours among the original turns that may not follow each other,
    ``audit`` lists the edits' letters, and ``repaired_sha256`` is the hash of the repaired
    turns as ``role:text``, joined by line feeds.  A conversation passes
    through as a stream of edits and only its letters are held whole.
    """
    names = [f.split()[0] for f in AUDIT.split(", ")]
    schema = pa.schema([(n, pa.string() if n in ("audit", "repaired_sha256") else pa.int64()) for n in names])

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest, joint, letters, before, seen = None, None, "", [], None, []

        def summary() -> dict:
            now["gaps"] = seen[1] - seen[0] + 1 - seen[2] if seen else 0
            return now | {"audit": "".join(letters), "repaired_sha256": digest.hexdigest()}

        for batch in batches:
            done = []
            for conv, edit, turn, role, fault, new_role, new_text in zip(*[c.to_pylist() for c in batch.columns]):
                if now is None or conv != now["conv_id"]:
                    if now is not None:
                        done.append(summary())
                    now = dict.fromkeys(names, 0) | {"conv_id": conv}
                    digest, joint, letters, before, seen = hashlib.sha256(), "", [], None, []
                if edit != "D":
                    digest.update(f"{joint}{new_role}:{new_text}".encode())
                    joint = "\n"
                letters.append(edit)
                now["cost"] += {"K": 0, "D": 3}.get(edit, 2) + (fault == "truncated" and edit != "D")
                if edit == "I":
                    continue
                if fault:
                    now[fault] += 1
                if before is not None and before[:1] + role[:1] not in ("su", "ua", "au"):
                    now["illegal"] += 1
                before = role
                if turn is not None:
                    seen = [seen[0], turn, seen[2] + (turn != seen[1])] if seen else [turn, turn, 1]
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
        if now is not None:
            yield pa.RecordBatch.from_pylist([summary()], schema)

    return (edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
            .select("conv_id", "edit", "turn", "role", "fault", "new_role", "new_text").mapInArrow(audit, AUDIT))
