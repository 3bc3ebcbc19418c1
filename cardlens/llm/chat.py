"""Conversations as token sequences with reserved turn markers and a loss mask."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.llm.tokens import encoder

# Strings that the markers decode to.  Their ids follow the tokenizer's own.
TURN, TEXT, END = MARKERS = ("<turn>", "<text>", "</turn>")
ENCODED = "conv_id bigint, turn bigint, role string, text string, ids array<int>, loss array<boolean>"
DIGESTS = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
           "formatted_chars bigint, n_tokens bigint, n_loss_tokens bigint")


def escape(text: str, controls: tuple[str, ...]) -> str:
    """Double every backslash, and put one after the first character of every control string, which breaks it up."""
    return re.sub(rf"(?s)\\|(?={'|'.join(map(re.escape, controls))}).", lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return re.sub(r"(?s)\\(.)", r"\1", text)


def format_conversations(turns: DataFrame, tokenizer: str, learned_role: str = "assistant") -> DataFrame:
    """``(conv_id, position, start, ids, loss)`` for every turn of ``conv_id, turn, role, text``.

    A turn is ``<turn>`` role ``<text>`` text ``</turn>``: role and text are
    encoded on their own, and the three markers are spliced in as reserved ids
    just above the tokenizer's, so no text can produce them.  Marker strings and
    the tokenizer's special strings that occur in a text are escaped, so the
    decoded sequence can be encoded again without turning into control tokens.

    ``start`` is the turn's offset in its conversation, the sum of the lengths
    before it.  ``loss`` marks the text of ``learned_role``: the running sum of +1
    where such a text begins and -1 where it ends.  A conversation is one row per
    turn, so its length isn't bounded by what fits a row.

    Turns are ordered by ``turn`` (nulls first), then role and text, and repeated
    rows stay.  Null roles and texts count as empty.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = encoder(tokenizer)
        turn, text, end = range(code.size, code.size + len(MARKERS))
        controls = (*MARKERS, *code.special)
        for batch in batches:
            rows, masks = [], []
            for role, words in zip(batch["role"].to_pylist(), batch["text"]):
                head = code.encode(escape(role, controls))
                rows.append([turn, *head, text, *code.encode(escape(words.as_py(), controls)), end])
                edges = np.zeros(len(rows[-1]), np.int8)
                if role == learned_role:
                    edges[len(head) + 2] += 1
                    edges[-1] -= 1
                masks.append(edges.cumsum() > 0)
            yield pa.RecordBatch.from_arrays(
                [*[batch[c] for c in ("conv_id", "turn", "role", "text")],
                 pa.array(rows, pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_()))],
                names=["conv_id", "turn", "role", "text", "ids", "loss"])

    named = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"),
                         *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    return (named.mapInArrow(encode, ENCODED)
            .select("conv_id", (F.row_number().over(order) - 1).alias("position"),
                    F.coalesce(F.sum(F.size("ids")).over(earlier), F.lit(0)).alias("start"), "ids", "loss"))


def conversation_digests(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """Read conversations back from their tokens and sum each up in one row, to compare them with their source.

    ``turns_sha256`` is the hash of role, line feed, text, line feed for every
    turn; ``loss_chars`` and ``loss_sha256`` describe the text under the loss mask;
    ``formatted_chars`` counts the decoded sequence, markers included.  A
    conversation passes through as a stream of turns and is never held whole.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = encoder(tokenizer)
        text_id = code.size + MARKERS.index(TEXT)
        marks = sum(map(len, MARKERS))
        now, state = None, None

        def rows(done: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), *[pa.int64()] * 3]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)],
                                              names=[f.split()[0] for f in DIGESTS.split(", ")])

        def summary() -> tuple:
            turns, learned, n = state
            return (now, n["turns"], turns.hexdigest(), n["loss_chars"], learned.hexdigest(), n["chars"], n["ids"], n["loss_ids"])

        for batch in batches:
            done = []
            for conv, ids, loss in zip(batch["conv_id"].to_pylist(), batch["ids"], batch["loss"]):
                if state is None or conv != now:
                    if state is not None:
                        done.append(summary())
                    now, state = conv, (hashlib.sha256(), hashlib.sha256(), dict.fromkeys(("turns", "loss_chars", "chars", "ids", "loss_ids"), 0))
                ids = ids.values.to_numpy()
                mask = loss.values.to_numpy(zero_copy_only=False)
                at = int(np.flatnonzero(ids == text_id)[0])
                role, text = code.decode(ids[1:at].tolist()), code.decode(ids[at + 1:-1].tolist())
                learned = unescape(code.decode(ids[mask].tolist()))
                state[0].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                state[1].update(learned.encode())
                for name, more in (("turns", 1), ("loss_chars", len(learned)), ("chars", len(role) + len(text) + marks),
                                   ("ids", len(ids)), ("loss_ids", int(mask.sum()))):
                    state[2][name] += more
            if done:
                yield rows(done)
        if state is not None:
            yield rows([summary()])

    return (formatted.select("conv_id", "position", "ids", "loss").repartition("conv_id")
            .sortWithinPartitions("conv_id", "position").mapInArrow(digest, DIGESTS))
