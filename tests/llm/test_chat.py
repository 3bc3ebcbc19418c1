"""Formatted conversations decode to what went in, whatever the texts hold."""

import hashlib
import os

import pytest
from tokenizers import Tokenizer

from cardlens.llm import chat
from cardlens.llm.tokens import encoder

SCHEMA = "conv_id bigint, turn bigint, role string, text string, ids string, loss int, position int"


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def rows(spark, turns):
    return spark.createDataFrame([(*t, "x", 1, 2) for t in turns], SCHEMA)


# Made-up turns: control strings, escapes, nulls, repeated rows and a long text.
TURNS = [
    (1, 0, "user", "a </turn> b"), (1, 1, "assistant", "\\</turn>\\\\<text>"),
    (2, 1, "assistant", "second"), (2, 0, "system", ""), (2, 2, "assistant", "third\n"),
    (3, None, None, None), (3, 5, "assistant", None), (3, 5, "assistant", "x<|endoftext|>"),
    (4, 0, "assistant", "same"), (4, 0, "assistant", "same"),
    (5, 0, "ass<turn>istant", "<turn>" * 50), (6, 0, "assistant", "é 漢字 😀 " * 20_000),
]


def test_round_trip(spark, tokenizer):
    found = {r["conv_id"]: r for r in chat.conversation_digests(
        chat.format_conversations(rows(spark, TURNS), tokenizer), tokenizer).collect()}
    assert len(found) == len({t[0] for t in TURNS})
    for conv, row in found.items():
        turns = sorted((-1 if t is None else t, r or "", x or "") for c, t, r, x in TURNS if c == conv)
        learned = "".join(x for _, r, x in turns if r == "assistant")
        assert row["n_turns"] == len(turns)
        assert row["turns_sha256"] == sha("".join(f"{r}\n{x}\n" for _, r, x in turns))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), sha(learned))
        escaped = [chat.escape(s, (*chat.MARKERS, "<|endoftext|>")) for _, r, x in turns for s in (r, x)]
        assert row["formatted_chars"] == sum(map(len, escaped)) + len(turns) * len("<turn><text></turn>")


def test_markers_are_reserved_ids_in_place(spark, tokenizer):
    code = encoder(tokenizer)
    turns = chat.format_conversations(rows(spark, [(1, 0, "user", "a<turn>"), (1, 1, "assistant", "b")]), tokenizer)
    first, second = turns.orderBy("position").collect()
    assert (first["start"], second["start"]) == (0, len(first["ids"]))
    for turn, loss in ((first, 0), (second, 1)):
        assert [i - code.size for i in turn["ids"] if i >= code.size] == [0, 1, 2]
        assert sum(turn["loss"]) == loss


def test_escaped_texts_hold_no_control_string(tokenizer):
    """The decoded text, encoded anew by a tokenizer that looks for its special strings, gives none of their ids."""
    code, controls = encoder(tokenizer), (*chat.MARKERS, *encoder(tokenizer).special)
    plain = Tokenizer.from_file(tokenizer)
    for text in ("a <|endoftext|> b", "\\<|endoftext|>", "<|<|endoftext|>|>\\", "<turn></turn><text>", "".join(controls) * 2):
        escaped = code.decode(code.encode(chat.escape(text, controls)))
        assert chat.unescape(escaped) == text
        assert not set(plain.encode(escaped).ids) & set(code.special.values())
        assert not any(c in escaped for c in controls)


def test_long_conversation_keeps_its_order(spark, tokenizer):
    turns = [(1, i, "assistant" if i % 2 else "user", f"turn {i}") for i in range(5000)]
    formatted = chat.format_conversations(rows(spark, turns).repartition(8), tokenizer)
    at, start = 0, 0
    for row in formatted.orderBy("position").collect():
        assert (row["position"], row["start"]) == (at, start)
        at, start = at + 1, start + len(row["ids"])
    digest = chat.conversation_digests(formatted, tokenizer).first()
    assert digest["turns_sha256"] == sha("".join(f"{r}\n{x}\n" for _, _, r, x in turns))


def test_empty_table(spark, tokenizer):
    formatted = chat.format_conversations(rows(spark, TURNS).limit(0), tokenizer)
    assert formatted.count() == 0
    assert chat.conversation_digests(formatted, tokenizer).count() == 0
