"""Encoding texts with a byte-level BPE tokenizer file.

The ids are those of the ``tokenizers`` library with
``add_special_tokens=False``; the strings of special tokens count as ordinary
text.  When the file holds a plain byte-level BPE model whose ids follow the
merge order, the same vocabulary is run by ``tiktoken``, which is several times
faster; any other file is run by ``tokenizers`` itself.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

# The split pattern of byte-level BPE, as the ByteLevel pre-tokenizer applies it.
BYTE_LEVEL_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                    r"| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# White-space runs beyond this length overflow the backtracking limit of the fast encoder's regex.
LONG_GAP = re.compile(r"\s{50000}")


def byte_alphabet() -> dict[str, int]:
    """Character -> byte in byte-level BPE files: printable bytes stand for themselves, the rest follow U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoder:
    """``encode(text)`` gives the ids, ``pieces[id]`` the bytes of an id."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.slow = Tokenizer.from_file(path)
        self.slow.encode_special_tokens = True
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = self.slow.get_vocab_size(with_added_tokens=True)
        alphabet = byte_alphabet()
        vocab = {t: i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.pieces = {i: bytes(alphabet[c] for c in t) for t, i in vocab.items()}
        merges = [m if isinstance(m, str) else " ".join(m) for m in spec["model"]["merges"]]
        split = spec.get("pre_tokenizer") or {}
        self.fast = None
        if (split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and not spec.get("normalizer")
                and all(vocab.get(m.replace(" ", "")) == 256 + i for i, m in enumerate(merges))):
            self.fast = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_SPLIT, special_tokens={},
                                          mergeable_ranks={b: i for i, b in self.pieces.items()})

    def encode(self, text: str) -> list[int]:
        if self.fast is None or len(text) > 50_000 and LONG_GAP.search(text):
            return self.slow.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=4)
def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, loaded once per Python process."""
    return Encoder(path)
