"""Totals for every context limit against measuring each document."""

import os

from tokenizers import Tokenizer

from cardlens.llm import token_lengths
from tests.llm.tables import documents, prose


def test_every_limit(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", "a", "a", "<|endoftext|>", "é 漢字 😀", " " * 120_000, prose(30_000, 3)] + [prose(7 * i, i) for i in range(300)]
    encode = Tokenizer.from_file(path)
    encode.encode_special_tokens = True
    lengths = [len(encode.encode(t or "", add_special_tokens=False).ids) for t in texts]
    rows = token_lengths.length_histogram(token_lengths.encoded_lengths(documents(spark, texts), path)).collect()
    assert {r["n_tokens"] for r in rows} == set(lengths) and len(rows) == len(set(lengths))
    for r in rows:
        limit = r["n_tokens"]
        assert r["n_docs"] == lengths.count(limit)
        assert r["n_longer"] == sum(n > limit for n in lengths)
        assert r["tokens_up_to"] == sum(n for n in lengths if n <= limit)
        assert r["tokens_truncated"] == sum(min(n, limit) for n in lengths)
        assert abs(r["quantile"] - sum(n <= limit for n in lengths) / len(lengths)) < 1e-12
    assert token_lengths.length_histogram(token_lengths.encoded_lengths(documents(spark, []), path)).count() == 0
