"""Token ids against a public library that reads the same vocabulary."""

import os
import random

import pytest

from spendlens.llm import bpe
from spendlens.llm.jobs import read_ranks

tiktoken = pytest.importorskip("tiktoken")


@pytest.fixture(scope="module")
def lines():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return read_ranks()


def test_ids_match_and_decode(spark, lines):
    codec = bpe.load_codec(lines)
    known = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    rng = random.Random(0)
    texts = ["", "a", "  \n\n x", "日本語" * 40, "aaaa" * 3000, "'s don't I'll", "😀\U0001F600é", "<|endoftext|>"]
    texts += ["".join(rng.choice("abcdeginorst  .,\n0é") for _ in range(300)) for _ in range(100)]
    rows = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    got = {r.doc_id: (r.ids, bytes(r.decoded)) for r in bpe.decode(bpe.encode(rows, lines), lines).collect()}
    assert got.pop(-1) == ([], b"")
    assert got == {i: (known.encode_ordinary(t), t.encode()) for i, t in enumerate(texts)}
