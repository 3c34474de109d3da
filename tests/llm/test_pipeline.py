"""The whole pipeline over a small collection. All texts are made up for the test."""

import os
import random
import tempfile

import pytest

import corpus_pipeline
from spendlens.llm import bpe
from spendlens.llm.jobs import read_ranks


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_each_stage_drops_what_it_should(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 8)))
    texts = {i: " ".join(word() for _ in range(120)) for i in range(10, 16)}
    texts[3] = texts[10] + " \n"  # the longer of two equal texts stays
    texts[4] = " ".join(["changed", *texts[11].split()[1:]])  # of near copies, the one with the smallest id
    texts |= {20: "too short", 21: "la " * 60, 22: None, 23: ""}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    folder = tempfile.mkdtemp(prefix="spendlens-corpus-")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    tokens = corpus_pipeline.run(spark, folder)
    decoded = {r.doc_id: bytes(r.decoded).decode() for r in bpe.decode(tokens, read_ranks()).collect()}
    assert sorted(decoded) == [3, 4, 12, 13, 14, 15] and tokens.count() == 6
    assert {i: t.split() for i, t in decoded.items()} == {i: texts[i].split() for i in decoded}
