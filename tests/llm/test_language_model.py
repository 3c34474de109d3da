"""Scores of the bigram model against a plain restatement. All texts are made up for the tests."""

import collections
import math
import random
import re
import zlib

import numpy as np
import pytest

from spendlens.llm.language_model import learn_weight, score_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, key string, part int"


def _texts():
    """Texts in which the next word often follows from the one before, with some odd rows."""
    rng = random.Random(5)
    words = [f"wörd{i}" for i in range(60)]
    texts = [None, "", " \n", "LONE", "É Ñ ê", "x" * 5000]
    for _ in range(240):
        at, out = rng.randrange(60), []
        for _ in range(rng.randint(1, 60)):
            out.append(words[at].title() if rng.random() < 0.1 else words[at])
            at = (at * 7 + 1) % 60 if rng.random() < 0.7 else rng.randrange(60)
        texts.append(rng.choice([" ", "\n", "\t "]).join(out))
    return texts + texts[10:14] * 5


def _em(pairs):
    """The weight between two estimates by expectation maximisation over single tokens."""
    weight = 0.5
    for _ in range(100):
        weight = (sum(weight * a / (weight * a + (1 - weight) * b) for a, b in pairs) + 0.5) / (len(pairs) + 1)
    return weight


def _expected(docs):
    tokens = {d: [*WORD.findall((t or "").translate(LOWER)), None] for d, t in docs}
    tenth = {d: zlib.crc32(str(d).encode()) % 10 for d in tokens}

    def count(keep):
        single = collections.Counter(w for d, ws in tokens.items() if keep(tenth[d]) for w in ws)
        pairs = collections.Counter(p for d, ws in tokens.items() if keep(tenth[d]) for p in zip([None, *ws], ws))
        return single, pairs, single.total(), len(single)

    def alone(w, single, n, v, mixed):
        return mixed * single[w] / n + (1 - mixed) / (v + 1)

    single, pairs, n, v = count(lambda x: x > 1)
    held = [p for d, ws in tokens.items() if tenth[d] == 1 for p in zip([None, *ws], ws)]
    mixed = _em([(single[w] / n, 1 / (v + 1)) for _, w in held])
    buckets = collections.defaultdict(list)
    for u, w in held:
        if single[u]:
            buckets[single[u].bit_length()].append((pairs[u, w] / single[u], alone(w, single, n, v, mixed)))
    weights = [0.0] * 64
    for b in range(1, 64):
        weights[b] = _em(buckets[b]) if b in buckets else weights[b - 1]

    single, pairs, n, v = count(lambda x: x > 0)
    out = {}
    for d, ws in tokens.items():
        score = 0.0
        for u, w in zip([None, *ws], ws):
            weight = weights[single[u].bit_length()]
            score += math.log10(weight * pairs[u, w] / max(single[u], 1) + (1 - weight) * alone(w, single, n, v, mixed))
        base = sum(math.log10((single[w] + 0.1) / (n + 0.1 * (v + 1))) for w in ws)
        out[d] = (tenth[d] == 0, len(ws), sum(single[w] > 0 for w in ws), n, base, score)
    return out


def test_scores_match_a_plain_model(spark):
    docs = list(enumerate(_texts(), 1))
    rows = score_documents(spark.createDataFrame([(d, t, "clash", 1) for d, t in docs], SCHEMA).repartition(3)).collect()
    expected = _expected(docs)
    assert len(rows) == len(expected)
    for r in rows:
        want = expected[r.doc_id]
        assert tuple(r)[1:5] == want[:4]
        assert r.base_score == pytest.approx(want[4], rel=1e-9)
        assert r.score == pytest.approx(want[5], rel=0.01)  # weights are learned from binned ratios
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)


def test_empty_table_and_no_training_texts(spark):
    assert score_documents(spark.createDataFrame([], SCHEMA)).collect() == []
    alone = next(i for i in range(100) if zlib.crc32(str(i).encode()) % 10 == 0)
    row = score_documents(spark.createDataFrame([(alone, "some words", None, None)], SCHEMA)).first()
    assert tuple(row) == (alone, True, 3, 0, 0, 0.0, 0.0)


def test_weight_follows_the_better_estimate():
    assert learn_weight(np.array([3.0, -np.inf]), np.array([900, 100])) == pytest.approx(0.886, abs=0.01)
    assert learn_weight(np.array([]), np.array([])) == 0.5
