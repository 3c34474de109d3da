"""The trie of openings against one built turn by turn. All chat turns are made up for the tests."""

import collections
import hashlib
import random
import re

import pytest

from spendlens.llm.prefix_trie import prefix_trie

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def build(conversations):
    """``{first members and depth: the other columns}`` of all nodes, one at a time."""
    members = collections.defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = collections.defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(WORD.findall(node[-1][1])) if node else 0
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        saved[node] = own + sum(saved[k] for k in children[node])
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        out[members[node][0], len(node)] = (
            members[node[:-1]][0] if node else None, len(members[node]), len(children[node]), leaves[node], saved[node],
            hashlib.sha256(ends.encode()).hexdigest())
    return out


def assert_trie(got, conversations):
    rows = {(r.conv_id, r.depth): tuple(r)[2:] for r in got.collect()}
    assert rows == build(conversations)


def test_matches_a_plain_trie(spark):
    rng = random.Random(8)
    conversations = {}
    for c in range(150):
        turns = []
        if c % 3 and conversations:
            turns = list(conversations[rng.choice(list(conversations))][:rng.randint(0, 6)])
        turns += [(rng.choice(["user", "assistant", ""]), " ".join("ab"[rng.randrange(2)] for _ in range(rng.randint(0, 3)))) for _ in range(rng.randint(0, 4))]
        conversations[c * 7] = turns
    conversations[2000] = [("user", f"step {i}") for i in range(40)]  # one long chain
    conversations |= {3000 + i: conversations[0] + [("user", "bye")] for i in range(40)}
    rows = [(c, i, r or None, t or None, "clash") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert_trie(prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), ids), conversations)


def test_null_turns_come_first_and_repeated_rows_count(spark):
    rows = [(5, 1, "user", "b", None), (5, None, "user", "a", None), (6, 0, "user", "a", None), (6, 2, "user", "b", None),
            (7, 0, "user", "a", None), (7, 0, "user", "a", None)]
    a, b = ("user", "a"), ("user", "b")
    assert_trie(prefix_trie(spark.createDataFrame(rows, SCHEMA)), {5: [a, b], 6: [a, b], 7: [a, a]})


@pytest.mark.parametrize("ids", [[], [4, 2]])
def test_no_turns(spark, ids):
    got = prefix_trie(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    assert_trie(got, {i: [] for i in ids}) if ids else None
    assert got.count() == (1 if ids else 0)
