"""The prefix trie against a plain dictionary of prefixes, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from lakepress.llm.prefix_trie import numbered_turns, prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, depth int"


def plain_trie(sequences: dict[int, tuple]) -> list[tuple]:
    members = defaultdict(list)
    for conv, s in sequences.items():
        for d in range(len(s) + 1):
            members[s[:d]].append(conv)
    children, leaves, saved = Counter(k[:-1] for k in members if k), Counter(), Counter()
    for k, m in members.items():
        for d in range(len(k) + 1):
            leaves[k[:d]] += not children[k]
            saved[k[:d]] += (len(m) - 1) * len(k[-1][1].encode()) if k else 0
    return [(min(m), len(k), min(members[k[:-1]]) if k else None, len(m), children[k], leaves[k], saved[k],
             hashlib.sha256(",".join(str(c) for c in sorted(m) if len(sequences[c]) == len(k)).encode()).hexdigest())
            for k, m in members.items()]


@pytest.mark.parametrize("seed", range(3))
def test_trie_equals_a_dictionary_of_prefixes(spark, seed):
    rng = random.Random(seed)
    rows, sequences = [], {}
    for conv in range(120):
        # Few different turns, so that long beginnings and whole conversations are shared.
        n = rng.choice([0, 1, 2, 3, 9, 30]) if seed else 12
        turns = [(rng.choice(["user", None]), "é" * (1 if rng.random() < 0.9 else 2)) for _ in range(n)]
        sequences[conv] = tuple((r or "", t) for r, t in turns)
        rows += [(conv, i if i else None, r, t, 7) for i, (r, t) in enumerate(turns)]
    exist = [(c,) for c in sequences]
    turns = numbered_turns(spark.createDataFrame(rows, SCHEMA)).unionByName(
        spark.createDataFrame(exist, "conv_id bigint"), allowMissingColumns=True)
    got = [tuple(r) for r in prefix_trie(turns).collect()]
    assert sorted(got, key=str) == sorted(plain_trie(sequences), key=str)


def test_trie_of_odd_tables(spark):
    empty = numbered_turns(spark.createDataFrame([], SCHEMA))
    assert prefix_trie(empty).count() == 0
    rows = [(None, 1, "user", "lost", 0), (5, None, None, None, 0), (5, None, None, None, 0), (6, 1, "", "", 0)]
    got = {(r.conv_id, r.depth): r for r in prefix_trie(numbered_turns(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert sorted(got) == [(5, 0), (5, 1), (5, 2)]
    assert got[5, 1].n_convs == 2 and got[5, 0].n_leaves == 1
