"""Ranked search against scores of every document, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from lakepress.llm import search

WORDS = ["Ka", "ka", "lo", "mé", "MÉ", "x9", "rare", "ne", "pu", "ti", "vo"]


def words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"(?:[0-9a-z]|[^\x00-\x7F])+", lower)


def plain_search(docs, queries, k):
    held = [(i, Counter(words(t))) for i, t in docs if words(t)]
    total, df = sum(sum(c.values()) for _, c in held), Counter(t for _, c in held for t in c)
    for query_id, text in set(queries):
        found = []
        for doc_id, c in held:
            m = 50 + 50 * sum(c.values()) * len(held) // total
            found.append((-sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1)))
                               * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(words(text)) if c[t]), doc_id))
        found = sorted((f for f in found if f[0] < 0), key=lambda f: (f[0], f[1] is None, f[1]))
        yield from ((query_id, i + 1, d, -s) for i, (s, d) in enumerate(found[:k]))


def test_search_equals_scores_of_all_documents(spark, monkeypatch):
    rng = random.Random(5)
    docs = [(i // 2 * 2 if i % 50 == 0 else i, " ".join(rng.choices(WORDS, range(1, 12), k=rng.choice([1, 5, 40]))))
            for i in range(700)]
    docs += [(900 + i, "rare ka-lo") for i in range(30)] + [(None, "rare rare"), (1000, None), (1001, " ?! "), (1002, "")]
    queries = [(1, "rare Ka"), (1, "rare Ka"), (2, "mé lo x9"), (3, None), (4, "unknown"), (5, " ".join(WORDS))]
    monkeypatch.setattr(search, "GRID", 64)
    monkeypatch.setattr(search, "OPENED", 8)
    monkeypatch.setattr(search, "QUERY_BYTES", 10)  # several passes
    d = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 AS score", "'a' AS terms")
    q = spark.createDataFrame(queries, "query_id int, text string")
    got = [tuple(r) for r in search.ranked_search(d, q, 20).collect()]
    assert sorted(got, key=str) == sorted(plain_search(docs, queries, 20), key=str)


def test_search_of_empty_tables(spark):
    docs, queries = (spark.createDataFrame([], f"{c} bigint, text string") for c in ("doc_id", "query_id"))
    assert search.ranked_search(docs, queries).count() == 0
    some = spark.createDataFrame([(1, "a b")], "query_id bigint, text string")
    assert search.ranked_search(docs, some).count() == 0
    assert search.ranked_search(some.withColumnRenamed("query_id", "doc_id"), queries).count() == 0
