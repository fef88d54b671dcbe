"""Near duplicates keep every link when their nodes are far too large for one task."""

from __future__ import annotations

import random

from lakepress.llm import near_duplicates


def plain_groups(texts: list[str], size: int) -> list[int]:
    sets = []
    for text in texts:
        words = text.split()
        sets.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)})
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if group[i] != group[j] and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    return [group.index(g) for g in group]


def test_all_links_are_found_in_small_nodes(spark, monkeypatch):
    rng = random.Random(3)
    base, texts = rng.choices([f"w{i}" for i in range(500)], k=120), []
    for _ in range(150):  # made-up copies that drift away from the first
        base = list(base)
        base[rng.randrange(120)] = f"v{rng.randrange(999)}"
        texts.append(" ".join(base if rng.random() < 0.8 else base[:60] + rng.choices(base, k=60)))
    monkeypatch.setattr(near_duplicates, "NODE", 10)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = sorted(near_duplicates.NearDuplicates(docs).rows.select("doc_id", "component").collect())
    first = {}
    assert [first.setdefault(component, i) for i, component in rows] == plain_groups(texts, 5)
