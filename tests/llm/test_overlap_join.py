"""The overlap join against all pairs of texts, with sets of shingles made by plain means."""

from __future__ import annotations

import random
import re

import pytest

from lakepress.llm import overlap_join

SCHEMA = "doc_id bigint, text string, component string"


def plain_components(rows: list[tuple], size: int = 5) -> list[tuple]:
    sets = []
    for _, text, _ in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    return [(doc_id, len(s), group.index(g)) for (doc_id, _, _), s, g in zip(rows, sets, group)]


@pytest.mark.parametrize("limit", [400, overlap_join.SEARCH_SHINGLES])
def test_components_equal_all_pairs(spark, monkeypatch, limit):
    rng = random.Random(limit)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "é", "Zoë"]
    prose = lambda n: rng.choices(vocabulary, k=n)
    passage, texts = prose(60), []
    for base in (prose(90), prose(90), passage + prose(10)):
        for _ in range(40):  # near copies drift apart, so many are linked through others only
            base = list(base)
            base[rng.randrange(len(base))] = rng.choice(vocabulary)
            texts.append(" ".join(base))
    texts += [" ".join(passage + prose(rng.choice([5, 12, 40]))) for _ in range(40)]
    texts += [None, "", " \n", "a B", "A b", "a b c d e", "é", "É", "go " * 3000, texts[0], texts[0].upper()]
    rows = [(i % 100 if i else None, t, "mine") for i, t in enumerate(texts)]
    monkeypatch.setattr(overlap_join, "SEARCH_SHINGLES", limit)  # the small one splits every group
    got = overlap_join.linked_texts(
        spark.createDataFrame([(i, *r[1:]) for i, r in enumerate(rows)], SCHEMA).withColumn("search", overlap_join.F.lit(1)))
    got = sorted(map(tuple, got.select("doc_id", "n_shingles", "component").collect()))
    want = plain_components(rows)
    assert [g[1] for g in got] == [w[1] for w in want]
    first = {}
    assert [first.setdefault(c or i, i) for i, _, c in got] == [w[2] for w in want]


def test_components_of_an_empty_table(spark):
    assert overlap_join.linked_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_with_a_common_passage_are_not_grouped(spark, monkeypatch):
    rng, grouped, stage = random.Random(5), [], overlap_join.stage
    passage = [f"p{i}" for i in range(20)]
    texts = [" ".join(passage + [f"w{rng.randrange(10**6)}" for _ in range(150)]) for _ in range(300)]

    def counting(df, path):
        stored = stage(df, path)
        if path.endswith("/groups"):
            grouped.append(stored.count())
        return stored

    monkeypatch.setattr(overlap_join, "stage", counting)
    linked = overlap_join.linked_texts(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA))
    assert linked.select("component").distinct().count() == 300
    assert grouped[0] < 100


@pytest.mark.parametrize("percent, hashes", [(80, 3), (70, 2), (50, 1), (20, 1)])
def test_bands_are_short_enough_to_find_every_link(percent, hashes):
    assert overlap_join.band_hashes(percent) == hashes
