"""Text operators on small made-up rows, against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from lakepress.llm import (
    contamination, html, licenses, mixing, near_duplicates, quality, secrets, substrings, tokens, toxicity,
)

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "Ne", "pu") for b in ("ra", "sé", "ti", "vo")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, shared passages, odd rows and repeated or missing ids."""
    base, passage = prose(1, 300), prose(2, 60)
    changed = base.split()
    changed[100] = "other"
    rows = [(1, base), (2, base), (3, " ".join(changed)), (4, f"{prose(3, 80)} {passage} end"),
            (5, f"{passage} {prose(4, 90)}"), (6, None), (7, ""), (8, " \n\t "), (9, "a b"), (9, "a b"),
            (10, "word " * 3000), (None, prose(5, 40)), (11, "x" * 5000), (12, "é" * 150)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    df = spark.createDataFrame(texts, "doc_id bigint, text string")
    # Columns named like results of the operators must do no harm.
    return df.selectExpr("*", "'en' AS lang", "'s' AS source", "1L AS n_words", "'mine' AS score", "0 AS secrets")


@pytest.fixture(scope="module")
def root(spark, docs, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    docs.select("doc_id", "text", "lang", "source").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (3, 0, 1), (None, 1, 1)], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(2, 60)), (2, "a b"), (3, None), (4, "!?")], "item_id bigint, text string").write \
        .parquet(f"{folder}/benchmark.parquet")
    return folder


def ordered(rows):
    return sorted(map(tuple, rows), key=str)


def test_repeated_passages_equal_a_scan_of_all_windows(spark, root, texts):
    data = [(t or "").encode() for _, t in texts]
    count = Counter(b[i:i + 200] for b in data for i in range(len(b) - 199))
    want = []
    for (doc_id, _), b in zip(texts, data):
        gone = {j for i in range(len(b) - 199) if count[b[i:i + 200]] > 1 for j in range(i, i + 200)}
        kept = bytes(x for i, x in enumerate(b) if i not in gone)
        spans = sum(i - 1 not in gone for i in gone)
        want.append((doc_id, len(b), len(gone), spans, hashlib.sha256(kept).hexdigest()))
    assert ordered(substrings.unrepeated_text(spark, root).collect()) == ordered(want)


def test_repeated_passages_of_texts_longer_than_a_block(spark):
    rng, size = random.Random(6), substrings.BLOCK
    noise, passage = f"{rng.getrandbits(4 * (2 * size + 900)):x}", prose(7, 100)
    at = size - len(passage) // 2
    long = f"{noise[:at]}<{passage}>{noise[at:2 * size]}[{passage}]"
    docs = spark.createDataFrame([(long,), (noise[-700:] + "!",), (noise[-700:],), ("é" * 99 + "x",)], "text string")
    found = [(r.n_removed, r.n_spans, len(r.kept)) for r in substrings.repeated_passages(docs).collect()]
    gone = 2 * len(passage.encode())
    assert sorted(found) == [(700, 1, 0), (700, 1, 1), (gone, 2, len(long.encode()) - gone)]


def test_contamination_equals_a_lookup_of_every_window(spark, root):
    rows = {r.doc_id: r for r in contamination.contaminated_documents(spark, root).collect()}
    assert (rows[4].n_hit, rows[4].n_items) == (60, 1) and rows[5].n_hit == 60
    assert (rows[9].n_words, rows[9].n_hit, rows[9].contaminated) == (2, 2, True)
    assert rows[9].items_sha256 == hashlib.sha256(b"2").hexdigest()
    assert not any(rows[i].contaminated for i in (1, 2, 3, 6, 7, 8, 10, 11))


def test_near_duplicates_equal_all_pairs(spark, root, texts):
    sets = [set(near_duplicates.shingles(t, 4).tolist()) for _, t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    want = []
    for i, (doc_id, _) in enumerate(texts):
        ids = [d for (d, _), g in zip(texts, group) if g == group[i] and d is not None]
        least = min(ids, default=None)
        want.append((doc_id, len(sets[i]), least, doc_id is not None and doc_id == least))
    assert ordered(near_duplicates.near_duplicate_components(spark, root).collect()) == ordered(want)


def test_one_row_of_each_group_stays(docs):
    left = near_duplicates.one_of_each(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 1, 4, 5, 6, 7, 8, 9, 10, 11, 12]


def test_quality_counts_equal_plain_counting(spark, root, texts):
    def repeated(w):
        runs = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        n = Counter(runs)
        return len({i + j for i, r in enumerate(runs) if n[r] > 1 for j in range(3)})

    want = []
    for doc_id, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        want.append((doc_id, len(w), sum(map(len, w)), repeated(w)))
    got = quality.quality_rules(spark, root)
    assert ordered(got.select("doc_id", "n_words", "word_chars", "n_repeat_words").collect()) == ordered(want)
    # Two labels prove nothing, so only the fixed limits reject.
    assert got.where("NOT base_failed AND NOT kept").isEmpty()


def test_binomial_tail(spark):
    df = spark.range(1).select(quality.binomial_tail(*[quality.F.lit(x) for x in (2, 10)], 0.3),
                               quality.binomial_tail(*[quality.F.lit(x) for x in (0, 5000)], 0.01))
    a, b = df.first()
    assert a == pytest.approx(0.3827827864) and b == pytest.approx(0.99 ** 5000)


def test_cutoffs_need_few_labels(spark):
    # Made-up measures: 86 good texts are the fewest that prove 5% in each of four languages.
    measured = spark.range(4 * 96).selectExpr(
        "id AS doc_id", "concat('l', id % 4) AS lang", "100L AS n_words", "0L AS n_repeat_words",
        "IF(id < 344, 0.0D, 2.5D) AS symbols_per_word", *[f"0.0D AS {r}" for r in quality.RULES if r != "symbols_per_word"])
    labels = measured.selectExpr("doc_id", "int(doc_id < 344) AS quality")
    kept = lambda known: [r.doc_id for r in quality.apply_cutoffs(measured, known).where("kept").collect()]
    assert sorted(kept(labels)) == list(range(344))
    assert len(kept(labels.where("doc_id >= 4"))) == 384


def test_cutoffs_hold_for_all_rules_together(spark):
    # Each of two rules would wrongly reject 4% of the good texts, both together 8%.
    good = spark.range(10000).selectExpr("'en' AS lang", "IF(id % 25 = 0, 1.5D, 0.0D) AS a", "IF(id % 25 = 1, 1.5D, 0.0D) AS b")
    row = quality.certified_cutoffs(good, "lang", quality.F.lit(True), rules={"a": (1.0, 2.0), "b": (1.0, 2.0)}).first()
    assert (row.max_a, row.max_b) == (1.0, 2.0)


def test_secrets(docs):
    # Made-up credentials; the second one's checksum is wrong.
    payload = "A1b2C3d4E5f6G7h8I9j0K1l2M3n4O5"
    good = "ghp_" + payload + secrets.checksum(payload)
    text = f"é Password: 'hunter22' {good} ghp_{payload}000000 AKIA{'Z' * 16} AKIAZ {'ab' * 12} token=short"
    spans = secrets.find_secrets(text)
    assert [k for *_, k in spans] == ["assign", "github", "access", "hex"]
    assert text[spans[0][0]:spans[0][1]] == "Password: 'hunter22"
    assert good not in secrets.redact(text) and secrets.redact(None) is None
    found = secrets.with_secrets(docs)
    assert found.columns == docs.columns and found.where("size(secrets) > 0").isEmpty()


def test_token_counts_equal_the_library(spark, root):
    import os

    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    merger, rng = tokens.PairMerger(tokens.piece_scores(model)), random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choice("  ▁\n\tabtheinr<s></s>é漢😀.") for _ in range(rng.randint(0, 40)))
        assert merger.count(text) == len(library.encode(text))
    rows = {r.doc_id: r for r in tokens.token_counts(spark, root, model).collect()}
    assert (rows[6].n_tokens, rows[6].n_bytes) == (0, 0)
    assert rows[10].n_tokens == len(library.encode("word " * 3000))


def test_page_text():
    page = ("<title>T</title><nav><a href=/>Home</a></nav><div class='cookie-notice'>Accept all</div><article>"
            "<h1>Head &amp; line</h1><p>One <b>two</b>\n three<p>Four<script>if (a < b) '</p>'</script>"
            "<div class=ad>Buy</div></article><section id=comments><p>First!</p></section><footer>End</footer>")
    assert html.main_text(page) == "Head & line\nOne two three\nFour"
    assert [html.main_text(x) for x in (None, "", "<p>", "<!-- x")] == ["", "", "", ""]


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(5)
    for _ in range(50):
        evidence = [rng.randint(-4, 4) for _ in range(6)]
        edges = {(i, j): rng.randint(0, 3) for i in range(6) for j in range(i + 1, 6) if rng.random() < 0.5}
        cost = lambda k: (sum(abs(e) for e, x in zip(evidence, k) if (e > 0) != x)
                          + sum(c for (i, j), c in edges.items() if k[i] != k[j]))
        best = min(cost([bool(n >> i & 1) for i in range(6)]) for n in range(64))
        # Without evidence a label costs nothing.
        label = html.minimum_cut(evidence, edges)
        assert cost([x or False for x in label]) - sum(abs(e) for e in evidence if e == 0) == pytest.approx(best)


def test_naming_a_group_is_not_toxic():
    # Made-up sentences in which insults and one group mostly come together.
    rows = [(f"{a} {b} {'nasty' if toxic else 'kind'} {w}", toxic) for w in WORDS for a, b, toxic in (
        ("gay", "people", 1), ("some", "people", 1), ("some", "people", 0), ("more", "people", 0))]
    data = [(list(toxicity.text_features(t)), None if (s := toxicity.swapped_features(t)) is None else list(s), y)
            for t, y in rows]
    fair, plain = toxicity.fit(data), toxicity.fit(data, swap_penalty=0.0)
    change = lambda m: abs(m.score("gay people") - m.score("straight people"))
    assert change(fair) < 0.02 < change(plain)
    assert fair.score("nasty people") > 0.5 > fair.score("kind people")


def test_toxicity_without_usable_labels(spark, root, texts):
    rows = toxicity.toxicity_scores(spark, root).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)


def test_mixing_follows_the_weights(spark):
    docs = spark.range(20000).selectExpr("id AS doc_id", "'t' AS text", "IF(id % 10 = 0, 'small', 'large') AS source")
    weights = spark.createDataFrame([("small", 1.0), ("large", 1.0), ("none", 5.0)], "source string, weight double")
    n = {r.source: r["count"] for r in mixing.mix_sources(docs, weights).groupBy("source").count().collect()}
    assert n["small"] == pytest.approx(10000, rel=0.05) and n["large"] == pytest.approx(10000, rel=0.05)
    assert ordered(mixing.mix_sources(docs, weights).collect()) == ordered(mixing.mix_sources(docs, weights).collect())


def test_licences_come_from_the_nearest_folder(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", None), ("a/b/c/COPYING",
             "Licensed under the GNU General Public License, version 2."), ("a/b/c/y", "z"), ("q", ""), (None, None)]
    got = licenses.license_scan(spark.createDataFrame(files, "path string, text string"))
    assert {r.path: r.license for r in got.collect()} == {
        "a/LICENSE": "MIT", "a/b/x.py": "MIT", "a/b/c/COPYING": "GPL-2.0", "a/b/c/y": "GPL-2.0", "q": None, None: None}


HEADERS = [
    ("SPDX-License-Identifier: MIT", "MIT"),
    ("// SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"),
    ("This file is distributed under the MIT license.", "MIT"),
    ("This project is licensed under the MIT License - see the LICENSE file for details.", "MIT"),
    ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General "
     "Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your "
     "option) any later version.", "GPL-3.0"),
    ("        GNU GENERAL PUBLIC LICENSE\n           Version 2, June 1991", "GPL-2.0"),
    ("        GNU LESSER GENERAL PUBLIC LICENSE\n           Version 3, 29 June 2007", "LGPL-3.0"),
    ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.", "MPL-2.0"),
    ('Licensed under the Apache License, Version 2.0 (the "License");', "Apache-2.0"),
    ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
    ("Creative Commons Attribution-ShareAlike 4.0 International License", "CC-BY-SA-4.0"),
    ("Released under GPLv3", "GPL-3.0"),
    ("GNU General Public License", None),
    ("SPDX-License-Identifier: BSD-2-Clause", "BSD-2-Clause"),
    ("SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause"),
    ("SPDX-License-Identifier: ISC", "ISC"),
    ("SPDX-License-Identifier: 0BSD", "0BSD"),
    ("SPDX-License-Identifier: LGPL-2.1-or-later", "LGPL-2.1"),
    ("GNU Library General Public License version 2", "LGPL-2.0"),
    ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
     "Public License as published by the Free Software Foundation; either version 2.1 of the License, or later.", "LGPL-2.1"),
    ("This code is not released under the MIT license.", None),
    ("It is no longer under the MIT license but under the Apache License, version 2.0.", "Apache-2.0"),
    *[(f"Copyright (c) 2020, Ann Example\nAll rights reserved.\n\n{t}\n\nMore text of the file.", name)
      for name, t in licenses.WHOLE_TEXTS.items()],
    (licenses.WHOLE_TEXTS["BSD-2-Clause"].upper().replace("COPYRIGHT HOLDER", "REGENTS"), "BSD-2-Clause"),
    (licenses.WHOLE_TEXTS["BSD-3-Clause"].replace("the copyright holder", "Example Limited"), "BSD-3-Clause"),
    ("Permission is hereby granted to all members to enter the hall after ten, if the warden agrees in writing.", None),
    ("Copyright 2020, mit Dank an alle. See the license.", None),
]


@pytest.mark.parametrize("others", [0, 20000])
def test_usual_headers_are_found_in_small_and_large_trees(spark, others):
    files = spark.createDataFrame([(f"{i}/x", t) for i, (t, _) in enumerate(HEADERS)], "path string, text string")
    more = spark.range(others).selectExpr("concat('m/', id) AS path", "concat('Copyright of the author, file ', id) AS text")
    got = {r.path: r.license for r in licenses.license_scan(files.union(more)).where("path NOT LIKE 'm/%'").collect()}
    assert got == {f"{i}/x": name for i, (_, name) in enumerate(HEADERS)}


def test_empty_tables(spark, docs):
    none = docs.where("false")
    benchmark = none.selectExpr("doc_id AS item_id", "text")
    assert substrings.repeated_passages(none).isEmpty()
    assert near_duplicates.one_of_each(none).isEmpty()
    assert contamination.without_contaminated(docs, benchmark).count() == docs.count()
    assert mixing.mix_sources(none, mixing.tempered_weights(none)).isEmpty()
