"""Every stage of the corpus pipeline on documents made up for it, with columns of clashing names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from lakepress.llm import toxicity

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ro") for b in ("ra", "se", "ti", "vo", "xa")]


def prose(seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, prose(i) + (" vile scum" if i % 4 == 0 else "")) for i in range(100)]  # every fourth is toxic
    rows += [(201, prose(1) + " end"), (202, prose(500) + " " + prose(900, 20)), (203, f"{prose(501)} password=hunter2hunter2"),
             (204, None), (205, "")]
    spark.createDataFrame([(i, t, "web" if i % 3 else None, f"s{i}", i) for i, t in rows],
                          "doc_id bigint, text string, source string, score string, _toxicity bigint").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(100)], "doc_id bigint, quality int, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b", prose(900, 20))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_out_what_it_should(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    ids = lambda d: {r.doc_id for r in d.select("doc_id").collect()}
    left, gone = ids(docs), []
    for name, step in corpus_pipeline.STAGES[:4]:
        after = step(spark, docs, root)
        assert after.columns == docs.columns, name
        gone.append(left - ids(after))
        docs, left = after, ids(after)
    assert gone == [{i for i in range(100) if i % 4 == 0}, {201}, {202}, set()]
    kept = {r.doc_id: r for r in docs.collect()}
    assert "hunter2" not in kept[203].text and kept[1].text == prose(1) and kept[204].text is None
    assert all(r.score == f"s{i}" and r._toxicity == i for i, r in kept.items())


def test_the_whole_run_ends_in_copies_of_kept_documents(spark, root):
    rows = corpus_pipeline.run(spark, root).collect()
    assert rows and all(r.copy >= 1 and r.score == f"s{r.doc_id}" for r in rows)
    assert {r.doc_id for r in rows} <= {i for i in range(206) if i > 99 or i % 4} - {201, 202}


def test_terms_are_swapped_within_their_language():
    for text, swapped in (("die frauen", "männer"), ("les femmes", "hommes"), ("las mujeres", "hombres"), ("the women", "men")):
        assert swapped in toxicity.swapped_features(text)
    assert toxicity.swapped_features("no group at all") is None
