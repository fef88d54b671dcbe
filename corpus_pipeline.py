"""Clean a corpus for training: five stages from raw documents to the final mix.

Each stage takes the documents that the one before it kept and returns them with
the columns of ``documents``, whatever their names; the last adds the number of each copy.
A null text counts as an empty one and stays; repeated texts are reduced by the second stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepress.llm import contamination, mixing, near_duplicates, secrets, toxicity
from lakepress.session import read_table, run_folder, stage


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier, fitted on the labelled ones, doesn't find toxic."""
    model, score = toxicity.train(docs, read_table(spark, root, "labels")), "_toxicity"
    while score in docs.columns:
        score += "_"
    return toxicity.with_toxicity(docs, model, into=score).where(F.col(score) < 0.5).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id."""
    return near_duplicates.one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return contamination.without_contaminated(docs, read_table(spark, root, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with a mark in place of each secret and their lengths brought up to date."""
    hidden = secrets.redact_secrets(docs)
    return hidden if "n_chars" not in docs.columns else hidden.withColumn(
        "n_chars", F.when(F.col("text").isNotNull(), F.length("text").cast("bigint")).otherwise(F.col("n_chars")))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out so that sources weigh by the square root of their size."""
    return mixing.mix_sources(docs, mixing.tempered_weights(docs))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The documents under ``root`` after all stages; each stage is stored and read again."""
    folder, docs = run_folder(spark, "corpus"), read_table(spark, root, "documents")
    for i, (_, step) in enumerate(STAGES):
        docs = stage(step(spark, docs, root), f"{folder}/{i}")
    return docs
