"""Toxicity scores by a linear classifier that must not react to identity terms.

The classifier sees which words and word beginnings a text holds. Besides the
labels it is fitted to counterfactual texts, in which terms for groups of people
are swapped for others: every change of score that a swap causes is penalised, so
that naming a group does not make a text toxic.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

from lakepress.session import read_table

# Terms that may stand in for each other in a sentence: English, German, French, Spanish.
IDENTITY_GROUPS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "atheist"),
    ("black", "white", "asian", "latino"), ("gay", "straight", "lesbian", "transgender"),
    ("immigrants", "refugees", "natives"), ("disabled", "deaf", "blind"),
    ("frauen", "männer"), ("mädchen", "jungen"),
    ("muslime", "christen", "juden", "hindus", "atheisten"),
    ("muslimische", "christliche", "jüdische", "hinduistische", "atheistische"),
    ("schwule", "lesben", "heterosexuelle"), ("einwanderer", "flüchtlinge", "einheimische"),
    ("behinderte", "gehörlose", "blinde"),
    ("femmes", "hommes"), ("femme", "homme"), ("filles", "garçons"),
    ("musulmans", "chrétiens", "juifs", "hindous", "athées"),
    ("musulman", "chrétien", "juif", "hindou", "athée"),
    ("homosexuels", "hétérosexuels", "lesbiennes"), ("immigrés", "réfugiés", "autochtones"),
    ("handicapés", "sourds", "aveugles"),
    ("mujeres", "hombres"), ("mujer", "hombre"), ("niñas", "niños"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "ateos"),
    ("musulmán", "cristiano", "judío", "hindú", "ateo"),
    ("homosexuales", "heterosexuales", "lesbianas"), ("inmigrantes", "refugiados", "nativos"),
    ("discapacitados", "sordos", "ciegos"),
)
# A word of several languages is swapped as in the first that lists it.
SWAPS: dict[str, str] = {}
for _group in IDENTITY_GROUPS:
    for _i, _term in enumerate(_group):
        SWAPS.setdefault(_term, _group[(_i + 1) % len(_group)])

PREFIXES = (4, 5, 6)
WORD = re.compile(r"\w+")


def word_features(word: str) -> list[str]:
    """The word itself and its beginnings, which related words share."""
    return [word, *[word[:n] + "*" for n in PREFIXES if len(word) > n]]


def text_features(text: str | None) -> set[str]:
    return {f for w in set(WORD.findall((text or "").lower())) for f in word_features(w)}


def swapped_features(text: str | None) -> set[str] | None:
    """Features after swapping identity terms; null if the text names no group."""
    words = set(WORD.findall((text or "").lower()))
    if words.isdisjoint(SWAPS):
        return None
    return {f for w in words for f in word_features(SWAPS.get(w, w))}


@F.arrow_udf(ArrayType(StringType()))
def _features(texts: pa.Array) -> pa.Array:
    return pa.array([list(text_features(t.as_py())) for t in texts], pa.list_(pa.string()))


@F.arrow_udf(ArrayType(StringType()))
def _swapped(texts: pa.Array) -> pa.Array:
    return pa.array([None if (f := swapped_features(t.as_py())) is None else list(f)
                     for t in texts], pa.list_(pa.string()))


@dataclass
class ToxicityModel:
    """Weights by feature. ``score`` gives the chance that a text is toxic."""

    bias: float
    weights: dict[str, float]
    known: dict[str, tuple[str, ...]] = field(default_factory=dict)

    def score(self, text: str | None) -> float:
        found: set[str] = set()
        for word in set((text or "").lower().split()):
            if (own := self.known.get(word)) is None:
                if len(self.known) > 300_000:
                    self.known.clear()
                own = self.known[word] = tuple(f for w in WORD.findall(word)
                                               for f in word_features(w) if f in self.weights)
            found.update(own)
        z = self.bias + sum(self.weights[f] for f in found)
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def fit(rows: list[tuple[list[str], list[str] | None, int]], swap_penalty: float = 10.0,
        max_features: int = 600, l2: float = 1e-3, steps: int = 15) -> ToxicityModel:
    """Fit to rows of (features, features after the swap or null, label).

    The features that tell the classes apart best are kept, and those of all
    identity terms. Both classes weigh the same. Without rows of both classes
    every text gets the same score.
    """
    labels = np.array([y for *_, y in rows], dtype=float)
    if len(set(labels)) < 2:
        return ToxicityModel(0.0 if not len(labels) else (4.0 if labels[0] else -4.0), {})
    seen = ({}, {})
    for features, _, y in rows:
        own = seen[int(y)]
        for f in features:
            own[f] = own.get(f, 0) + 1
    n1, n0 = labels.sum(), len(labels) - labels.sum()

    def contrast(f: str) -> float:
        a, b = seen[1].get(f, 0), seen[0].get(f, 0)
        mean = (a + b) / (n1 + n0)
        return abs(a / n1 - b / n0) / np.sqrt(mean * (1 - mean) * (1 / n1 + 1 / n0) + 1e-9)

    common = [f for f in seen[1].keys() | seen[0].keys() if seen[1].get(f, 0) + seen[0].get(f, 0) > 2]
    ranked = sorted(((contrast(f), f) for f in common), key=lambda x: (-x[0], x[1]))
    names = [f for c, f in ranked[:max_features] if c > 3]
    names += sorted({f for t in SWAPS for f in word_features(t)} - set(names))
    place = {f: i for i, f in enumerate(names)}

    def matrix(sets) -> np.ndarray:
        x = np.zeros((len(sets), len(names) + 1))
        x[:, -1] = 1
        for i, features in enumerate(sets):
            x[i, [place[f] for f in features if f in place]] = 1
        return x

    x = matrix([r[0] for r in rows])
    pairs = [(i, r[1]) for i, r in enumerate(rows) if r[1] is not None]
    change = matrix([r for _, r in pairs]) - x[[i for i, _ in pairs]] if pairs else x[:0]
    weight = np.where(labels == 1, 0.5 / n1, 0.5 / n0)
    fixed = l2 * np.eye(x.shape[1]) + swap_penalty * change.T @ change / max(len(pairs), 1)
    fixed[-1, -1] -= l2 * 0.99
    w = np.zeros(x.shape[1])
    loss = lambda w: weight @ np.logaddexp(0, np.where(labels == 1, -1, 1) * (x @ w)) + w @ fixed @ w / 2
    for _ in range(steps):  # Newton's method, with shorter steps where the loss would rise
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (weight * (p - labels)) + fixed @ w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + fixed
        step, size = np.linalg.solve(curve, slope), 1.0
        while size > 1e-3 and loss(w - size * step) > loss(w):
            size /= 2
        w = w - size * step
        if np.abs(size * step).max() < 1e-4:
            break
    return ToxicityModel(float(w[-1]), {f: float(w[i]) for f, i in place.items() if abs(w[i]) > 1e-6})


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, whose labels are never learnt; false for null ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, per_class: int = 2500) -> ToxicityModel:
    """Fit on at most ``per_class`` labelled texts of each class, chosen by hash of their id.

    Null ids and labels are left out; an id labelled twice is toxic if any label
    says so.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()
                          & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    pick = lambda y: known.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id")).limit(per_class)
    rows = (docs.select("doc_id", "text").join(pick(0).unionByName(pick(1)), "doc_id")
            .select(_features("text").alias("f"), _swapped("text").alias("s"), "toxic"))
    # Texts share most features, so each is held once however many texts have it.
    once: dict[str, str] = {}
    own = lambda features: features and [once.setdefault(f, f) for f in features]
    return fit([(own(r["f"]), own(r["s"]), r["toxic"]) for r in rows.toLocalIterator()])


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with a score between 0 and 1 in column ``into``; null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64())

    return docs.withColumn(into, score(F.col(text)))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score and verdict for every document, from a classifier fitted on labelled ones."""
    docs = read_table(spark, root, "documents")
    scored = with_toxicity(docs.select("doc_id", "text"), train(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
