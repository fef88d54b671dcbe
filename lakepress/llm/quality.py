"""Quality rules whose cutoffs carry a guarantee on wrongly rejected documents.

Every rule compares one measure of a text with a cutoff. Cutoffs are chosen per
stratum (language) from labelled documents: sets of cutoffs, one for each rule,
are tested in a fixed order from the loosest to the strictest. A set is allowed
only if an exact binomial test shows that all its rules together reject at most a
given share of good documents, and the first failure ends the order, so only the
number of strata divides the significance level. The last allowed set is used;
where the labels are too few to allow any, no rule rejects in that stratum.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepress.llm.words import gram_hashes, let, positions, split_words
from lakepress.session import read_table, run_folder, stage

SYMBOLS = "#*$%&|<>"

# Measure (higher is worse) and the cutoffs tried for it.
RULES: dict[str, tuple[float, ...]] = {
    "symbols_per_word": (0.05, 0.1, 0.2, 0.3, 0.5, 1.0, 2.0),
    "marks_per_word": (0.1, 0.2, 0.3, 0.5, 1.0, 2.0),
    "upper_share": (0.1, 0.15, 0.2, 0.3, 0.5, 0.8),
    "dup_line_share": (0.1, 0.2, 0.3, 0.5, 0.8),
    "repeat_share": (0.1, 0.2, 0.3, 0.4),
}


def repeated_words(words: Column) -> Column:
    """Words covered by three-word windows that occur twice or more in the text.

    Sorting the window hashes shows the repeated ones. Texts with few of them
    look each window up in that short list; texts with many sort their windows
    together with the positions instead, so that no text takes quadratic time.
    """
    def repeated(grams: Column) -> Column:
        return let(F.sort_array(grams), lambda s: F.array_distinct(F.filter(
            s, lambda g, j: g == F.get(s, j + 1))))

    def by_sort(grams: Column) -> Column:
        pairs = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
        return let(pairs, lambda s: F.sort_array(F.transform(F.filter(s, lambda x, j: (
            F.coalesce(x["g"] == F.get(s, j + 1)["g"], F.lit(False))
            | F.coalesce(x["g"] == F.get(s, j - 1)["g"], F.lit(False)))), lambda x: x["i"])))

    def starts(grams: Column, again: Column) -> Column:
        return F.when(F.size(again) <= 64, F.filter(F.transform(
            grams, lambda g, i: F.when(F.array_contains(again, g), i)),
            lambda i: i.isNotNull())).otherwise(by_sort(grams))

    def length(p: Column) -> Column:
        steps = F.transform(p, lambda i, j: F.least(
            F.lit(3), F.coalesce(F.get(p, j + 1) - i, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda a, x: a + x)

    return let(gram_hashes(words, 3), lambda g: let(repeated(g), lambda again: F.when(
        F.size(again) == 0, F.lit(0).cast("bigint")).otherwise(let(starts(g, again), length))))


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with its base counts and the measures that the rules look at.

    Null or blank texts have no words and zero in every column.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    only = lambda keep: F.length(F.regexp_replace(t, keep, "")).cast("bigint")
    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(split_words(t), lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
        repeated_words(w).alias("n_repeat_words")))
    dup = let(lines, lambda x: F.struct(
        F.size(x).alias("lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("dup")))
    df = docs.withColumns({
        "_counts": counts, "_lines": dup,
        "n_symbols": only(f"[^{SYMBOLS}]+"), "_marks": only("[^!?]+"), "_upper": only(r"\P{Lu}+"),
    })
    df = df.withColumns({
        "n_words": F.col("_counts.n_words"), "word_chars": F.col("_counts.word_chars"),
        "n_dup_lines": F.col("_lines.dup"),
        "n_repeat_words": F.col("_counts.n_repeat_words")})
    share = lambda a, b: F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b)), F.lit(0.0))
    return df.withColumns({
        "symbols_per_word": share("n_symbols", "n_words"),
        "marks_per_word": share("_marks", "n_words"),
        "upper_share": share("_upper", "word_chars"),
        "dup_line_share": share("n_dup_lines", "_lines.lines"),
        "repeat_share": share("n_repeat_words", "n_words"),
    }).drop("_counts", "_lines", "_marks", "_upper")


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed in logarithms so that it can't underflow early."""
    odds = F.lit(p / (1 - p))
    first = n * F.log1p(F.lit(-p))
    start = F.struct(first.alias("term"), first.alias("total"))

    def add(acc: Column, j: Column) -> Column:
        term = acc["term"] + F.log((n - j) / (j + 1) * odds)
        high, low = F.greatest(acc["total"], term), F.least(acc["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    return F.when(k >= n, F.lit(1.0)).otherwise(
        F.exp(F.aggregate(positions(k), start, add)["total"]))


def cutoff_sets(rules: dict[str, tuple[float, ...]]) -> list[dict[str, float]]:
    """Sets with a cutoff for every rule, loosest first; each tightens one rule by one cutoff."""
    falling = {r: sorted(cutoffs, reverse=True) for r, cutoffs in rules.items()}
    sets = [{r: cutoffs[0] for r, cutoffs in falling.items()}]
    for depth in range(1, max(map(len, falling.values()))):
        for r, cutoffs in falling.items():
            if depth < len(cutoffs):
                sets.append(sets[-1] | {r: cutoffs[depth]})
    return sets


def certified_cutoffs(measured: DataFrame, stratum: str, good: Column,
                      max_false_rejection: float = 0.05, confidence: float = 0.95,
                      rules: dict[str, tuple[float, ...]] = RULES) -> DataFrame:
    """One row per stratum with the cutoff of each rule in its last allowed set, or nulls.

    With probability ``confidence``, all rules together reject at most
    ``max_false_rejection`` of the good documents of every stratum. A stricter
    set rejects all that a looser one does, so no set passes after a failure and
    the strictest that passes is the last before it.
    """
    sets = cutoff_sets(rules)
    counts = measured.where(good).groupBy(stratum).agg(
        F.count("*").alias("n"),
        *[F.count_if(reduce(or_, [F.col(r) > c for r, c in cutoffs.items()])).alias(f"k{i}")
          for i, cutoffs in enumerate(sets)])
    strata = counts.agg(F.count("*").alias("n_strata"))
    level = F.lit(1 - confidence) / F.col("n_strata")
    # One row of totals beside one row per stratum.
    tested = counts.join(F.broadcast(strata))
    allowed = F.coalesce(*[
        F.when(binomial_tail(F.col(f"k{i}"), F.col("n"), max_false_rejection) <= level,
               F.struct(*[F.lit(c).alias(f"max_{r}") for r, c in cutoffs.items()]))
        for i, cutoffs in reversed(list(enumerate(sets)))])
    return tested.select(stratum, allowed.alias("_allowed")).select(stratum, "_allowed.*")


def apply_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang",
                  max_false_rejection: float = 0.05, confidence: float = 0.95) -> DataFrame:
    """Rows of ``text_measures`` with ``base_failed`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, null unlabelled);
    a document labelled more than once is good if all its labels say so. Null
    strata form a stratum of their own. Texts of under 50 words, or with over
    half of their words in repeated windows, fail without regard to cutoffs.
    ``measured`` is read twice, so store it first if its texts are many.
    """
    measured = measured.withColumns({
        "_stratum": F.coalesce(F.col(stratum), F.lit("")),
        "base_failed": (F.col("n_words") < 50)
        | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))})
    known = (labels.where("doc_id is not null and quality is not null")
             .groupBy("doc_id").agg(F.min("quality").alias("_quality")))
    holdout = measured.where(~F.col("base_failed")).join(known, "doc_id")
    cutoffs = certified_cutoffs(holdout, "_stratum", F.col("_quality") == 1,
                                max_false_rejection, confidence)
    rejected = reduce(or_, [F.coalesce(F.col(r) > F.col(f"max_{r}"), F.lit(False)) for r in RULES])
    return (measured.join(cutoffs, "_stratum", "left")
            .withColumn("kept", ~F.col("base_failed") & ~rejected)
            .drop("_stratum", *[f"max_{r}" for r in RULES]))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Base counts and the verdict of the risk-controlled rules for every document."""
    docs = read_table(spark, root, "documents")
    measured = stage(text_measures(docs).drop("text"), run_folder(spark, "quality"))
    return apply_cutoffs(measured, read_table(spark, root, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", *RULES)
