"""Ranked lexical search with a K2-treap over the grid of query terms and documents.

One pass over all texts keeps, per document, its length and how often it holds each
query term. From the totals follow the weight of every term and the impact of a term
on a document, all in whole numbers.

Then each task lays its documents out as grids of terms by documents. A quadtree over
such a grid keeps only cells with a term in them, each with the largest impact inside.
For a query the rows of its terms descend together: the sum of the weighted maxima of
their cells bounds the score of every document in a range of columns. Ranges are opened
best bound first until none can reach the best documents found so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakepress.session import read_table, run_folder, stage

# Terms are runs of ASCII letters and digits and of characters beyond ASCII: in UTF-8,
# all other bytes become spaces and capitals small letters.
TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isascii() and chr(b).isalnum() else b if b > 127 else 32
                   for b in range(256))
QUERY_BYTES = 8 << 20  # text of the queries searched for in one pass over the documents
GRID = 1 << 12  # documents in one grid
TABLE = 1 << 24  # cells that a level may keep in a plain table
OPENED = 256  # ranges opened at once
NO_ID = np.iinfo(np.int64).max


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def _query_blocks(queries: DataFrame) -> Iterator[list[tuple[object, list[bytes]]]]:
    """Distinct queries (id, their terms) in blocks of bounded size."""
    block, size = [], 0
    for query_id, text in queries.distinct().toLocalIterator():
        block.append((query_id, sorted(set(terms(text)))))
        size += len(text or "")
        if size >= QUERY_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _count_terms(number: dict[bytes, int]):
    """Per document: its number of terms, and the query terms in it with their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, held, counts = [], [], []
            for text in batch.column("text"):
                words = terms(text.as_py())
                found = Counter(number[w] for w in words if w in number)
                lengths.append(len(words))
                held.append(list(found))
                counts.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(held, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int32()))], ["doc_id", "n", "terms", "counts"])
    return run


class Treap:
    """Quadtree of largest impacts; ``levels[i]`` has the cells of 2**i terms by 2**i documents.

    A level keeps its cells sorted, and also in a plain table unless that is large and mostly empty.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray, n_rows: int, n_columns: int):
        self.levels = []
        for level in range(max(n_rows, n_columns, 2).bit_length() + 1):
            width = ((n_columns - 1) >> level) + 1
            cell = (rows >> level) * width + (columns >> level)
            order = np.argsort(cell, kind="stable")
            cell, impacts = cell[order], impacts[order]
            first = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
            rows, columns = rows[order][first], columns[order][first]
            cell, impacts = cell[first], np.maximum.reduceat(impacts, first)
            size = (((n_rows - 1) >> level) + 1) * width
            table = None
            if size <= max(TABLE, 8 * len(cell)):
                table = np.zeros(size, np.int32)
                table[cell] = impacts
            self.levels.append((width, cell, impacts, table))

    def bounds(self, level: int, columns: np.ndarray, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Weighted sum over ``rows`` of the cells at each of ``columns``; exact at level 0."""
        width, cells, impacts, table = self.levels[level]
        wanted = ((rows >> level) * width)[:, None] + columns
        if table is not None:
            return weights @ table[wanted]
        at = np.minimum(np.searchsorted(cells, wanted), len(cells) - 1)
        return weights @ np.where(cells[at] == wanted, impacts[at], 0)

    def best(self, rows: np.ndarray, weights: np.ndarray, ids: np.ndarray, k: int,
             scores: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of the given (scores, found ids) and the documents of this grid.

        ``ids`` are the documents' ids by column, ascending; equal scores go by id.
        """
        level = np.array([len(self.levels) - 1])
        column, bound = np.zeros(1, np.int64), self.bounds(level[0], np.zeros(1, np.int64), rows, weights)
        while len(column):
            least, last = (scores[-1], found[-1]) if len(scores) == k else (0, NO_ID)
            # A range no better than the last of the best may still win by a smaller id.
            open_ = (bound > least) | ((bound == least) & (bound > 0) & (ids[column << level] < last))
            level, column, bound = level[open_], column[open_], bound[open_]
            order = np.argsort(-bound, kind="stable")
            chosen, rest = order[:OPENED], order[OPENED:]
            new = [(level[rest], column[rest], bound[rest])]
            for at in np.unique(level[chosen]):
                ours = chosen[level[chosen] == at]
                if at == 0:
                    scores, found = np.append(scores, bound[ours]), np.append(found, ids[column[ours]])
                    top = np.lexsort((found, -scores))[:k]
                    scores, found = scores[top], found[top]
                    continue
                halves = (column[ours, None] * 2 + np.arange(2)).ravel()
                halves = halves[halves << (at - 1) < len(ids)]
                new.append((np.full(len(halves), at - 1), halves, self.bounds(at - 1, halves, rows, weights)))
            level, column, bound = (np.concatenate(c) for c in zip(*new))
        return scores, found


def _search(queries: list[tuple[np.ndarray, np.ndarray]], row: np.ndarray, n_docs: int, total: int, k: int):
    """The best ``k`` documents of a task for each query (its rows and their weights); ``row`` places the terms."""
    def grids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= GRID:
                yield pa.Table.from_batches(held)
                held, size = [], 0
        if size:
            yield pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = [(none, none) for _ in queries]
        for grid in grids(batches):
            ids = grid.column("doc_id").fill_null(NO_ID).to_numpy()
            order = np.argsort(ids, kind="stable")
            grid, ids = grid.take(pa.array(order)), ids[order]
            held = grid.column("terms").combine_chunks()
            column = np.repeat(np.arange(len(ids)), held.value_lengths().to_numpy())
            rows = row[held.flatten().to_numpy()]
            tf = grid.column("counts").combine_chunks().flatten().to_numpy().astype(np.int64)
            m = 50 + 50 * grid.column("n").to_numpy() * n_docs // total
            impacts = 1_000_000_000 * tf // (1000 * tf + 20 * m[column])
            if len(rows):
                treap = Treap(rows, column, impacts, len(row), len(ids))
                best = [treap.best(r, w, ids, k, *b) if len(r) else b for (r, w), b in zip(queries, best)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), [len(s) for s, _ in best]), pa.int64()),
             pa.array(np.concatenate([f for _, f in best] or [none]), pa.int64()),
             pa.array(np.concatenate([s for s, _ in best] or [none]), pa.int64())], ["query", "doc_id", "score"])
    return run


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents (doc_id, text) for each query (query_id, text).

    Returns query_id, rank (from 1), doc_id and score. Equal scores go by ascending
    doc_id, null ids last; documents without any term of a query are never returned.
    Null texts have no terms. Equal rows of ``queries`` count once, equal rows of
    ``docs`` each for themselves. Other columns are ignored. All documents are searched;
    queries beyond ``QUERY_BYTES`` of text take another pass over them.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "search")
    queries = queries.select("query_id", "text")
    id_type, results = queries.schema["query_id"].dataType.simpleString(), []
    for i, block in enumerate(_query_blocks(queries)):
        number = {t: j for j, t in enumerate(sorted({t for _, ts in block for t in ts}))}
        counted = stage(docs.select("doc_id", "text").mapInArrow(
            _count_terms(number), "doc_id bigint, n bigint, terms array<int>, counts array<int>"), f"{folder}/counts-{i}")
        n_docs, total = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        frequency = dict(counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect())
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for t, df in frequency.items()}
        # Terms of like frequency share cells, which keeps the maxima of rare ones small.
        row = np.empty(len(number), np.int64)
        row[sorted(range(len(row)), key=lambda t: -frequency.get(t, 0))] = np.arange(len(row))
        held = [np.array([number[t] for t in ts if number[t] in weight], np.int64) for _, ts in block]
        plan = [(row[ts], np.array([weight[t] for t in ts], np.int64)) for ts in held]
        found = counted.where("n > 0").mapInArrow(_search(plan, row, n_docs, total, k),
                                                  "query bigint, doc_id bigint, score bigint")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ids = spark.createDataFrame([(j, q) for j, (q, _) in enumerate(block)], f"query bigint, query_id {id_type}")
        results.append(stage(top.join(ids, "query").select(
            "query_id", "rank", F.when(F.col("doc_id") != int(NO_ID), F.col("doc_id")).alias("doc_id"), "score"),
            f"{folder}/top-{i}"))
    if not results:
        return spark.createDataFrame([], f"query_id {id_type}, rank int, doc_id bigint, score bigint")
    return spark.read.schema(results[0].schema).parquet(*[f"{folder}/top-{i}" for i in range(len(results))])


def benchmark_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents nearest in words to each benchmark item."""
    items = read_table(spark, root, "benchmark").withColumnRenamed("item_id", "query_id")
    return ranked_search(read_table(spark, root, "documents"), items).withColumnRenamed("query_id", "item_id")
