"""CSV files of any size read by many tasks, with the records of a single pass.

A line end inside a quoted field ends no record, so a task in the middle of a file
can't tell where a record begins. Files are therefore read twice in blocks of lines.
The first time every block reports what it does in either case: how many records begin
in it, and whether a quoted field is open at its end, if none or one was open before it.
Going through the blocks of a file in order then settles each one's case and the number
of its first record. The second time the blocks yield their records, all at once.

A file smaller than a block is a single block; nothing else depends on size.
"""

from __future__ import annotations

import itertools

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakepress.functions import filebytes
from lakepress.session import stage

BLOCK_BYTES = 64 << 20
FLUSH_ROWS = 20_000

SCAN = ("path string, modification_time timestamp, length bigint, location string, start bigint, valid boolean, "
        "n_open boolean, n bigint, q_open boolean, q bigint")


def _scan_task(block: int):
    def run(batches):
        for batch in batches:
            found = [filebytes.scan_block(filebytes.range_opener(uri=uri), start, start + block)
                     for uri, start in zip(batch.column("location").to_pylist(), batch.column("start").to_pylist())]
            valid, n, n_open, q, q_open = zip(*found) if found else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(valid, pa.bool_()), pa.array(n_open, pa.bool_()), pa.array(n, pa.int64()),
                 pa.array(q_open, pa.bool_()), pa.array(q, pa.int64())],
                [*batch.schema.names, "valid", "n_open", "n", "q_open", "q"])
    return run


def settled_blocks(scan: DataFrame) -> DataFrame:
    """Each block with ``quoted``, ``first`` (records before it), ``total`` and ``valid`` of its file.

    A block either ends the same way whatever came before it, or keeps the case, or turns
    it round. So a block's case follows from the last one of the first kind and the
    number of turns since.
    """
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    file = Window.partitionBy("path")
    turns = F.col("n_open") & ~F.col("q_open")
    odd = F.coalesce(F.sum(turns.cast("int")).over(before), F.lit(0)) % 2 == 1
    fixed = F.when(F.col("n_open") == F.col("q_open"), F.col("n_open") != F.col("odd"))
    rows = scan.withColumn("odd", odd).withColumn("fixed", fixed)
    last = F.coalesce(F.last("fixed", ignorenulls=True).over(before), F.lit(False))
    rows = rows.withColumn("quoted", last != F.col("odd")).withColumn("k", F.when(F.col("quoted"), F.col("q")).otherwise(F.col("n")))
    return rows.select(
        "path", "modification_time", "length", "location", "start", "quoted", "k",
        F.coalesce(F.sum("k").over(before), F.lit(0)).alias("first"), F.sum("k").over(file).alias("total"),
        F.min("valid").over(file).alias("valid"))


def _token_task(block: int, suffix: str, schema: list[tuple[str, pa.DataType]]):
    def token_batch(b: dict, n: int, values: dict[str, list]) -> pa.RecordBatch:
        """``n`` token rows of a block's file; columns without values are null."""
        same = {c: [b[c]] * n for c in ("path", "modification_time", "length")}
        columns = same | values
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[name], kind) if name in columns else pa.nulls(n, kind) for name, kind in schema],
            [name for name, _ in schema])

    def block_tokens(b: dict):
        """The file's own row, if its first record begins here, then the records."""
        named = b["path"].endswith(suffix)
        readable = named and b["valid"] and b["total"] > 0
        opener = filebytes.range_opener(uri=b["location"])
        records = filebytes.block_records(opener, b["start"], b["start"] + block, b["quoted"]) \
            if readable and b["k"] else iter(())
        number = b["first"]
        if (number == 0 and b["k"]) if readable else b["start"] == 0:
            has_bom, crlf, line = filebytes.first_line(opener)
            raw = next(records, [])
            status = ("skipped_name" if not named else "empty" if not b["length"] else "not_utf8" if not b["valid"]
                      else "ok" if b["total"] > 1 else "header_only")
            known = {"header_line": [line], "raw_header": [raw], "header": [[filebytes.snake(n) for n in raw]]}
            yield token_batch(b, 1, {"status": [status], "has_bom": [has_bom], "crlf": [crlf]}
                              | (known if status in ("ok", "header_only") else {}))
            number = 1
        while fields := list(itertools.islice(records, FLUSH_ROWS)):
            yield token_batch(b, len(fields), {"record_no": range(number, number + len(fields)), "fields": fields})
            number += len(fields)

    def run(batches):
        for batch in batches:
            for b in batch.to_pylist():
                yield from block_tokens(b)
    return run


def tokenize_stored(files: DataFrame, folder: str, suffix: str, token_schema: str,
                    block: int = BLOCK_BYTES) -> DataFrame:
    """Token rows of stored CSV files, listed by path, modification_time, length and location."""
    spark = files.sparkSession
    blocks = files.select("path", "modification_time", "length", "location", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(block).cast("bigint"))).alias("start"))
    size = files.agg(F.sum("length")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-size // block))
    scan = stage(blocks.repartition(int(tasks), "path", "start").mapInArrow(_scan_task(block), SCAN), f"{folder}/blocks")
    arrow = {"string": pa.string(), "timestamp": pa.timestamp("us", tz="UTC"), "bigint": pa.int64(), "boolean": pa.bool_(),
             "array<string>": pa.list_(pa.string())}
    schema = [(name, arrow[kind]) for name, kind in (c.split() for c in token_schema.split(", "))]
    return settled_blocks(scan).repartition(int(tasks), "path", "start").mapInArrow(
        _token_task(block, suffix, schema), token_schema)
