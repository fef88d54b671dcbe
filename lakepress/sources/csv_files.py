"""Header-driven CSV reading of extracted files held as whole-file rows.

Files arrive as ``(path, modification_time, length, content)`` rows, the shape of
a ``binaryFile`` scan of the CSV zone. One ``mapInArrow`` task per partition
decodes each file (strict UTF-8, byte-order mark dropped), splits it into
RFC 4180 records and emits one row per record plus one summary row per file.
That token table is written once to the run folder; every later step (header
alignment by name, rejects, ledger, layouts) is a Spark plan over it, so files
are tokenized exactly once however many outputs are built.

Rules: only names ending in '.csv' are read; the first record is the header,
whose names are trimmed, lower-cased and have inner runs of spaces turned into
'_'; a record is accepted when it has as many fields as its header; empty
fields are null and other values are kept exactly.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakepress.functions import filebytes
from lakepress.session import join_small, spread, stage
from lakepress.sources.csv_blocks import tokenize_stored

# Columns of a sales export in the order of the declared layout.
SALES_FIELDS = (
    "region", "country", "product_type", "channel", "priority", "order_date", "order_id",
    "ship_date", "units", "unit_price", "unit_cost", "revenue",
)
# The header line of the declared sales layout, as the conversion job expects it.
DECLARED_HEADER = ("Region,Country,Product Type,Channel,Priority,Order Date,Order Id,"
                   "Ship Date,Units,Unit Price,Unit Cost,Revenue")
CSV_SUFFIX = ".csv"

TOKEN_SCHEMA = (
    "path string, modification_time timestamp, length bigint, status string, "
    "has_bom boolean, crlf boolean, header_line string, raw_header array<string>, "
    "header array<string>, record_no bigint, fields array<string>"
)


FLUSH_ROWS = 20_000


def _tokenize_task(suffix: str):
    names = ["path", "status", "has_bom", "crlf", "header_line", "raw_header", "header",
             "record_no", "fields"]

    def flush(out, take, batch):
        idx = pa.array(take, pa.int64())
        return pa.RecordBatch.from_arrays([
            pa.array(out["path"], pa.string()),
            batch.column("modification_time").take(idx),
            batch.column("length").take(idx),
            pa.array(out["status"], pa.string()),
            pa.array(out["has_bom"], pa.bool_()),
            pa.array(out["crlf"], pa.bool_()),
            pa.array(out["header_line"], pa.string()),
            pa.array(out["raw_header"], pa.list_(pa.string())),
            pa.array(out["header"], pa.list_(pa.string())),
            pa.array(out["record_no"], pa.int64()),
            pa.array(out["fields"], pa.list_(pa.string())),
        ], names=["path", "modification_time", "length"] + names[1:])

    def run(batches):
        for batch in batches:
            out = {k: [] for k in names}
            take = []
            paths = batch.column("path").to_pylist()
            contents = batch.column("content") if "content" in batch.schema.names else None
            locations = batch.column("location").to_pylist() \
                if "location" in batch.schema.names else paths
            for i, path in enumerate(paths):
                opener = filebytes.stream_opener(contents[i].as_py()) if contents is not None \
                    else filebytes.stream_opener(uri=locations[i])
                status, bom, crlf, line, raw, records = filebytes.scan_csv(opener)
                if not path.endswith(suffix):
                    status, line, raw, records = "skipped_name", None, None, iter(())
                header = None if raw is None else [filebytes.snake(n) for n in raw]
                take.append(i)
                for key, value in (("path", path), ("status", status), ("has_bom", bom),
                                   ("crlf", crlf), ("header_line", line), ("raw_header", raw),
                                   ("header", header), ("record_no", None), ("fields", None)):
                    out[key].append(value)
                for n, fields in enumerate(records, start=1):
                    take.append(i)
                    out["path"].append(path)
                    for key in ("status", "has_bom", "crlf", "header_line", "raw_header",
                                "header"):
                        out[key].append(None)
                    out["record_no"].append(n)
                    out["fields"].append(fields)
                    if len(take) >= FLUSH_ROWS:
                        yield flush(out, take, batch)
                        out = {k: [] for k in names}
                        take = []
            if take:
                yield flush(out, take, batch)
    return run


def tokenize(files: DataFrame, suffix: str = CSV_SUFFIX) -> DataFrame:
    """Token rows of CSV files (lazy; stage it before reuse).

    A file row has ``record_no`` null and carries status, flags and header; a
    record row carries ``record_no`` (1-based) and its ``fields``. Files are
    read as streams, from the ``content`` column or, without one, from storage
    by ``location`` (default: ``path``), and records are emitted in bounded
    Arrow batches, so a large file never has to fit in memory at once.
    """
    cols = ["path", "modification_time", "length"] + \
        [c for c in ("content", "location") if c in files.columns]
    src = spread(files.select(*cols))
    return src.mapInArrow(_tokenize_task(suffix), TOKEN_SCHEMA)


def _summary_task(suffix: str):
    def run(batches):
        for batch in batches:
            out = {k: [] for k in ("path", "status", "n_records", "n_rejected")}
            paths = batch.column("path").to_pylist()
            contents = batch.column("content") if "content" in batch.schema.names else None
            for i, path in enumerate(paths):
                good = bad = 0
                if not path.endswith(suffix):
                    status = "skipped_name"
                else:
                    opener = filebytes.stream_opener(contents[i].as_py()) \
                        if contents is not None else filebytes.stream_opener(uri=path)
                    status, _, _, _, header, records = filebytes.scan_csv(opener)
                    width = len(header or [])
                    for r in records:
                        if len(r) == width:
                            good += 1
                        else:
                            bad += 1
                out["path"].append(path)
                out["status"].append(status)
                out["n_records"].append(good)
                out["n_rejected"].append(bad)
            yield pa.RecordBatch.from_arrays([
                pa.array(out["path"], pa.string()),
                batch.column("modification_time"),
                pa.array(out["status"], pa.string()),
                pa.array(out["n_records"], pa.int64()),
                pa.array(out["n_rejected"], pa.int64()),
            ], names=["path", "modification_time", "status", "n_records", "n_rejected"])
    return run


def file_summaries(files: DataFrame, suffix: str = CSV_SUFFIX) -> DataFrame:
    """One row per file: status and accepted/ragged record counts (stateless, streamable)."""
    cols = ["path", "modification_time"] + (["content"] if "content" in files.columns else [])
    src = spread(files.select(*cols))
    return src.mapInArrow(_summary_task(suffix), "path string, modification_time timestamp, "
                          "status string, n_records bigint, n_rejected bigint")


class CsvTokens:
    """Staged token table of a set of CSV files and the views built on it."""

    def __init__(self, files: DataFrame, folder: str, suffix: str = CSV_SUFFIX):
        if "content" in files.columns:
            tokens = tokenize(files, suffix)
        else:  # stored files: large ones are shared out between tasks
            if "location" not in files.columns:
                files = files.withColumn("location", F.col("path"))
            tokens = tokenize_stored(files, folder, suffix, TOKEN_SCHEMA)
        self.table = stage(tokens, f"{folder}/tokens")

    # -- per file
    def file_rows(self) -> DataFrame:
        return self.table.where(F.col("record_no").isNull()).select(
            "path", "modification_time", "length", "status", "has_bom", "crlf",
            "header_line", "raw_header", "header")

    def readable_files(self) -> DataFrame:
        """Files read as CSV: '.csv' names with valid UTF-8 content and a header record."""
        return self.file_rows().where(F.col("status").isin("ok", "header_only")
                                      & (F.size("header") > 0))

    def refuse_clashes(self) -> None:
        """Raise when a header maps two names to one column, as one of them would be lost."""
        clashes = self.readable_files().where(F.size(F.array_distinct("header")) < F.size("header")) \
            .select("path").limit(20).collect()
        if clashes:
            raise ValueError(f"headers map two names to one column in: {[r[0] for r in clashes]}")

    # -- per record
    def records(self) -> DataFrame:
        """Data records with their file's header, field count and acceptance."""
        recs = self.table.where(F.col("record_no").isNotNull()) \
            .select("path", "record_no", "fields")
        heads = self.readable_files().select("path", "header")
        n = F.size("fields")
        return join_small(recs, heads, "path").withColumn("n_fields", n.cast("int")) \
            .withColumn("accepted", n == F.size("header"))

    def column_names(self) -> list[str]:
        """Union of normalised header names: declared sales fields first, then others."""
        names = {r[0] for r in self.readable_files()
                 .select(F.explode("header").alias("n")).distinct().collect()}
        known = [n for n in SALES_FIELDS if n in names]
        return known + sorted(names - set(known))

    def by_name(self, names: list[str] | None = None) -> DataFrame:
        """Accepted records aligned by header name: path, record_no, one column per name.

        Where a name stands is looked up once per file, not in every record. Values are null
        when the file has no such name or the field is empty.
        """
        names = self.column_names() if names is None else names
        places = self.readable_files().select("path", F.size("header").alias("_width"), *(
            F.array_position("header", F.lit(n)).cast("int").alias(f"_at{i}") for i, n in enumerate(names)))
        recs = self.table.where(F.col("record_no").isNotNull()).select("path", "record_no", "fields")
        return join_small(recs, places, "path").where(F.size("fields") == F.col("_width")).select(
            "path", "record_no", *(F.nullif(F.get("fields", F.col(f"_at{i}") - 1), F.lit("")).alias(n)
                                   for i, n in enumerate(names)))

    def rejects(self) -> DataFrame:
        """Files that are not UTF-8 and ragged records: path, record_no, reason, n_fields."""
        bad_files = self.file_rows().where(F.col("status") == "not_utf8").select(
            "path", F.lit(None).cast("bigint").alias("record_no"),
            F.lit("encoding").alias("reason"), F.lit(None).cast("int").alias("n_fields"))
        ragged = self.records().where(~F.col("accepted")).select(
            "path", "record_no",
            F.when(F.col("n_fields") < F.size("header"), "too_few").otherwise("too_many")
            .alias("reason"), "n_fields")
        return bad_files.unionByName(ragged)

    def ledger(self) -> DataFrame:
        """One row per file: status, hidden, header, record counts, BOM and CRLF flags."""
        files = self.file_rows()
        counts = self.records().groupBy("path").agg(
            F.count(F.when(F.col("accepted"), 1)).alias("n_records"),
            F.count(F.when(~F.col("accepted"), 1)).alias("n_rejected"))
        j = files.join(counts, "path", "left")
        read = F.col("status").isin("ok", "header_only")
        return j.select(
            "path", "status",
            F.substring_index("path", "/", -1).startswith("_").alias("hidden"),
            F.when(read, F.array_join("header", ",")).alias("header"),
            F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
            F.coalesce("n_rejected", F.lit(0)).cast("bigint").alias("n_rejected"),
            "has_bom", "crlf", "modification_time")
