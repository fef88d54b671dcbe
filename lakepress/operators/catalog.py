"""Catalog maintenance: register a partitioned table over files, add partitions,
evolve its columns, and compare registered partitions with the data.

The catalog holds metadata only: these functions issue DDL and read the
table's own partition and column lists; no data rows pass through the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakepress.functions.text import DEFAULT_PARTITION


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_database(spark: SparkSession, database: str) -> None:
    """Create ``database`` if missing.

    Its folder goes to the configured warehouse when the session names one, and
    otherwise under the shared checkpoint root, never into the working folder.
    """
    from lakepress.session import shared_root

    import os

    warehouse = spark.conf.get("spark.sql.warehouse.dir", "") or ""
    default = os.path.join(os.getcwd(), "spark-warehouse")
    if warehouse.removeprefix("file:").rstrip("/") != default:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)}")
        return
    where = f"{shared_root(spark).rstrip('/')}/warehouse/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)} LOCATION {_literal(where)}")


def register_table(spark: SparkSession, name: str, location: str, schema: T.StructType,
                   partition_cols, replace: bool = False) -> None:
    """Create the database if missing and an external Parquet table over ``location``.

    Partitions already on storage are recovered, so the new table is not empty.
    An existing table of that name is kept as it is unless ``replace`` is set;
    replacing drops only the catalog entry, never files.
    """
    partition_cols = list(partition_cols)
    if "." in name:
        create_database(spark, name.rsplit(".", 1)[0])
    if spark.catalog.tableExists(name):
        if not replace:
            return
        spark.sql(f"DROP TABLE {_quoted(name)}")
    parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_cols)})" \
        if partition_cols else ""
    escaped = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {_quoted(name)} ({_ddl(schema)}) USING parquet {parts} "
              f"LOCATION '{escaped}'")
    if partition_cols:
        sync_partitions(spark, name)


def table_location(spark: SparkSession, name: str) -> str | None:
    """Storage location of a catalog table, or None when it has none."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quoted(name)}") \
        .where("col_name = 'Location'").collect()
    return rows[0][1] if rows else None


def same_location(a: str | None, b: str) -> bool:
    """Whether two spellings of a location name the same folder."""
    def norm(p):
        p = p or ""
        for scheme in ("file://", "file:"):
            if p.startswith(scheme):
                p = p[len(scheme):]
        return p.rstrip("/")
    return a is not None and norm(a) == norm(b)


def stored_partitions(spark: SparkSession, location: str, depth: int = 1) -> list[str]:
    """Partition folders found under ``location``, as 'key=value' paths."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return _folders(root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), root, depth)


def _folders(fs, folder, depth: int) -> list[str]:
    """Paths of the partition folders ``depth`` levels below ``folder``, relative to it."""
    if not fs.exists(folder):
        return []
    names = [s.getPath() for s in fs.listStatus(folder) if s.isDirectory() and "=" in s.getPath().getName()]
    if depth == 1:
        return [p.getName() for p in names]
    return [f"{p.getName()}/{rest}" for p in names for rest in _folders(fs, p, depth - 1)]


def _partition_spec(fragment: str) -> str:
    """'a=1/b=x%20y' as the SQL text (`a` = '1', `b` = 'x y')."""
    pairs = (part.split("=", 1) for part in fragment.split("/"))
    return "(" + ", ".join(
        f"`{key}` = {'null' if raw == DEFAULT_PARTITION else _literal(unquote(raw))}" for key, raw in pairs) + ")"


def sync_partitions(spark: SparkSession, name: str) -> int:
    """Add the partitions found under the table's location that the catalog lacks.

    Registered partitions are never dropped and keep their location, so a compacted
    partition goes on reading its compacted files. Returns the number added.
    """
    location = table_location(spark, name)
    known = partition_fragments(spark, name)
    keys = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    new = sorted(set(stored_partitions(spark, location, len(keys))) - set(known))
    for start in range(0, len(new), 100):
        clauses = " ".join(f"PARTITION {_partition_spec(f)} LOCATION {_literal(location.rstrip('/') + '/' + f)}"
                           for f in new[start:start + 100])
        spark.sql(f"ALTER TABLE {_quoted(name)} ADD IF NOT EXISTS {clauses}")
    spark.catalog.refreshTable(name)
    return len(new)


def append_rows(spark: SparkSession, name: str, df: DataFrame, keys) -> None:
    """Add rows to a partitioned table where its partitions now lie; new partitions are registered."""
    columns = spark.table(name).columns
    df.select(*columns).hint("rebalance", *keys).write.insertInto(name)


def evolve_table(spark: SparkSession, name: str, incoming: T.StructType) -> list[str]:
    """Add columns of ``incoming`` that the table lacks; refuse changed types.

    Raises before anything changes when an existing column would change type.
    Returns the names of the columns added.
    """
    current = {f.name: f.dataType for f in spark.table(name).schema.fields}
    conflicts = [f"{f.name}: {current[f.name].simpleString()} -> {f.dataType.simpleString()}"
                 for f in incoming.fields
                 if f.name in current and current[f.name] != f.dataType]
    if conflicts:
        raise TypeError(f"column types differ from table {name}: {conflicts}")
    added = [f for f in incoming.fields if f.name not in current]
    if added:
        spark.sql(f"ALTER TABLE {_quoted(name)} ADD COLUMNS ({_ddl(T.StructType(added))})")
    return [f.name for f in added]


def table_columns(spark: SparkSession, name: str) -> DataFrame:
    """ordinal, column_name, data_type, is_partition of a catalog table."""
    cols = spark.catalog.listColumns(name)
    rows = [(i + 1, c.name, c.dataType, bool(c.isPartition)) for i, c in enumerate(cols)]
    return spark.createDataFrame(
        rows, "ordinal int, column_name string, data_type string, is_partition boolean")


def column_profile(df: DataFrame) -> DataFrame:
    """ordinal, column_name, data_type, n_null of every column, in one scan."""
    fields = df.schema.fields
    counts = df.agg(*(F.count(F.when(F.col(f"`{f.name}`").isNull(), 1)).alias(f"n{i}")
                      for i, f in enumerate(fields)))
    stacked = ", ".join(f"{i + 1}, '{f.name}', '{f.dataType.simpleString()}', n{i}"
                        for i, f in enumerate(fields))
    return counts.selectExpr(
        f"stack({len(fields)}, {stacked}) AS (ordinal, column_name, data_type, n_null)") \
        .select(F.col("ordinal").cast("int"), "column_name", "data_type",
                F.col("n_null").cast("bigint"))


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def partition_fragments(spark: SparkSession, name: str) -> list[str]:
    """Registered partitions of a table as directory names, e.g. 'country=A%2FB'."""
    return [r[0] for r in spark.sql(f"SHOW PARTITIONS {_quoted(name)}").collect()]


def partition_locations(spark: SparkSession, name: str) -> dict[str, str]:
    """The folder that each registered partition reads, by its directory name such as 'country=A%2FB'."""
    def location(fragment: str) -> str:
        rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quoted(name)} PARTITION {_partition_spec(fragment)}").collect()
        start = next(i for i, r in enumerate(rows) if r[0] == "# Detailed Partition Information")
        return next(r[1] for r in rows[start:] if r[0] == "Location")

    fragments = partition_fragments(spark, name)
    with ThreadPoolExecutor(8) as pool:
        return dict(zip(fragments, pool.map(location, fragments)))


def move_partitions(spark: SparkSession, name: str, key: str, new_root: str,
                    only_existing: bool = False) -> None:
    """Point registered partitions of ``name`` at their directories under ``new_root``.

    Each switch is one catalog update, so a reader sees a partition's old files
    or its new ones, never both; the partition list itself is unchanged. With
    ``only_existing``, partitions without a directory under ``new_root`` keep
    their location.
    """
    present = None
    if only_existing:
        jvm = spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(new_root)
        fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        present = {s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()}
    for fragment in partition_fragments(spark, name):
        if present is not None and fragment not in present:
            continue
        raw = fragment.split("=", 1)[1]
        value = "null" if raw == DEFAULT_PARTITION else _literal(unquote(raw))
        spark.sql(f"ALTER TABLE {_quoted(name)} PARTITION (`{key}` = {value}) "
                  f"SET LOCATION {_literal(new_root.rstrip('/') + '/' + fragment)}")


def fragment_value(fragment: str) -> str | None:
    """The value in a one-key directory name such as 'country=A%2FB'."""
    raw = fragment.split("=", 1)[1]
    return None if raw == DEFAULT_PARTITION else unquote(raw)


def point_partition(spark: SparkSession, name: str, fragment: str, location: str) -> None:
    """Make partition ``fragment`` read ``location``; it is registered if the table lacks it."""
    spec = f"PARTITION {_partition_spec(fragment)}"
    spark.sql(f"ALTER TABLE {_quoted(name)} ADD IF NOT EXISTS {spec} LOCATION {_literal(location)}")
    spark.sql(f"ALTER TABLE {_quoted(name)} {spec} SET LOCATION {_literal(location)}")
