"""Loads that appear in all their tables at once, or not at all.

A load writes its rows into a folder of its own in every table it touches.  They count only once the load is
named in the log, which is a single rename.  A load that stopped before leaves nothing that a reader
sees; when it runs again, the tables it had finished are kept as they are.

Loads are numbered, so that their names sort in the order in which they were made.
"""

from __future__ import annotations

from hashlib import md5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.sources.sinks import Store, _fs, load_exists, write_load

LOG = "_loads"


def committed_loads(spark: SparkSession, store: Store) -> list[str]:
    """The names of the finished loads, in order."""
    fs, log = _fs(spark, store.path(LOG))
    if not fs.exists(log):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(log)]
    return sorted(n[len("load="):] for n in names if n.startswith("load="))


def load_name(done: list[str], files: list[str]) -> str:
    """The name of the load of ``files`` that follows the loads ``done``; the same again after a stop."""
    return f"{len(done):06d}-{md5(chr(10).join(files).encode()).hexdigest()[:12]}"


def commit_load(store: Store, load: str, record: DataFrame) -> None:
    """Make the rows of ``load`` count in all tables; ``record`` says what was loaded."""
    write_load(record, store, LOG, load)


def scan_log(spark: SparkSession, store: Store, schema: str) -> DataFrame:
    """The records of all finished loads, each with its ``load``."""
    return scan_committed(spark, store, LOG, T.StructType.fromDDL(schema))


def scan_committed(spark: SparkSession, store: Store, table: str, schema: T.StructType) -> DataFrame:
    """The rows of ``table`` from finished loads, each with its ``load``; none if no load has written it."""
    paths = [f"{store.path(table)}/load={load}" for load in committed_loads(spark, store) if load_exists(spark, store, table, load)]
    fields = T.StructType([f for f in schema.fields if f.name != "load"] + [T.StructField("load", T.StringType())])
    if not paths:
        return spark.createDataFrame([], fields)
    return spark.read.schema(fields).option("basePath", store.path(table)).format(store.fmt).load(paths)


def new_files(spark: SparkSession, store: Store, lines: DataFrame) -> list[str]:
    """Names of the export files that no finished load has read."""
    done = scan_log(spark, store, "feed_file string").select("feed_file")
    rows = lines.select("feed_file").distinct().join(F.broadcast(done.distinct()), "feed_file", "left_anti").collect()
    return sorted(r["feed_file"] for r in rows)
