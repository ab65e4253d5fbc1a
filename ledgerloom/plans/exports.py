"""First loads of whole exports: tables that grow columns, resumable backfills, and named tables filled from text files."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators.joins import customer_transaction_details_of
from ledgerloom.operators.lineage import stored
from ledgerloom.plans.common import feed_lines, job_store, read_table
from ledgerloom.plans.loads import dynamic_records, dynamic_sections, load_typed_feed, names_by_key, table_columns
from ledgerloom.plans.roundtrip import utc_text
from ledgerloom.plans.silver import SILVER_TABLE
from ledgerloom.registry import bank_registry
from ledgerloom.sources.commits import commit_load, committed_loads, load_name, new_files, scan_committed, scan_log
from ledgerloom.sources.feed import feed_date, scan_feed_lines
from ledgerloom.sources.sinks import CatalogStore, Store, scan_table, sink_overwrite, table_exists, write_load

# The log of appended files: a row per file with its rows, and a row per table with the columns it gained.
APPENDED = "feed_file string, rows_loaded bigint, table_name string, columns array<string>"
LOG_FIELDS = pa.schema({"feed_file": pa.string(), "rows_loaded": pa.int64(), "table_name": pa.string(), "columns": pa.list_(pa.string())})
# Tables that are written at the same time.
TABLES_AT_ONCE = 8


def stored_columns(spark: SparkSession, store: Store) -> dict[str, list[str]]:
    """The columns that each evolving table has gained so far, in that order."""
    tables: dict[str, list[str]] = {}
    for r in scan_log(spark, store, APPENDED).where("table_name IS NOT NULL").orderBy("load").collect():
        tables.setdefault(r["table_name"], []).extend(r["columns"])
    return tables


def append_export_files(spark: SparkSession, lines: DataFrame, files: list[str], store: Store) -> None:
    """Append the rows of every section of some export files, as one load, to the table named after it.

    A column belongs to the stored column of the same name, whatever the case of its letters, and is added to the table if there is
    none.  All tables of the files, their new columns and the files' places in the log count in one step.
    """
    append_in_turn(spark, lines, [files], store)


def append_in_turn(spark: SparkSession, lines: DataFrame, loads: list[list[str]], store: Store) -> None:
    """Append several loads of export files one after another, each as :func:`append_export_files` does.

    The lines of all loads are put in order and bound to their sections in one go, and kept by load and table.  A load then reads its own rows
    only, so that its cost depends neither on the number of loads nor on the size of the others.  Tables of the next loads may
    be written while one is finished; the loads count in their order all the same.
    """
    if not loads:
        return
    turns = F.broadcast(spark.createDataFrame([(f, i) for i, files in enumerate(loads) for f in files], "feed_file string, turn int"))
    chosen = stored(lines.join(turns, "feed_file", "left_semi").repartitionByRange("feed_file", "line_no"))
    sections = dynamic_sections(chosen, any_case=True)
    records = stored(dynamic_records(chosen, sections=sections).join(turns, "feed_file"), by=["turn", "table_name"])
    sizes = records.groupBy("turn", "table_name", "feed_file").count().collect()
    rows: dict[int, dict[str, int]] = {}
    tables: dict[int, set[str]] = {}
    for r in sizes:
        of_file = rows.setdefault(r["turn"], {})
        of_file[r["feed_file"]] = of_file.get(r["feed_file"], 0) + r["count"]
        tables.setdefault(r["turn"], set()).add(r["table_name"])
    named: dict[int, dict[str, list[str]]] = {}
    for r in table_columns(sections[0].join(turns, "feed_file"), order=["turn", "feed_file", "hdr_line"]).orderBy("_at").collect():
        named.setdefault(r["_at"]["turn"], {}).setdefault(r["table_name"], []).append(r["column_name"])

    known = stored_columns(spark, store)
    done = committed_loads(spark, store)
    pool = ThreadPoolExecutor(TABLES_AT_ONCE)
    started = []
    for turn, files in enumerate(loads):
        log = [{"feed_file": f, "rows_loaded": rows.get(turn, {}).get(f, 0)} for f in files]
        for table, names in sorted(named.get(turn, {}).items()):
            had = known.get(table, [])
            known[table] = list(names_by_key(had + names).values())
            log.append({"table_name": table, "columns": known[table][len(had):]})
        load = load_name(done, files)
        done.append(load)
        started.append((load, log, [pool.submit(_append_rows, records, turn, table, known[table], store, load)
                                    for table in sorted(tables.get(turn, ()))]))
    try:
        for load, log, writes in started:
            for write in writes:
                write.result()
            commit_load(store, load, spark.createDataFrame(pa.Table.from_pylist(log, LOG_FIELDS)))
    finally:
        pool.shutdown(cancel_futures=True)


def _append_rows(records: DataFrame, turn: int, table: str, names: list[str], store: Store, load: str) -> None:
    """Write the rows that one load brings to one table, with every column the table has by then."""
    own = records.where((F.col("turn") == turn) & (F.col("table_name") == table))
    values = [F.col("record").getItem(name.lower()).alias(name) for name in names]
    write_load(own.select("feed_file", "line_no", *values), store, table, load)


def evolving_rows(spark: SparkSession, store: Store, table: str) -> DataFrame:
    """All rows of an evolving table with every column it has; a row is NULL in columns its file lacked."""
    names = stored_columns(spark, store).get(table, [])
    schema = T.StructType.fromDDL("feed_file string, line_no bigint")
    return scan_committed(spark, store, table, T.StructType(schema.fields + [T.StructField(n, T.StringType()) for n in names])).drop("load")


def evolving_table_append(spark: SparkSession, data_dir: str, table_name: str = "cards") -> DataFrame:
    """One table (default cards) after all files of the full export were appended one by one."""
    store = Store(job_store(spark, data_dir).root + "/evolving")
    lines = read_table(spark, data_dir, "full_export_lines").select("feed_file", "line_no", "line")
    append_in_turn(spark, lines, [[feed_file] for feed_file in new_files(spark, store, lines)], store)
    return evolving_rows(spark, store, table_name)


# ---------------------------------------------------------------------------
# Resumable backfill


def backfill_feed_files(spark: SparkSession, lines: DataFrame, store: Store, stop_after: int | None = None) -> None:
    """Append every export file that no finished load has read, one export date after another.

    The files of a date are one load: a run that stops within it leaves no row that :func:`evolving_rows` returns, and
    the next run loads that date again.  ``stop_after`` ends the run after that many dates.
    """
    pending = spark.createDataFrame([(f,) for f in new_files(spark, store, lines)], "feed_file string")
    dates = pending.groupBy(feed_date(F.col("feed_file")).alias("day")).agg(
        F.sort_array(F.collect_list("feed_file")).alias("files")).orderBy("day").collect()
    append_in_turn(spark, lines, [r["files"] for r in dates[:stop_after]], store)


def loaded_files(spark: SparkSession, store: Store) -> DataFrame:
    """Each file of the finished loads, with its date and the rows it brought."""
    return scan_log(spark, store, APPENDED).where("feed_file IS NOT NULL").select(
        "feed_file", feed_date(F.col("feed_file")).alias("feed_date"), "rows_loaded")


def resumable_feed_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill of every daily export in date order; restarting it loads nothing twice."""
    store = Store(job_store(spark, data_dir).root + "/backfill")
    backfill_feed_files(spark, feed_lines(spark, data_dir), store)
    return loaded_files(spark, store)


# ---------------------------------------------------------------------------
# Named tables from text files


def load_bank_tables(spark: SparkSession, paths: str, store: Store) -> DataFrame:
    """Load export text files into the registered tables, build the silver table from them and return it."""
    load_typed_feed(spark, scan_feed_lines(spark, paths, name_from=paths), store)
    bronze = [scan_table(spark, store, bank_registry()[s].target) for s in ("TRANSACTIONS", "ACCOUNTS", "CUSTOMERS")]
    sink_overwrite(customer_transaction_details_of(*bronze), store, SILVER_TABLE)
    return scan_table(spark, store, SILVER_TABLE)


def _as_text(value: Column, data_type: T.DataType) -> Column:
    return F.substring(utc_text(value), 1, 19) if isinstance(data_type, T.TimestampType) else value.cast("string")


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column of a table: its place, how many rows fill it, and the least and greatest value as text."""
    facts = [F.struct(F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column_name"), F.lit(i).alias("position"),
                      F.count(F.lit(1)).alias("row_count"), F.count(F.col(f.name)).alias("filled"),
                      _as_text(F.min(f.name), f.dataType).alias("least"), _as_text(F.max(f.name), f.dataType).alias("greatest"))
             for i, f in enumerate(df.schema.fields, 1)]
    return df.agg(F.array(*facts).alias("facts")).select(F.inline("facts")).where("row_count > 0")


def profile_bank_tables(spark: SparkSession, store: Store) -> DataFrame:
    """The profile of every stored bank table and of the silver table."""
    names = [s.target for s in bank_registry().values()] + [SILVER_TABLE]
    profiles = [column_profile(scan_table(spark, store, n), n) for n in names if table_exists(spark, store, n)]
    return reduce(DataFrame.unionByName, profiles)


def initial_bank_load(spark: SparkSession, paths: str, database: str, root: str) -> DataFrame:
    """Load the bank's first export from text files into named tables of ``database`` and profile them."""
    store = CatalogStore(root, database=database)
    load_bank_tables(spark, paths, store)
    return profile_bank_tables(spark, store)
