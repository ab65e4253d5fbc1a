"""Feed loads: typed (declared schemas, overwrite) and dynamic (detected types, append).

Both loads make one pass over the feed to tag every data line with its
section, stage the tagged lines once partitioned by table, and then write each
table from its own partition.  Only table names, column names and detected
types ever reach the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.casts import cast_fails, cast_to
from ledgerloom.functions.text import split_fields
from ledgerloom.operators.binding import CSV_OPTIONS, bind_line, has_repeated_names, split_delimited_rows
from ledgerloom.operators.lineage import stored
from ledgerloom.operators.sections import (
    DEFAULT_BLOCK_LINES,
    feed_section_table,
    feed_sections,
    filter_known_tables,
    keep_last_section,
    section_data_lines,
)
from ledgerloom.operators.sizing import DEFAULT_BROADCAST_ROWS
from ledgerloom.operators.typing import cast_detected, infer_column_types
from ledgerloom.plans.common import feed_lines, job_store
from ledgerloom.registry import TableSpec, bank_registry
from ledgerloom.sources.feed import feed_date
from ledgerloom.sources.sinks import Store, _fs, scan_table, sink_overwrite, sink_route_tables


# ---------------------------------------------------------------------------
# Typed dialect


def typed_sections(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES,
                   broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """All typed sections with their facts and whether each is the last of its table in its file."""
    return typed_section_table(lines, block_lines, broadcast_limit)[0]


def typed_section_table(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES,
                        broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, int]:
    sections, n = feed_section_table(lines, "typed", block_lines, broadcast_limit)
    return keep_last_section(sections), n


def typed_kept_sections(lines: DataFrame, registry: dict[str, TableSpec] | None = None,
                        block_lines: int = DEFAULT_BLOCK_LINES,
                        broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, int]:
    """Registered sections the typed load keeps (the last per table per file), stored for this run, and their count."""
    registry = registry or bank_registry()
    sections, n = typed_section_table(lines, block_lines, broadcast_limit)
    kept = filter_known_tables(sections, list(registry)).where("kept")
    targets = F.create_map(*[x for s in registry.values() for x in (F.lit(s.section), F.lit(s.target))])
    kept = kept.select(
        "feed_file", "hdr_line", "table_name", "column_line", "data_end", "data_lines",
        targets[F.col("table_name")].alias("target_table"))
    return stored(kept), n


def typed_kept_rows(lines: DataFrame, registry: dict[str, TableSpec] | None = None,
                    block_lines: int = DEFAULT_BLOCK_LINES,
                    broadcast_limit: int = DEFAULT_BROADCAST_ROWS,
                    kept: tuple[DataFrame, int] | None = None) -> DataFrame:
    """Data lines the typed load keeps: registered sections, last one per table per file.

    Columns: ``feed_file, line_no, section, target_table, line``.
    """
    sections, n = kept or typed_kept_sections(lines, registry, block_lines, broadcast_limit)
    rows = section_data_lines(lines, sections.drop("data_lines"), "typed", block_lines, broadcast_limit, n)
    return rows.select("feed_file", "line_no", F.col("table_name").alias("section"), "target_table", "line")


def typed_table(rows: DataFrame, spec: TableSpec, on_error: str = "null", keep: list[str] | None = None) -> DataFrame:
    """The rows of one section typed to its declared schema, bound by position.

    ``keep`` names columns of ``rows`` (such as ``feed_file`` and
    ``line_no``) to carry in front of the table's columns.
    """
    keep = keep or []
    text = split_delimited_rows(rows.where(F.col("section") == spec.section), spec.schema, keep=keep)
    return text.select(*keep, *[cast_to(F.col(f.name), f.dataType, on_error, f.name).alias(f.name)
                                for f in spec.schema.fields])


def _stage(df: DataFrame, store: Store, partition_col: str) -> str:
    path = store.staging(f"rows-{uuid.uuid4().hex[:8]}")
    df.write.partitionBy(partition_col).parquet(path)
    return path


def _drop_staged(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def load_typed_feed(spark: SparkSession, lines: DataFrame, store: Store,
                    registry: dict[str, TableSpec] | None = None, on_error: str = "null",
                    block_lines: int = DEFAULT_BLOCK_LINES) -> dict[str, int]:
    """Split the feed, type the registered tables and overwrite each target table.

    A table whose sections have no rows is not written and keeps its old
    contents.  Returns rows written per target table.
    """
    registry = registry or bank_registry()
    kept = typed_kept_sections(lines, registry, block_lines)
    present = {r["table_name"] for r in kept[0].where(F.col("data_lines") > 0).select("table_name").distinct().collect()}
    if not present:
        return {}
    rows = typed_kept_rows(lines, registry, block_lines, kept=kept).select("section", "line")
    staged_path = _stage(rows, store, "section")
    staged = spark.read.schema(rows.schema).parquet(staged_path)
    tables = {spec.target: typed_table(staged, spec, on_error) for spec in registry.values()
              if spec.section in present}
    written = sink_route_tables(tables, store, "overwrite")
    _drop_staged(spark, staged_path)
    return written


def typed_load_report(spark: SparkSession, written: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(sorted(written.items()), "target_table string, rows_written bigint")


def _files(lines: DataFrame, files: list[str] | None) -> DataFrame:
    return lines if files is None else lines.where(F.col("feed_file").isin(list(files)))


def typed_feed_load(spark: SparkSession, data_dir: str, files: list[str] | None = None) -> DataFrame:
    """Typed load of the daily exports in ``data_dir`` (all, or ``files``); rows written per table."""
    written = load_typed_feed(spark, _files(feed_lines(spark, data_dir), files), job_store(spark, data_dir))
    return typed_load_report(spark, written)


def _typed_from_feed(spark: SparkSession, data_dir: str, section: str) -> DataFrame:
    spec = bank_registry()[section]
    store = job_store(spark, data_dir)
    rows = typed_kept_rows(feed_lines(spark, data_dir), {section: spec})
    sink_overwrite(typed_table(rows, spec), store, spec.target)
    return scan_table(spark, store, spec.target)


def typed_accounts_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accounts table as the typed load writes it from all daily exports."""
    return _typed_from_feed(spark, data_dir, "ACCOUNTS")


def typed_customers_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customers table as the typed load writes it from all daily exports."""
    return _typed_from_feed(spark, data_dir, "CUSTOMERS")


def typed_transactions_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transactions table as the typed load writes it from all daily exports."""
    return _typed_from_feed(spark, data_dir, "TRANSACTIONS")


def load_summary_of(rows: DataFrame, n: int = 5) -> DataFrame:
    """Rows per target table and the raw text of its first ``n`` rows in file order.

    The preview filters on ``row_number``, which Spark turns into a per-task
    group limit before the shuffle, so at most ``n`` rows per table per task
    move.
    """
    counts = rows.groupBy("target_table").agg(F.count("*").alias("row_count"))
    order = Window.partitionBy("target_table").orderBy("feed_file", "line_no")
    first = (
        rows.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= n)
        .groupBy("target_table")
        .agg(F.array_sort(F.collect_list(F.struct("feed_file", "line_no", "line"))).alias("_first"))
    )
    return counts.join(first, "target_table").select(
        "target_table", "row_count", F.col("_first.line").alias("first_rows"))


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and a deterministic five-row preview per table of the typed load."""
    return load_summary_of(typed_kept_rows(feed_lines(spark, data_dir)))


def tagged_data_lines_of(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Every typed data line with its section's opening line and table name."""
    sections, n = feed_section_table(lines, "typed", block_lines)
    rows = section_data_lines(lines, sections.select("feed_file", "hdr_line", "table_name", "column_line",
                                                     "data_end"), "typed", block_lines, sections_rows=n)
    return rows.select("feed_file", "line_no", "hdr_line", "table_name", "line")


def tagged_data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Section and table of every data line of every export (typed dialect)."""
    return tagged_data_lines_of(feed_lines(spark, data_dir))


def feed_sections_of(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES,
                     dialects: tuple[str, ...] = ("typed", "dynamic")) -> DataFrame:
    out = None
    for dialect in dialects:
        s = feed_sections(lines, dialect, block_lines).select(
            F.lit(dialect).alias("dialect"), "feed_file", "hdr_line", "end_line", "table_name",
            "column_line", "columns", "footer_count")
        out = s if out is None else out.unionByName(s)
    return out


def feed_sections_report(spark: SparkSession, data_dir: str,
                         dialects: tuple[str, ...] = ("typed", "dynamic")) -> DataFrame:
    """Every section of every export under the given dialects (default both), with its line range and footer."""
    return feed_sections_of(feed_lines(spark, data_dir), dialects=dialects)


def last_section_per_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sections and whether each is the last of its table in its file."""
    return typed_sections(feed_lines(spark, data_dir)).select(
        "feed_file", "table_name", "hdr_line", "data_lines", "kept")


def footer_audit_of(lines: DataFrame) -> DataFrame:
    s = feed_sections(lines, "typed")
    status = (F.when(F.col("footer_count").isNull(), "missing")
              .when(F.col("footer_count") == F.col("data_lines"), "match").otherwise("mismatch"))
    return s.select("feed_file", "hdr_line", "table_name", "data_lines", "footer_count", status.alias("status"))


def footer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Footer record counts checked against the data lines read, per section."""
    return footer_audit_of(feed_lines(spark, data_dir))


def _declared_columns(registry: dict[str, TableSpec]) -> Column:
    expr = None
    for spec in registry.values():
        arr = F.array(*[F.lit(c) for c in spec.columns])
        expr = F.when(F.col("table_name") == spec.section, arr) if expr is None else expr.when(
            F.col("table_name") == spec.section, arr)
    return expr


def column_line_check_of(lines: DataFrame, registry: dict[str, TableSpec] | None = None) -> DataFrame:
    registry = registry or bank_registry()
    s = filter_known_tables(feed_sections(lines, "typed"), list(registry))
    declared = _declared_columns(registry)
    got = F.transform(F.coalesce(F.col("columns"), F.array().cast("array<string>")), lambda c: F.trim(c))
    got_l = F.transform(got, lambda c: F.lower(c))
    decl_l = F.transform(declared, lambda c: F.lower(c))
    matches = got_l == decl_l
    return s.select(
        "feed_file", "hdr_line", "table_name",
        matches.alias("matches"),
        F.filter(declared, lambda d: ~F.array_contains(got_l, F.lower(d))).alias("missing"),
        F.filter(got, lambda c: ~F.array_contains(decl_l, F.lower(c))).alias("extra"),
        (~matches & (F.array_sort(got_l) == F.array_sort(decl_l))).alias("moved"),
    )


def column_line_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered section's column line compared with the declared column order."""
    return column_line_check_of(feed_lines(spark, data_dir))


def _field_count(line: Column) -> Column:
    """Fields of a line under the quote rules: only a quote at a field's start opens one, and pipes inside it don't count."""
    def step(acc: Column, part: Column) -> Column:
        odd = (F.length(part) - F.length(F.replace(part, F.lit('"'), F.lit("")))) % 2 == 1
        inside = F.when(acc["inside"], ~odd).otherwise(part.startswith('"') & odd)
        return F.struct((acc["n"] + F.when(acc["inside"], 0).otherwise(1)).alias("n"), inside.alias("inside"))

    start = F.struct(F.lit(0).alias("n"), F.lit(False).alias("inside"))
    return F.aggregate(split_fields(line), start, step, lambda acc: acc["n"])


def rejected_rows_of(rows: DataFrame, registry: dict[str, TableSpec] | None = None) -> DataFrame:
    """One row per failing (line, column) of kept typed rows, plus short and long lines."""
    registry = registry or bank_registry()
    problems = None
    for spec in registry.values():
        text_schema = ", ".join(f"{c} string" for c in spec.columns)
        parsed = F.from_csv(F.col("line"), text_schema, CSV_OPTIONS)
        checks = [
            F.struct(F.lit(f.name).alias("column_name"), parsed[f.name].alias("raw_value"),
                     F.lit("cast").alias("reason"), cast_fails(parsed[f.name], f.dataType).alias("bad"))
            for f in spec.schema.fields if not isinstance(f.dataType, T.StringType)
        ]
        n = _field_count(F.col("line"))
        width = F.struct(F.lit(None).cast("string").alias("column_name"),
                         F.lit(None).cast("string").alias("raw_value"),
                         F.when(n < len(spec.columns), "short").otherwise("long").alias("reason"),
                         (n != len(spec.columns)).alias("bad"))
        found = F.filter(F.array(*checks, width), lambda x: x["bad"])
        cond = F.col("section") == spec.section
        problems = F.when(cond, found) if problems is None else problems.when(cond, found)
    exploded = rows.select("feed_file", "line_no", "target_table", F.explode(problems).alias("p"))
    return exploded.select("feed_file", "line_no", "target_table", "p.column_name", "p.raw_value", "p.reason")


def rejected_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of kept typed rows whose fields fail their declared type, written to the store."""
    store = job_store(spark, data_dir)
    rejected = rejected_rows_of(typed_kept_rows(feed_lines(spark, data_dir)))
    sink_overwrite(rejected, store, "quarantine_feed_rows")
    return scan_table(spark, store, "quarantine_feed_rows")


# ---------------------------------------------------------------------------
# Dynamic dialect


def dynamic_sections(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES,
                     broadcast_limit: int = DEFAULT_BROADCAST_ROWS, any_case: bool = False) -> tuple[DataFrame, int]:
    """Dynamic sections with their column lists, stored for this run, and a bound on their count.

    ``keys`` are the names that fields are bound by: those of the column line, or with ``any_case`` the same in lower case.
    """
    sections, n = feed_section_table(lines, "dynamic", block_lines, broadcast_limit)
    keys = F.transform("columns", F.lower) if any_case else F.col("columns")
    return stored(sections.select(
        "feed_file", "hdr_line", "table_name", "columns", keys.alias("keys"), "column_line", "data_end",
        F.coalesce(has_repeated_names(keys), F.lit(False)).alias("repeated_names"))), n


def dynamic_records(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES,
                    broadcast_limit: int = DEFAULT_BROADCAST_ROWS,
                    sections: tuple[DataFrame, int] | None = None) -> DataFrame:
    """Every bound data line: ``feed_file, line_no, table_name, record``."""
    secs, n = sections or dynamic_sections(lines, block_lines, broadcast_limit)
    rows = section_data_lines(lines, secs, "dynamic", block_lines, broadcast_limit, n)
    record = bind_line(F.col("line"), F.col("keys"), F.col("repeated_names"))
    return rows.select("feed_file", "line_no", "table_name", record.alias("record"))


def named_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each data line as a map from its section's column names to its fields."""
    return dynamic_records(feed_lines(spark, data_dir))


def detected_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """One detected type per column of every table in the exports."""
    return infer_column_types(dynamic_records(feed_lines(spark, data_dir)))


def table_columns(sections: DataFrame, table: str | None = None, order: Sequence[str] = ("feed_file", "hdr_line")) -> DataFrame:
    """Column names of each dynamic table and where they first appear: by ``order`` (file, then line), then position."""
    s = sections.where(F.col("columns").isNotNull())
    if table is not None:
        s = s.where(F.col("table_name") == table)
    cols = s.select("table_name", *order, F.posexplode("columns").alias("pos", "column_name"))
    return cols.groupBy("table_name", "column_name").agg(F.min(F.struct(*order, "pos")).alias("_at"))


def ordered_columns(columns: DataFrame) -> dict[str, list[str]]:
    """All tables' column names in order, collected in one job (metadata only)."""
    out: dict[str, list[str]] = {}
    for r in columns.orderBy("table_name", "_at").select("table_name", "column_name").collect():
        out.setdefault(r["table_name"], []).append(r["column_name"])
    return out


def names_by_key(names: list[str]) -> dict[str, str]:
    """The first spelling of each column name by the name in lower case."""
    found: dict[str, str] = {}
    for name in names:
        found.setdefault(name.lower(), name)
    return found


def merge_table_sections(records: DataFrame, table: str, names: list[str]) -> DataFrame:
    """Bag union by column name of all sections of one table; absent columns are NULL."""
    rec = records.where(F.col("table_name") == table)
    return rec.select("feed_file", "line_no", *[F.col("record").getItem(n).alias(n) for n in names])


def merged_table_sections(spark: SparkSession, data_dir: str, table: str = "transactions") -> DataFrame:
    """All sections of one table (default transactions) unioned by column name."""
    lines = feed_lines(spark, data_dir)
    sections = dynamic_sections(lines)
    names = ordered_columns(table_columns(sections[0], table)).get(table, [])
    return merge_table_sections(dynamic_records(lines, sections=sections), table, names)


def load_dynamic_feed(spark: SparkSession, lines: DataFrame, store: Store,
                      block_lines: int = DEFAULT_BLOCK_LINES, load_id: str | None = None,
                      detect_types: bool = True,
                      sections: tuple[DataFrame, int] | None = None) -> dict[str, int]:
    """Bind every section by its own column line, detect types and append each table.

    Returns rows appended per table.  With ``load_id`` each table's rows land
    in their own load folder, so a stopped load leaves nothing behind.  With
    ``detect_types=False`` every column is appended as the bound text, which
    suits loads that see one file at a time and cannot know later values.
    Columns whose names differ only in case are one column.  ``sections`` are those of ``lines`` in any case, if the
    caller has them.
    """
    sections = sections or dynamic_sections(lines, block_lines, any_case=True)
    records = dynamic_records(lines, block_lines, sections=sections).select("table_name", "feed_file", "line_no",
                                                                            "record")
    staged_path = _stage(records, store, "table_name")
    staged = spark.read.schema(records.schema).parquet(staged_path)
    present = {r["table_name"] for r in staged.select("table_name").distinct().collect()}
    types = {(r["table_name"], r["column_name"]): r["detected_type"]
             for r in infer_column_types(staged).collect()} if detect_types else {}
    columns = ordered_columns(table_columns(sections[0]))
    tables = {}
    for table in sorted(present):
        rec = staged.where(F.col("table_name") == table)
        tables[table] = rec.select(*[cast_detected(F.col("record").getItem(key), types.get((table, key), "string")).alias(name)
                                     for key, name in names_by_key(columns[table]).items()])
    appended = sink_route_tables(tables, store, "append", load_id)
    _drop_staged(spark, staged_path)
    return appended


def dynamic_feed_load(spark: SparkSession, data_dir: str, files: list[str] | None = None) -> DataFrame:
    """Dynamic append load of the daily exports (all, or ``files``); rows appended per table."""
    appended = load_dynamic_feed(spark, _files(feed_lines(spark, data_dir), files), job_store(spark, data_dir))
    return spark.createDataFrame(sorted(appended.items()), "table_name string, rows_appended bigint")


# ---------------------------------------------------------------------------
# Landing-zone reports


def bronze_lineage(lines: DataFrame, section: str = "TRANSACTIONS") -> DataFrame:
    """Rows of one bronze table as the typed load writes them, each with the file and line it came from."""
    spec = bank_registry()[section]
    rows = typed_kept_rows(lines, {section: spec})
    return typed_table(rows, spec, keep=["feed_file", "line_no"])


def bronze_transactions_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transaction rows with their source file and line, to trace a bad value to its export."""
    return bronze_lineage(feed_lines(spark, data_dir), "TRANSACTIONS")


def feed_file_inventory_of(lines: DataFrame, registry: dict[str, TableSpec] | None = None) -> DataFrame:
    """One row per export file: its date, size, sections and footer health.

    Built from the per-section facts (one row per section) and a line count
    per file, both small aggregations.
    """
    registry = registry or bank_registry()
    sections = keep_last_section(feed_sections(lines, "typed"))
    status = (F.when(F.col("footer_count").isNull(), "missing")
              .when(F.col("footer_count") == F.col("data_lines"), "match").otherwise("mismatch"))
    known = F.col("table_name").isin(list(registry))
    per_file = sections.withColumn("_status", status).groupBy("feed_file").agg(
        F.count("*").alias("sections"),
        F.count_if(known).alias("registered_sections"),
        F.sum(F.when(known & F.col("kept"), F.col("data_lines")).otherwise(0)).cast("bigint").alias("rows_loaded"),
        F.count_if(F.col("_status") == "missing").alias("footers_missing"),
        F.count_if(F.col("_status") == "mismatch").alias("footers_mismatched"),
        F.array_sort(F.collect_set(F.when(~known, F.col("table_name")))).alias("unregistered_tables"),
    )
    sizes = lines.groupBy("feed_file").agg(F.count("*").alias("lines"))
    return sizes.join(per_file, "feed_file", "left").select(
        "feed_file", feed_date(F.col("feed_file")).alias("feed_date"), "lines",
        F.coalesce("sections", F.lit(0)).cast("bigint").alias("sections"),
        F.coalesce("registered_sections", F.lit(0)).cast("bigint").alias("registered_sections"),
        F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.coalesce("footers_missing", F.lit(0)).cast("bigint").alias("footers_missing"),
        F.coalesce("footers_mismatched", F.lit(0)).cast("bigint").alias("footers_mismatched"),
        F.coalesce("unregistered_tables", F.array().cast("array<string>")).alias("unregistered_tables"),
    )


def feed_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: date, lines, sections, rows the typed load keeps, and footer problems."""
    return feed_file_inventory_of(feed_lines(spark, data_dir))
