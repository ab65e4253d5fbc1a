"""Render stored tables as a multi-table export, and load them back.

``render_feed`` writes tables in the export layout (``HDR``, column line,
rows, ``FTR|RECORDCOUNT|n``, blank line) with line numbers taken from
per-partition offsets, so no global sort or single task is involved.
``feed_round_trip`` renders the accounts, customers and transactions tables,
loads the text back with the typed rules and counts rows that changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.casts import blank_to_null
from ledgerloom.operators.lineage import stored
from ledgerloom.plans.common import read_table
from ledgerloom.plans.loads import typed_kept_rows, typed_table
from ledgerloom.registry import TableSpec, bank_registry


def utc_text(ts: Column) -> Column:
    """A time as UTC text with microseconds, whatever the session's time zone."""
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    plain = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
    text = plain.cast("string")
    return F.rpad(F.when(text.contains("."), text).otherwise(F.concat(text, F.lit("."))), 26, "0")


def render_field(c: Column, data_type: T.DataType) -> Column:
    """One field as export text: NULL is empty, decimals plain, timestamps UTC, risky text quoted."""
    if isinstance(data_type, T.TimestampType):
        text = utc_text(c)
    elif isinstance(data_type, T.StringType):
        needs_quotes = c.contains("|") | c.contains('"') | c.startswith(" ") | c.endswith(" ")
        text = F.when(needs_quotes, F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))) \
            .otherwise(c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def _numbered(rows: DataFrame) -> DataFrame:
    """Consecutive 0-based positions from partition offsets (ids are consecutive within a partition)."""
    ided = rows.withColumn("_id", F.monotonically_increasing_id()).withColumn("_part", F.spark_partition_id())
    parts = ided.groupBy("_part").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    offsets = parts.select("_part", "_first", F.coalesce(
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return ided.join(F.broadcast(offsets), "_part").select(
        "*", (F.col("_off") + F.col("_id") - F.col("_first")).alias("_pos")).drop("_id", "_part", "_first", "_off")


def render_feed(tables: list[tuple[TableSpec, DataFrame]], feed_file: str) -> DataFrame:
    """One export file holding ``tables`` in order: ``feed_file, line_no, line``.

    The per-partition offset table has one row per partition, so the window
    that sums it is tiny.
    """
    out = None
    base = 1
    for spec, df in tables:
        n = df.count()
        body = df.select(F.concat_ws("|", *[render_field(F.col(f.name), f.dataType)
                                            for f in spec.schema.fields]).alias("line"))
        rows = _numbered(body).select((F.col("_pos") + base + 2).alias("line_no"), "line")
        frame = rows.sparkSession.createDataFrame(
            [(base, f"HDR|{spec.section}"), (base + 1, "|".join(spec.columns)),
             (base + 2 + n, f"FTR|RECORDCOUNT|{n}"), (base + 3 + n, "")], "line_no long, line string")
        section = frame.unionByName(rows)
        out = section if out is None else out.unionByName(section)
        base += 4 + n
    return out.select(F.lit(feed_file).alias("feed_file"), "line_no", "line")


def _comparable(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.select(*[
        blank_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in spec.schema.fields])


def round_trip_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows in, rows loaded back and input rows without an equal loaded row, per table."""
    registry = bank_registry()
    specs = [(registry[name], df.select(*registry[name].columns)) for name, df in tables.items()]
    lines = stored(render_feed(specs, "round_trip.txt"))
    kept = stored(typed_kept_rows(lines, {s.section: s for s, _ in specs}), by="section")
    reports = []
    for spec, df in specs:
        counts = compare_rows(_comparable(df, spec), typed_table(kept, spec))
        reports.append((spec.section.lower(), *counts))
    return spark.createDataFrame(reports, "table_name string, rows_in long, rows_out long, rows_differing long")


def compare_rows(source: DataFrame, loaded: DataFrame) -> tuple[int, int, int]:
    """Rows of ``source``, rows of ``loaded``, and rows of ``source`` without an equal one in ``loaded``, in one pass.

    Equal rows are counted on both sides, so repeated rows must come back as often as they went in.
    """
    sides = source.select("*", F.lit(1).alias("_in"), F.lit(0).alias("_out")).unionByName(
        loaded.select("*", F.lit(0).alias("_in"), F.lit(1).alias("_out")))
    equal = sides.groupBy(*source.columns).agg(F.sum("_in").alias("_in"), F.sum("_out").alias("_out"))
    total = equal.agg(F.sum("_in"), F.sum("_out"), F.sum(F.greatest(F.col("_in") - F.col("_out"), F.lit(0)))).first()
    return tuple(int(n or 0) for n in total)


def feed_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts, customers and transactions rendered as an export and loaded back unchanged."""
    return round_trip_report(spark, {name: read_table(spark, data_dir, stored) for name, stored in
                                     (("ACCOUNTS", "accounts"), ("CUSTOMERS", "customers"),
                                      ("TRANSACTIONS", "transactions"))})
