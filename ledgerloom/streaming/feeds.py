"""Ingest export files as they land, exactly once per file, recoverable from a checkpoint.

A file stream source remembers in its checkpoint which files it has handed
out, so a restart never reads a file twice.  Each micro-batch numbers its
lines, splits them with the dynamic rules and appends every table, as bound
text, under a load folder named after the batch; a batch replayed after a
failure finds its load folders in place and writes nothing again.  Types are
left to the batch load, which sees all values of a column at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.time import parse_timestamp, utc_date
from ledgerloom.operators.lineage import stored
from ledgerloom.plans.changes import field
from ledgerloom.plans.loads import dynamic_records, dynamic_sections, load_dynamic_feed
from ledgerloom.sources.feed import feed_date, number_lines
from ledgerloom.sources.sinks import Store, scan_table, sink_append

INGEST_LOG = "_ingest_log"


def feed_file_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of export files arriving under ``source`` (a folder or glob), with their split."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(source).select(
        "value", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_split"))


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def batch_lines(spark: SparkSession, df: DataFrame, name_from: str) -> DataFrame:
    """The numbered lines of a micro-batch, stored once and read by the caller's session.

    Later steps read the lines several times, and a stream's own session doesn't fit their shuffles to the size of the data.
    """
    return stored(number_lines(df, name_from), reader=spark)


def ingest_feed_files(spark: SparkSession, source: str, name_from: str, store: Store, checkpoint: str,
                      files_per_batch: int | None = None) -> None:
    """Append every newly landed export file to its tables, then stop when caught up."""

    def batch(df: DataFrame, batch_id: int) -> None:
        lines = batch_lines(spark, df, name_from)
        load = f"batch-{batch_id:08d}"
        sections = dynamic_sections(lines, any_case=True)
        load_dynamic_feed(spark, lines, store, load_id=load, detect_types=False, sections=sections)
        counts = dynamic_records(lines, sections=sections).groupBy("table_name", "feed_file").agg(F.count("*").alias("rows"))
        sink_append(counts, store, INGEST_LOG, partition=load)

    _run(feed_file_stream(spark, source, files_per_batch).writeStream.foreachBatch(batch), checkpoint)


def ingested_rows(spark: SparkSession, store: Store) -> DataFrame:
    """Rows appended per table and file over all loads so far."""
    log = scan_table(spark, store, INGEST_LOG)
    return log.groupBy("table_name", "feed_file").agg(F.sum("rows").cast("bigint").alias("rows"))


def typed_transaction_lines(lines: DataFrame) -> DataFrame:
    """Every transaction line bound by name and typed; re-sent copies are kept."""
    rec = dynamic_records(lines).where(F.col("table_name") == "transactions")
    r = F.col("record")
    typed = rec.select(
        "feed_file", "line_no", feed_date(F.col("feed_file")).alias("feed_date"),
        *[field(r, c).alias(c) for c in ("TransactionID", "AccountID", "TransactionTypeID", "TransactionDateTime",
                                         "Amount", "Currency", "Channel", "MerchantCategory", "Description",
                                         "BalanceAfter", "EmployeeID")],
    )
    return typed.select(
        "feed_file", "line_no", "feed_date",
        F.col("TransactionID").try_cast("bigint").alias("TransactionID"),
        F.col("AccountID").try_cast("bigint").alias("AccountID"),
        F.col("TransactionTypeID").try_cast("bigint").alias("TransactionTypeID"),
        parse_timestamp(F.col("TransactionDateTime")).alias("TransactionDateTime"),
        F.col("Amount").try_cast("decimal(18,2)").alias("Amount"),
        "Currency", "Channel", "MerchantCategory", "Description",
        F.col("BalanceAfter").try_cast("decimal(18,2)").alias("BalanceAfter"),
        F.col("EmployeeID").try_cast("bigint").alias("EmployeeID"),
    ).where(F.col("TransactionID").isNotNull())


def split_late_transactions(typed: DataFrame, late_after_days: int = 2) -> tuple[DataFrame, DataFrame]:
    """(on-time, late): late lines are dated more than ``late_after_days`` before their file."""
    days_late = F.datediff(F.col("feed_date"), utc_date(F.col("TransactionDateTime")))
    marked = typed.withColumn("days_late", days_late.cast("int"))
    late = F.col("days_late").isNotNull() & (F.col("days_late") > late_after_days)
    return marked.where(~late).drop("days_late"), marked.where(late)


def ingest_with_late_split(spark: SparkSession, source: str, name_from: str, store: Store, checkpoint: str,
                           files_per_batch: int | None = None) -> None:
    """Append on-time transaction lines to ``transactions`` and divert late ones to ``late_transactions``."""

    def batch(df: DataFrame, batch_id: int) -> None:
        load = f"batch-{batch_id:08d}"
        typed = stored(typed_transaction_lines(batch_lines(spark, df, name_from)))
        on_time, late = split_late_transactions(typed)
        sink_append(on_time, store, "transactions", partition=load)
        sink_append(late.select("feed_file", "line_no", "TransactionID", "TransactionDateTime", "feed_date",
                                "days_late"), store, "late_transactions", partition=load)

    _run(feed_file_stream(spark, source, files_per_batch).writeStream.foreachBatch(batch), checkpoint)
