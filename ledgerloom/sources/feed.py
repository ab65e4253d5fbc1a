"""Read export feeds: as text files split across tasks, or as a stored line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.text import drop_trailing_cr
from ledgerloom.operators.sizing import broadcast_if_small, materialize_small

FEED_COLUMNS = ("feed_file", "line_no", "line")


def read_feed_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored feed: one row per line with ``feed_file, line_no, line``."""
    return spark.read.parquet(path).select(*FEED_COLUMNS)


def scan_feed_lines(spark: SparkSession, paths: str | list[str], name_from: str | None = None) -> DataFrame:
    """Read export text files in parallel and recover each line's 1-based position.

    ``feed_file`` is the path relative to ``name_from`` when given (so a
    landing folder does not appear in the name), else the full path.  The
    reader removes the line feed, a trailing CR and a byte-order mark at the
    start of a file; folders are read recursively.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
    return number_lines(with_split_columns(reader.text(paths)), name_from)


def with_split_columns(text: DataFrame) -> DataFrame:
    """Keep a text frame's line with the file path and split start it was read from."""
    return text.select(
        "value",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
    )


def number_lines(raw: DataFrame, name_from: str | None = None) -> DataFrame:
    """Give each line of ``(value, _path, _split)`` rows its 1-based position in its file.

    Spark splits large files across tasks and packs small splits together, so
    row ids alone do not follow file order.  Within one split, however,
    ``monotonically_increasing_id`` is consecutive in line order.  A small
    per-split table (file, split start, first id, line count) with a running
    sum over the splits of each file gives every split its line offset; it is
    joined back on ``(file, split start)``, by broadcast where its measured size allows.  No window spans a whole file and no
    line passes through the driver.  Row ids are recomputed identically if a
    task is retried, since the file splits do not change.
    """
    ided = raw.withColumn("_id", F.monotonically_increasing_id())
    splits = ided.groupBy("_path", "_split").agg(F.min("_id").alias("_first_id"), F.count("*").alias("_n"))
    by_file = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_path", "_split", "_first_id",
        F.coalesce(F.sum("_n").over(by_file), F.lit(0)).alias("_offset"),
    )
    numbered = ided.join(broadcast_if_small(*materialize_small(offsets)), ["_path", "_split"]).select(
        "_path",
        (F.col("_offset") + F.col("_id") - F.col("_first_id") + 1).alias("line_no"),
        drop_trailing_cr(F.col("value")).alias("line"),
    )
    path = F.regexp_replace(F.col("_path"), r"^file:(//)?", "")
    if name_from is not None:
        root = name_from.replace("file://", "").replace("file:", "").rstrip("/") + "/"
        name = F.when(path.startswith(root), F.substring(path, len(root) + 1, 1 << 30)).otherwise(path)
    else:
        name = F.col("_path")
    return numbered.select(name.alias("feed_file"), "line_no", "line")


def feed_date(feed_file) -> "F.Column":
    """The ``yyyy-MM-dd`` date found in a feed file's path."""
    return F.to_date(F.regexp_extract(feed_file, r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
