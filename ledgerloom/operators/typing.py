"""Detect a column type from the text values of named records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.casts import DETECTED_TYPES, fits_type
from ledgerloom.functions.time import parse_timestamp


def infer_column_types(records: DataFrame, table_col: str = "table_name",
                       record_col: str = "record") -> DataFrame:
    """One row per ``(table_name, column_name)``: the detected type and value counts.

    Empty values are ignored.  The type is the first of boolean, bigint,
    double, date and timestamp that every remaining value fits; otherwise, or
    when no value remains, string.  A leading ``+`` or a zero before another
    digit is not a number, so account numbers and phone numbers stay text.
    The work is one explode and one aggregation with map-side combining.
    """
    cells = records.select(F.col(table_col).alias("table_name"),
                           F.explode(record_col).alias("column_name", "v"))
    nonempty = F.col("v") != ""
    aggs = [
        F.count_if(nonempty).alias("non_empty"),
        F.count_if(~nonempty).alias("empty"),
    ] + [
        F.bool_and(~nonempty | fits_type(F.col("v"), t)).alias(f"_fits_{t}") for t in DETECTED_TYPES
    ]
    stats = cells.groupBy("table_name", "column_name").agg(*aggs)
    detected: Column = F.lit("string")
    for t in reversed(DETECTED_TYPES):
        detected = F.when(F.col(f"_fits_{t}") & (F.col("non_empty") > 0), F.lit(t)).otherwise(detected)
    return stats.select("table_name", "column_name", detected.alias("detected_type"), "non_empty", "empty")


def cast_detected(value: Column, detected_type: str) -> Column:
    """Cast bound text to a detected type; empty text is NULL except in strings."""
    if detected_type == "string":
        return value
    v = F.when(value != "", value)
    if detected_type == "boolean":
        return F.lower(v) == "true"
    if detected_type in ("bigint", "double"):
        return v.try_cast(detected_type)
    if detected_type == "date":
        return F.try_to_date(v, "yyyy-MM-dd")
    if detected_type == "timestamp":
        return parse_timestamp(v)
    raise ValueError(detected_type)
