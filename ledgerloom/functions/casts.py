"""Casts from export text to declared types, and strict value-shape tests.

``conform_to_schema`` turns a frame of text columns into the declared schema in
one projection: blank or all-space text becomes NULL, numbers and timestamps
are cast after trimming, text is kept as sent.  A value that fails its cast is
NULL under ``on_error="null"``; under ``on_error="fail"`` the job stops with
the column and value in the message.  Both modes are built on ``try_cast`` so
the session's ANSI setting never changes the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.time import parse_timestamp

ON_ERROR_MODES = ("null", "fail")


def blank_to_null(c: Column) -> Column:
    """Empty or all-space text becomes NULL; other text is kept untrimmed.

    Only the space character counts as blank here, so a tab is a value.
    """
    return F.when(F.trim(c) == "", F.lit(None)).otherwise(c)


def _guard(raw: Column, typed: Column, name: str, on_error: str) -> Column:
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, got {on_error!r}")
    if on_error == "null":
        return typed
    failed = raw.isNotNull() & typed.isNull()
    message = F.concat(F.lit(f"value does not fit column {name}: "), raw)
    return F.when(failed, F.raise_error(message)).otherwise(typed)


def cast_integer(c: Column, data_type: T.DataType = T.LongType(), on_error: str = "null",
                 name: str = "value") -> Column:
    raw = blank_to_null(c)
    return _guard(raw, raw.try_cast(data_type), name, on_error)


def cast_decimal(c: Column, data_type: T.DecimalType, on_error: str = "null",
                 name: str = "value") -> Column:
    """Text to decimal, rounding half away from zero to the declared scale."""
    raw = blank_to_null(c)
    return _guard(raw, raw.try_cast(data_type), name, on_error)


def cast_timestamp(c: Column, on_error: str = "null", name: str = "value") -> Column:
    raw = blank_to_null(c)
    return _guard(raw, parse_timestamp(raw), name, on_error)


def cast_to(c: Column, data_type: T.DataType, on_error: str = "null", name: str = "value") -> Column:
    """Cast export text to one declared type; any other declared type stays text."""
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return cast_integer(c, data_type, on_error, name)
    if isinstance(data_type, T.DecimalType):
        return cast_decimal(c, data_type, on_error, name)
    if isinstance(data_type, T.TimestampType):
        return cast_timestamp(c, on_error, name)
    return blank_to_null(c).cast("string")


def conform_to_schema(df: DataFrame, schema: T.StructType, on_error: str = "null") -> DataFrame:
    """Project text columns named like ``schema`` onto it, in its order and types."""
    return df.select(*[
        cast_to(F.col(f.name), f.dataType, on_error, f.name).alias(f.name) for f in schema.fields
    ])


def cast_fails(c: Column, data_type: T.DataType) -> Column:
    """True where a non-blank value gives NULL under its declared cast."""
    raw = blank_to_null(c)
    return raw.isNotNull() & cast_to(c, data_type).isNull()


# Shapes used to detect a column type from text, tried in this order.
BOOLEAN_RE = r"(?i)^(true|false)$"
BIGINT_RE = r"^-?(0|[1-9][0-9]*)$"
DOUBLE_RE = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$|^-?(0|[1-9][0-9]*)?\.[0-9]+([eE][+-]?[0-9]+)?$"
DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_RE = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
                r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$")

DETECTED_TYPES = ("boolean", "bigint", "double", "date", "timestamp")


def fits_type(v: Column, type_name: str) -> Column:
    """True when text ``v`` has the strict shape of ``type_name`` and casts to it."""
    if type_name == "boolean":
        return v.rlike(BOOLEAN_RE)
    if type_name == "bigint":
        return v.rlike(BIGINT_RE) & v.try_cast("bigint").isNotNull()
    if type_name == "double":
        return v.rlike(DOUBLE_RE) & v.try_cast("double").isNotNull()
    if type_name == "date":
        return v.rlike(DATE_RE) & F.try_to_date(v, "yyyy-MM-dd").isNotNull()
    if type_name == "timestamp":
        return v.rlike(TIMESTAMP_RE) & parse_timestamp(v).isNotNull()
    raise ValueError(type_name)
