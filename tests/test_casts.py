"""Casts from export text, in both error modes, and time handling independent of the session zone."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.casts import conform_to_schema
from ledgerloom.functions.time import parse_timestamp, utc_date, utc_month

SCHEMA = T.StructType([
    T.StructField("i", T.IntegerType()), T.StructField("d", T.DecimalType(18, 2)),
    T.StructField("t", T.TimestampType()), T.StructField("s", T.StringType()),
])

GOOD = [
    ("i", " 12 ", 12),
    ("d", "1.005", decimal.Decimal("1.01")),
    ("d", "-1.005", decimal.Decimal("-1.01")),
    ("d", "1e3", decimal.Decimal("1000.00")),
    ("t", "1950-03-01", dt.datetime(1950, 3, 1)),
    ("t", "2020-01-02T03:04:05+01:00", dt.datetime(2020, 1, 2, 2, 4, 5)),
    ("t", "2020-01-02 03:04:05", dt.datetime(2020, 1, 2, 3, 4, 5)),
    ("t", "2020", dt.datetime(2020, 1, 1)),
    ("s", "  kept as sent ", "  kept as sent "),
    ("s", "   ", None),
    ("i", "", None),
]
BAD = [("i", "abc"), ("i", "1.5"), ("i", "2147483648"), ("d", "1,000.00"), ("d", "12345678901234567"),
       ("t", "02/01/2020"), ("t", "2021-02-30")]


def _frame(spark, column, value):
    row = {f.name: None for f in SCHEMA.fields}
    row[column] = value
    return spark.createDataFrame([tuple(row[f.name] for f in SCHEMA.fields)],
                                 ", ".join(f"{f.name} string" for f in SCHEMA.fields))


@pytest.mark.parametrize("column,value,want", GOOD)
def test_good_values(spark, column, value, want):
    for mode in ("null", "fail"):
        got = conform_to_schema(_frame(spark, column, value), SCHEMA, mode).collect()[0][column]
        assert got == want


@pytest.mark.parametrize("column,value", BAD)
def test_bad_values(spark, column, value):
    assert conform_to_schema(_frame(spark, column, value), SCHEMA, "null").collect()[0][column] is None
    with pytest.raises(Exception, match=f"does not fit column {column}"):
        conform_to_schema(_frame(spark, column, value), SCHEMA, "fail").collect()


def test_time_helpers_ignore_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([("2026-06-30 23:30:00", "2026-06-01")], "a string, b string")
            r = df.select(
                F.unix_micros(parse_timestamp(F.col("a"))).alias("a"),
                F.unix_micros(parse_timestamp(F.col("b"))).alias("b"),
                utc_date(parse_timestamp(F.col("a"))).alias("day"),
                utc_month(parse_timestamp(F.col("a"))).alias("month"),
            ).collect()[0]
            assert r["a"] == int(dt.datetime(2026, 6, 30, 23, 30, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
            assert r["b"] == int(dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
            assert (r["day"], r["month"]) == (dt.date(2026, 6, 30), dt.date(2026, 6, 1))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
