"""Jobs see files that land between two runs, and stored tables survive stops at any step."""

import datetime
import os

from pyspark.sql import functions as F

from ledgerloom.plans import changes, loads
from ledgerloom.plans.approx import transaction_audit_sample_of
from ledgerloom.plans.roundtrip import utc_text
from ledgerloom.sources import sinks
from ledgerloom.sources.commits import load_name

LINES = "feed_file string, line_no bigint, line string"


def export(day, rows):
    """A made-up export of one day with these account rows."""
    text = ["HDR|ACCOUNTS", "AccountID|Status", *rows, f"FTR|RECORDCOUNT|{len(rows)}"]
    return [(f"{day}.txt", i + 1, t) for i, t in enumerate(text)]


def test_second_run_sees_a_file_that_landed_meanwhile(spark, scratch_dir):
    path = f"{scratch_dir}/bank/feed_lines.parquet"
    spark.createDataFrame(export("2026-01-01", ["1|Active"]), LINES).write.parquet(path)
    data_dir = os.path.dirname(path)
    assert loads.named_feed_records(spark, data_dir).count() == 1
    assert {r["feed_date"].day for r in changes.accounts_day_diff(spark, data_dir).collect()} <= {1}
    other = spark.createDataFrame(export("2026-01-02", ["1|Closed", "2|Active"]), LINES)
    other.coalesce(1).write.parquet(f"{scratch_dir}/landed")
    part = next(p for p in os.listdir(f"{scratch_dir}/landed") if p.startswith("part-"))
    os.link(f"{scratch_dir}/landed/{part}", f"{path}/{part}")  # as another process would land it
    assert loads.named_feed_records(spark, data_dir).count() == 3
    assert {r["feed_date"].day for r in changes.accounts_day_diff(spark, data_dir).collect()} >= {2}


def test_replacement_stopped_between_renames_is_finished_by_the_next_access(spark, scratch_dir, monkeypatch):
    store = sinks.Store(scratch_dir)
    sinks.sink_overwrite(spark.range(3), store, "t")
    finish = sinks._finish_replacement
    calls = []

    def stops(*args):
        calls.append(args)
        if len(calls) == 2:
            raise InterruptedError("stopped")
        finish(*args)

    monkeypatch.setattr(sinks, "_finish_replacement", stops)
    try:
        sinks.sink_overwrite(spark.range(5), store, "t")
    except InterruptedError:
        pass
    monkeypatch.undo()
    fs, table = sinks._fs(spark, store.path("t"))
    fs.rename(table, sinks._fs(spark, f"{scratch_dir}/aside")[1])  # the stop came after the old version had moved
    assert sinks.table_exists(spark, store, "t")
    assert sinks.scan_table(spark, store, "t").count() == 5


def test_history_is_the_same_when_days_are_applied_again(spark):
    day = lambda n: datetime.date(2026, 1, n)
    snaps = spark.createDataFrame([(day(1), 1, "a"), (day(2), 1, "b"), (day(3), 1, "a"), (day(1), 2, "x")],
                                  "feed_date date, k bigint, v string")
    empty = spark.createDataFrame([], "k bigint, version int, valid_from date, valid_to date, is_current boolean, v string")
    once = changes.merge_history(empty, snaps, "k", ["k", "v"])
    again = changes.merge_history(once, snaps, "k", ["k", "v"])
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    assert once.count() == 4


def test_field_count_follows_the_quote_rules(spark):
    lines = {'a|5" pipe|6" pipe|d': 4, '"a|b"|c': 2, '"say ""x|y"""|c': 2, '"' + "q" * 50_000 + '|x"|c': 2, "": 1}
    rows = spark.createDataFrame(list(lines.items()), "line string, n int")
    assert rows.where(loads._field_count(F.col("line")) != F.col("n")).count() == 0


def test_audit_sample_does_not_depend_on_file_splits(spark, scratch_dir):
    rows = spark.range(20_000).select(F.col("id").alias("TransactionID"), F.lit(1).alias("AccountID"), F.lit("ATM").alias(
        "Channel"), F.lit(1).alias("Amount"), F.lit(None).cast("timestamp").alias("TransactionDateTime"))
    rows.coalesce(2).write.option("parquet.block.size", 20_000).parquet(f"{scratch_dir}/t")
    drawn = []
    for size in ("128m", "16k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        drawn.append({r[0] for r in transaction_audit_sample_of(spark.read.parquet(f"{scratch_dir}/t")).collect()})
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert drawn[0] == drawn[1] and 100 < len(drawn[0]) < 300


def test_load_keys_differ_and_times_are_utc(spark):
    assert load_name([], ["a/2026.txt"]) != load_name([], ["a_2026.txt"])
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = spark.range(1).select(utc_text(F.timestamp_micros(F.lit(1_772_953_200_000_001)))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == "2026-03-08 07:00:00.000001"


def test_load_of_plain_text_detects_no_types(spark, scratch_dir, monkeypatch):
    def detect(*args):
        raise AssertionError("types were detected")

    monkeypatch.setattr(loads, "infer_column_types", detect)
    lines = spark.createDataFrame(export("2026-01-01", ["1|Active", "2|"]), LINES)
    store = sinks.Store(scratch_dir)
    assert loads.load_dynamic_feed(spark, lines, store, load_id="a", detect_types=False) == {"accounts": 2}
    assert sorted(tuple(r)[:2] for r in sinks.scan_table(spark, store, "accounts").collect()) == [("1", "Active"), ("2", "")]
