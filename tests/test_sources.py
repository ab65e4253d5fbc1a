"""Reading text exports across splits, and the guarantees of the sinks."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.sources.feed import scan_feed_lines
from ledgerloom.sources.sinks import Store, scan_table, sink_append, sink_overwrite


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


# Made-up exports: a byte-order mark, CRLF endings, blank lines, a long file and an empty last line.
FILES = {
    "day1/a.txt": b"\xef\xbb\xbfHDR|T\r\nid|name\r\n1|a\r\n\r\n",
    "day1/b.txt": b"junk\nHDR|T\nid|name\n" + b"".join(b"%d|row %d\n" % (i, i) for i in range(3000)) + b"\n",
    "day2/c.txt": b"HDR|T\nid|name\n7|x",
}


def expected():
    out = set()
    for name, data in FILES.items():
        text = data.decode("utf-8")
        if text.startswith("﻿"):
            text = text[1:]
        lines = text.split("\n")
        if text.endswith("\n"):
            lines = lines[:-1]
        for i, line in enumerate(lines, 1):
            out.add((name, i, line[:-1] if line.endswith("\r") else line))
    return out


@pytest.mark.parametrize("split_bytes", ["128MB", "700"])
def test_scan_feed_lines_recovers_positions(spark, scratch_dir, split_bytes):
    root = os.path.join(scratch_dir, "landing")
    for name, data in FILES.items():
        _write(os.path.join(root, name), data)
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        df = scan_feed_lines(spark, root, name_from=root)
        got = {(r["feed_file"], r["line_no"], r["line"]) for r in df.collect()}
        if split_bytes == "700":
            assert df.rdd.getNumPartitions() > 3
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert got == expected()
    assert df.count() == len(expected())


def test_failed_overwrite_keeps_the_old_table(spark, scratch_dir):
    store = Store(os.path.join(scratch_dir, "store"))
    good = spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string")
    assert sink_overwrite(good, store, "t") == 2
    bad = good.select(F.when(F.col("id") == 2, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("id"))
                      .alias("id"), "name")
    with pytest.raises(Exception):
        sink_overwrite(bad, store, "t")
    assert sorted(r["id"] for r in scan_table(spark, store, "t").collect()) == [1, 2]


def test_append_binds_by_name_and_refuses_new_columns(spark, scratch_dir):
    store = Store(os.path.join(scratch_dir, "store"))
    sink_append(spark.createDataFrame([(1, "a")], "id long, name string"), store, "t")
    sink_append(spark.createDataFrame([("b", 2)], "name string, id long"), store, "t")
    sink_append(spark.createDataFrame([(3,)], "id long"), store, "t")
    rows = sorted((r["id"], r["name"]) for r in scan_table(spark, store, "t").collect())
    assert rows == [(1, "a"), (2, "b"), (3, None)]
    with pytest.raises(ValueError):
        sink_append(spark.createDataFrame([(4, "x")], "id long, extra string"), store, "t")


def test_append_under_a_load_is_written_once(spark, scratch_dir):
    store = Store(os.path.join(scratch_dir, "store"))
    df = spark.createDataFrame([(1, "a")], "id long, name string")
    assert sink_append(df, store, "t", partition="f1") == 1
    assert sink_append(df, store, "t", partition="f1") == -1
    assert sink_append(df, store, "t", partition="f2") == 1
    assert scan_table(spark, store, "t").count() == 2
