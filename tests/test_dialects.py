"""Edge cases of the two feed dialects, on tiny made-up feeds.

The registry has one table, T(id bigint, name string).  ``H`` stands for the
two lines ``HDR|T`` and ``id|name``.
"""

import pytest
from pyspark.sql import types as T

from ledgerloom.plans.loads import dynamic_records, load_dynamic_feed, load_typed_feed, typed_kept_rows, typed_table
from ledgerloom.registry import TableSpec
from ledgerloom.sources.sinks import Store, scan_table

SPEC = TableSpec("T", "bronze_t", T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]))
REGISTRY = {"T": SPEC}
H = ["HDR|T", "id|name"]
BOM = "﻿"

CASES = {
    # name: (lines, typed rows, dynamic records as (table, record))
    "R1": (H + ["1| a "], [(1, " a ")], [("t", {"id": "1", "name": " a"})]),
    "R2a": (H + ["1|a", "", "2|b"], [(1, "a"), (2, "b")], [("t", {"id": "1", "name": "a"}), ("t", {"id": "2", "name": "b"})]),
    "R2b": (["HDR|T", "", "id|name", "1|a"], [(None, "name"), (1, "a")], [("t", {"id": "1", "name": "a"})]),
    "R3": (H + ["1|a", "HDR|x-y", "2|b"], [(1, "a")],
           [("t", {"id": "1", "name": "a"}), ("t", {"id": "HDR", "name": "x-y"}), ("t", {"id": "2", "name": "b"})]),
    "R4": (["HDR|t", "id|name", "1|a"], [], [("t", {"id": "1", "name": "a"})]),
    "R5": (H + ["1|a", "FTR|X", "2|b"], [(1, "a"), (2, "b")], [("t", {"id": "1", "name": "a"})]),
    "R6": (["HDR|U", "k", "7"], [], [("u", {"k": "7"})]),
    "R7a": (H + ["1|a"] + H + ["2|b"], [(2, "b")], [("t", {"id": "1", "name": "a"}), ("t", {"id": "2", "name": "b"})]),
    "R7b": (H + ["1|a"] + H, [], [("t", {"id": "1", "name": "a"})]),
    "R8a": (["HDR|T", "name|id", "1|2"], [(1, "2")], [("t", {"name": "1", "id": "2"})]),
    "R8b": (["HDR|T", "id|id", "1|2"], [(1, "2")], [("t", {"id": "2"})]),
    "R9": (H + ['1|"a|b"'], [(1, "a|b")], [("t", {"id": "1", "name": '"a'})]),
    "R10a": (H + ["1|a", "2", "3|c|d"], [(1, "a"), (2, None), (3, "c")],
             [("t", {"id": "1", "name": "a"}), ("t", {"id": "2"}), ("t", {"id": "3", "name": "c"})]),
    "R10b": (H + ["1", "2|b"], [(1, None), (2, "b")], [("t", {"id": "1"}), ("t", {"id": "2", "name": "b"})]),
    "R11": (H + [" |a", "2|"], [(None, "a"), (2, None)], [("t", {"id": "", "name": "a"}), ("t", {"id": "2", "name": ""})]),
    "R12a": (H + ["FTR|X"], [], []),
    "R12b": (H + ["FTR|X", ""], [], []),
    "R14a": ([BOM + "HDR|T", "id|name", "1|a"], [(1, "a")], [("t", {"id": "1", "name": "a"})]),
    "CR": ([x + "\r" for x in H + ["1|a"]], [(1, "a")], [("t", {"id": "1", "name": "a"})]),
    "junk": (["junk"] + H + ["1|a", "FTR|RECORDCOUNT|9"], [(1, "a")], [("t", {"id": "1", "name": "a"})]),
}


def feed(spark, lines, name="f.txt"):
    return spark.createDataFrame([(name, i + 1, s) for i, s in enumerate(lines)], "feed_file string, line_no long, line string")


@pytest.mark.parametrize("case", sorted(CASES))
def test_typed_dialect(spark, case):
    lines, typed, _ = CASES[case]
    rows = typed_table(typed_kept_rows(feed(spark, lines), REGISTRY), SPEC)
    assert sorted(map(tuple, rows.collect()), key=repr) == sorted(typed, key=repr)


@pytest.mark.parametrize("case", sorted(CASES))
def test_dynamic_dialect(spark, case):
    lines, _, dynamic = CASES[case]
    got = [(r["table_name"], dict(r["record"])) for r in dynamic_records(feed(spark, lines)).orderBy("line_no").collect()]
    assert got == dynamic


def test_sections_split_across_files_and_small_blocks(spark):
    # Two made-up files, each with its own sections; tiny blocks force sections across many blocks.
    a = feed(spark, H + [f"{i}|a{i}" for i in range(1, 40)], "a.txt")
    b = feed(spark, ["pre"] + H + [f"{i}|b{i}" for i in range(1, 25)] + ["FTR|RECORDCOUNT|24"] + H + ["99|z"], "b.txt")
    lines = a.unionByName(b)
    rows = typed_table(typed_kept_rows(lines, REGISTRY, block_lines=4), SPEC).collect()
    assert sorted(r["id"] for r in rows) == list(range(1, 40)) + [99]


def test_overwrite_is_repeatable_and_append_duplicates(spark, scratch_dir):
    store = Store(f"{scratch_dir}/store")
    lines = feed(spark, H + ["1|a"])
    for _ in range(2):
        assert load_typed_feed(spark, lines, store, REGISTRY) == {"bronze_t": 1}
    assert scan_table(spark, store, "bronze_t").count() == 1
    for _ in range(2):
        assert load_dynamic_feed(spark, lines, store) == {"t": 1}
    assert scan_table(spark, store, "t").count() == 2


def test_empty_section_keeps_old_rows(spark, scratch_dir):
    store = Store(f"{scratch_dir}/store")
    load_typed_feed(spark, feed(spark, H + ["1|a", "2|b"]), store, REGISTRY)
    assert load_typed_feed(spark, feed(spark, H + ["FTR|RECORDCOUNT|0", ""]), store, REGISTRY) == {}
    assert scan_table(spark, store, "bronze_t").count() == 2


def test_failed_cast_can_stop_the_load(spark):
    rows = typed_kept_rows(feed(spark, H + ["x|a"]), REGISTRY)
    assert typed_table(rows, SPEC, on_error="null").collect()[0]["id"] is None
    with pytest.raises(Exception, match="does not fit column id"):
        typed_table(rows, SPEC, on_error="fail").collect()


@pytest.mark.parametrize("dialect", ["typed", "dynamic"])
def test_step_operators_compose_to_the_same_rows(spark, dialect):
    from ledgerloom.operators.sections import apply_footers, extract_column_headers, tag_sections

    lines = feed(spark, ["junk"] + H + ["1|a", "FTR|X", "2|b", "", "3|c"] + H + ["4|d"], "f.txt")
    _, rows = extract_column_headers(apply_footers(tag_sections(lines, dialect), dialect), dialect)
    got = sorted(r["line"] for r in rows.collect())
    want = ["1|a", "2|b", "3|c", "4|d"] if dialect == "typed" else ["1|a", "4|d"]
    assert got == want


def test_skew_split_join_equals_plain_join(spark):
    from ledgerloom.operators.joins import hot_keys, skew_split_join

    # Made-up rows: key 1 holds half of the large side; keys 7 and None have no partner.
    big = spark.createDataFrame([(i, 1 if i % 2 else i % 50) for i in range(4000)] + [(9999, None), (9998, 7)],
                                "id long, k long")
    small = spark.createDataFrame([(1, "a"), (1, "a2"), (2, "b"), (3, "c"), (None, "n")], "key long, v string")
    hot = hot_keys(big, "k", fraction=0.5)
    assert 1 in hot and len(hot) <= 200
    for how in ("inner", "left", "left_semi", "left_anti"):
        got = sorted(map(repr, skew_split_join(big, small, "k", "key", hot, how).collect()))
        want = sorted(map(repr, big.join(small, big["k"] == small["key"], how).collect()))
        assert got == want, how
