"""The distributed feed splitter agrees with a serial walk of every file."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.sections import feed_sections
from ledgerloom.plans import loads
from ledgerloom.plans.common import feed_lines
from ledgerloom.registry import BANK_SCHEMAS, bank_registry
from tests import feed_walker as walk
from tests.compare import norm
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def rows(df, cols):
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


def dict_rows(dicts, cols):
    return Counter(tuple(norm(d[c]) for c in cols) for d in dicts)


@pytest.mark.parametrize("folder", FOLDERS)
def test_tagged_data_lines(spark, folder):
    d = f"{data_root()}/{folder}"
    _, want = walk.typed_walk(walk.load_lines(d))
    cols = ["feed_file", "line_no", "hdr_line", "table_name", "line"]
    assert rows(loads.tagged_data_lines(spark, d), cols) == dict_rows(want, cols)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("dialect", ["typed", "dynamic"])
def test_feed_sections(spark, folder, dialect):
    d = f"{data_root()}/{folder}"
    files = walk.load_lines(d)
    want, _ = walk.typed_walk(files) if dialect == "typed" else walk.dynamic_walk(files)
    got = loads.feed_sections_report(spark, d).where(F.col("dialect") == dialect)
    cols = ["feed_file", "hdr_line", "end_line", "table_name", "column_line", "columns", "footer_count"]
    assert rows(got, cols) == dict_rows(want, cols)


@pytest.mark.parametrize("folder", FOLDERS)
def test_footer_audit_and_last_sections(spark, folder):
    d = f"{data_root()}/{folder}"
    sections, _ = walk.typed_walk(walk.load_lines(d))
    last = {}
    for s in sections:
        last[(s["feed_file"], s["table_name"])] = s["hdr_line"]
    for s in sections:
        s["kept"] = last[(s["feed_file"], s["table_name"])] == s["hdr_line"]
        s["status"] = ("missing" if s["footer_count"] is None
                       else "match" if s["footer_count"] == s["data_lines"] else "mismatch")
    cols = ["feed_file", "table_name", "hdr_line", "data_lines", "kept"]
    assert rows(loads.last_section_per_table(spark, d), cols) == dict_rows(sections, cols)
    cols = ["feed_file", "hdr_line", "table_name", "data_lines", "footer_count", "status"]
    assert rows(loads.footer_audit(spark, d), cols) == dict_rows(sections, cols)


def _schema(section):
    return [(f.name, f.dataType.simpleString()) for f in bank_registry()[section].schema.fields]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("section,job", [
    ("ACCOUNTS", loads.typed_accounts_from_feed),
    ("CUSTOMERS", loads.typed_customers_from_feed),
    ("TRANSACTIONS", loads.typed_transactions_from_feed),
])
def test_typed_rows(spark, folder, section, job):
    d = f"{data_root()}/{folder}"
    want = Counter(tuple(norm(v) for v in r) for r in walk.typed_rows(walk.load_lines(d), section, _schema(section)))
    got = Counter(tuple(norm(v) for v in r) for r in job(spark, d).collect())
    missing = list((want - got).elements())[:3]
    extra = list((got - want).elements())[:3]
    assert got == want, f"missing {missing} extra {extra}"


@pytest.mark.parametrize("folder", FOLDERS)
def test_typed_load_counts_and_summary(spark, folder):
    d = f"{data_root()}/{folder}"
    kept = walk.typed_kept(walk.load_lines(d), set(BANK_SCHEMAS))
    counts = Counter("bronze_" + k["table_name"].lower() for k in kept)
    got = {r["target_table"]: r["rows_written"] for r in loads.typed_feed_load(spark, d).collect()}
    assert got == dict(counts)
    firsts = {}
    for k in sorted(kept, key=lambda k: (k["feed_file"], k["line_no"])):
        firsts.setdefault("bronze_" + k["table_name"].lower(), []).append(k["line"])
    summary = {r["target_table"]: (r["row_count"], list(r["first_rows"])) for r in loads.load_summary(spark, d).collect()}
    assert summary == {t: (counts[t], v[:5]) for t, v in firsts.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_named_records(spark, folder):
    d = f"{data_root()}/{folder}"
    _, want = walk.dynamic_walk(walk.load_lines(d))
    cols = ["feed_file", "line_no", "table_name", "record"]
    assert rows(loads.named_feed_records(spark, d), cols) == dict_rows(want, cols)


def test_block_size_and_join_strategy_do_not_change_sections(spark):
    d = f"{data_root()}/sf0.01"
    lines = feed_lines(spark, d)
    cols = ["feed_file", "hdr_line", "end_line", "table_name", "column_line", "columns", "footer_count", "data_end"]
    for dialect in ("typed", "dynamic"):
        base = rows(feed_sections(lines, dialect), cols)
        assert rows(feed_sections(lines, dialect, block_lines=7), cols) == base
        assert rows(feed_sections(lines, dialect, block_lines=5, broadcast_limit=0), cols) == base
    base = rows(loads.typed_kept_rows(lines), ["feed_file", "line_no", "section", "line"])
    small = loads.typed_kept_rows(lines, block_lines=3)
    assert rows(small, ["feed_file", "line_no", "section", "line"]) == base


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_rejected_rows(spark, folder):
    d = f"{data_root()}/{folder}"
    want = Counter()
    for k in walk.typed_kept(walk.load_lines(d), set(BANK_SCHEMAS)):
        schema = _schema(k["table_name"])
        fields = walk.csv_fields(k["line"])
        target = "bronze_" + k["table_name"].lower()
        for v, (name, t) in zip(fields, schema):
            if t != "string" and v is not None and v.strip(" ") != "" and walk.cast_text(v, t) is None:
                want[(k["feed_file"], k["line_no"], target, name, v, "cast")] += 1
        if len(fields) != len(schema):
            reason = "short" if len(fields) < len(schema) else "long"
            want[(k["feed_file"], k["line_no"], target, None, None, reason)] += 1
    got = Counter(tuple(r) for r in loads.rejected_rows_of(loads.typed_kept_rows(feed_lines(spark, d))).collect())
    assert got == want


def _fits(v, t):
    import re as _re
    if t == "boolean":
        return v.lower() in ("true", "false")
    if t == "bigint":
        return bool(_re.fullmatch(r"-?(0|[1-9][0-9]*)", v)) and -2 ** 63 <= int(v) < 2 ** 63
    if t == "double":
        return bool(_re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|-?(0|[1-9][0-9]*)?\.[0-9]+([eE][+-]?[0-9]+)?", v))
    if t == "date":
        try:
            import datetime as _dt
            _dt.date.fromisoformat(v)
            return bool(_re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v))
        except ValueError:
            return False
    if t == "timestamp":
        return bool(_re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
                                  r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?", v)) and walk.cast_text(v, "timestamp") is not None
    raise ValueError(t)


@pytest.mark.parametrize("folder", FOLDERS)
def test_detected_column_types(spark, folder):
    d = f"{data_root()}/{folder}"
    _, records = walk.dynamic_walk(walk.load_lines(d))
    values = {}
    for r in records:
        for k, v in r["record"].items():
            values.setdefault((r["table_name"], k), []).append(v)
    want = {}
    for key, vs in values.items():
        kept = [v for v in vs if v != ""]
        kind = "string"
        if kept:
            for t in ("boolean", "bigint", "double", "date", "timestamp"):
                if all(_fits(v, t) for v in kept):
                    kind = t
                    break
        want[key] = (kind, len(kept), len(vs) - len(kept))
    got = {(r["table_name"], r["column_name"]): (r["detected_type"], r["non_empty"], r["empty"])
           for r in loads.detected_column_types(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_merged_transaction_sections(spark, folder):
    d = f"{data_root()}/{folder}"
    sections, records = walk.dynamic_walk(walk.load_lines(d))
    names = []
    for s in sorted((s for s in sections if s["table_name"] == "transactions" and s["columns"]),
                    key=lambda s: (s["feed_file"], s["hdr_line"])):
        for c in s["columns"]:
            if c not in names:
                names.append(c)
    df = loads.merged_table_sections(spark, d)
    assert df.columns == ["feed_file", "line_no"] + names
    want = Counter(tuple([r["feed_file"], r["line_no"]] + [r["record"].get(n) for n in names])
                   for r in records if r["table_name"] == "transactions")
    assert Counter(tuple(r) for r in df.collect()) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_column_line_check(spark, folder):
    d = f"{data_root()}/{folder}"
    sections, _ = walk.typed_walk(walk.load_lines(d))
    want = {}
    for s in sections:
        if s["table_name"] not in BANK_SCHEMAS:
            continue
        declared = bank_registry()[s["table_name"]].columns
        got_names = [c.strip(" ") for c in (s["columns"] or [])]
        low, dlow = [c.lower() for c in got_names], [c.lower() for c in declared]
        want[(s["feed_file"], s["hdr_line"])] = (
            low == dlow, [c for c in declared if c.lower() not in low], [c for c in got_names if c.lower() not in dlow],
            low != dlow and sorted(low) == sorted(dlow))
    got = {(r["feed_file"], r["hdr_line"]): (r["matches"], list(r["missing"]), list(r["extra"]), r["moved"])
           for r in loads.column_line_check(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_bronze_lineage(spark, folder):
    d = f"{data_root()}/{folder}"
    files = walk.load_lines(d)
    schema = _schema("TRANSACTIONS")
    want = Counter()
    kept = walk.typed_kept(files, {"TRANSACTIONS"})
    rows = walk.typed_rows(files, "TRANSACTIONS", schema)
    for k, r in zip(kept, rows):
        want[(k["feed_file"], norm(k["line_no"])) + tuple(norm(v) for v in r)] += 1
    got = Counter(tuple(norm(v) for v in r) for r in loads.bronze_transactions_lineage(spark, d).collect())
    assert got == want


def test_typed_load_of_a_file_set(spark):
    d = f"{data_root()}/sf0.01"
    files = walk.load_lines(d)
    one = sorted(files)[0]
    kept = walk.typed_kept({one: files[one]}, set(BANK_SCHEMAS))
    want = Counter("bronze_" + k["table_name"].lower() for k in kept)
    got = {r["target_table"]: r["rows_written"] for r in loads.typed_feed_load(spark, d, files=[one]).collect()}
    assert got == dict(want)
    only_typed = loads.feed_sections_report(spark, d, dialects=("typed",))
    assert {r["dialect"] for r in only_typed.collect()} == {"typed"}
