"""Change capture against a brute-force replay of the daily exports."""

import datetime as dt
import re
from collections import defaultdict

import pytest

from ledgerloom.plans import changes
from ledgerloom.registry import bank_registry
from tests import feed_walker as walk
from tests.compare import norm
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def _int(v):
    if v is None:
        return None
    v = v.strip()
    return int(v) if re.fullmatch(r"[+-]?\d+", v) and -2 ** 63 <= int(v) < 2 ** 63 else None


def snapshots(data_dir, table, key):
    cols = bank_registry()[table.upper()].columns
    _, records = walk.dynamic_walk(walk.load_lines(data_dir))
    best = {}
    for r in records:
        if r["table_name"] != table:
            continue
        vals = {c: (r["record"].get(c) or "").strip() or None for c in cols}
        k = _int(vals[key])
        if k is None:
            continue
        day = dt.date.fromisoformat(re.search(r"\d{4}-\d{2}-\d{2}", r["feed_file"]).group(0))
        pos = (r["feed_file"], r["line_no"])
        if (day, k) not in best or best[(day, k)][0] < pos:
            best[(day, k)] = (pos, tuple(vals[c] for c in cols if c != key))
    snaps = defaultdict(dict)
    for (day, k), (_, vals) in best.items():
        snaps[day][k] = vals
    return snaps, [c for c in cols if c != key]


def brute_diff(snaps, others):
    days = sorted(snaps)
    out = {}
    for prev, day in zip(days, days[1:]):
        for k in set(snaps[day]) | set(snaps[prev]):
            a, b = snaps[day].get(k), snaps[prev].get(k)
            if b is None:
                out[(day, k)] = ("new", [])
            elif a is None:
                out[(day, k)] = ("absent", [])
            else:
                diff = [c for c, x, y in zip(others, a, b) if x != y]
                out[(day, k)] = ("changed" if diff else "unchanged", diff)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("table,key,job", [("accounts", "AccountID", changes.accounts_day_diff),
                                           ("customers", "CustomerID", changes.customers_day_diff)])
def test_day_diff(spark, folder, table, key, job):
    d = f"{data_root()}/{folder}"
    snaps, others = snapshots(d, table, key)
    got = {(r["feed_date"], r[key]): (r["change"], list(r["changed_columns"])) for r in job(spark, d).collect()}
    assert got == brute_diff(snaps, others)


def brute_history(snaps):
    out = {}
    per_key = defaultdict(list)
    for day in sorted(snaps):
        for k, vals in snaps[day].items():
            per_key[k].append((day, vals))
    for k, seq in per_key.items():
        versions = []
        for day, vals in seq:
            if not versions or versions[-1][1] != vals:
                versions.append((day, vals))
        for i, (day, vals) in enumerate(versions):
            nxt = versions[i + 1][0] if i + 1 < len(versions) else None
            out[(k, i + 1)] = (day, nxt, nxt is None, vals)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_customers_history(spark, folder):
    d = f"{data_root()}/{folder}"
    snaps, others = snapshots(d, "customers", "CustomerID")
    got = {(r["CustomerID"], r["version"]): (r["valid_from"], r["valid_to"], r["is_current"],
                                            tuple(r[c] for c in others))
           for r in changes.customers_history(spark, d).collect()}
    assert got == brute_history(snaps)


@pytest.mark.parametrize("folder", FOLDERS)
def test_accounts_history_and_upsert(spark, folder):
    d = f"{data_root()}/{folder}"
    snaps, others = snapshots(d, "accounts", "AccountID")
    hist = brute_history(snaps)
    got = {(r["AccountID"], r["version"]): (r["valid_from"], r["valid_to"], r["Status"], r["CloseDate"])
           for r in changes.accounts_history(spark, d).collect()}
    si, ci = others.index("Status"), others.index("CloseDate")
    assert got == {k: (v[0], v[1], v[3][si], v[3][ci]) for k, v in hist.items()}
    latest, first, last = {}, {}, {}
    for day in sorted(snaps):
        for k, vals in snaps[day].items():
            latest[k] = vals
            first.setdefault(k, day)
            last[k] = day
    schema = [(f.name, f.dataType.simpleString()) for f in bank_registry()["ACCOUNTS"].schema.fields if f.name != "AccountID"]
    want = {k: tuple(norm(walk.cast_text(v, t) if t != "string" else v) for v, (_, t) in zip(vals, schema))
            + (norm(first[k]), norm(last[k])) for k, vals in latest.items()}
    for _ in range(2):  # applying the same days again changes nothing
        rows = changes.accounts_current_upsert(spark, d).collect()
        got = {r["AccountID"]: tuple(norm(r[c]) for c, _ in schema) + (norm(r["first_seen"]), norm(r["last_seen"]))
               for r in rows}
        assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_first_seen_transactions(spark, folder):
    d = f"{data_root()}/{folder}"
    _, records = walk.dynamic_walk(walk.load_lines(d))
    first, copies = {}, defaultdict(int)
    for r in records:
        if r["table_name"] != "transactions":
            continue
        rec = {k: (v or "").strip() or None for k, v in r["record"].items()}
        tid = _int(rec.get("TransactionID"))
        if tid is None:
            continue
        day = dt.date.fromisoformat(re.search(r"\d{4}-\d{2}-\d{2}", r["feed_file"]).group(0))
        copies[tid] += 1
        pos = (day, r["feed_file"], r["line_no"])
        if tid not in first or pos < first[tid][0]:
            first[tid] = (pos, rec)
    want = {}
    for tid, (pos, rec) in first.items():
        ts = walk.cast_text(rec.get("TransactionDateTime"), "timestamp")
        late = (pos[0] - ts.date()).days - 1 if ts else None
        want[tid] = (_int(rec.get("AccountID")), norm(ts), norm(walk.cast_text(rec.get("Amount"), "decimal(18,2)")),
                     pos[0], copies[tid], late)
    got = {r["TransactionID"]: (r["AccountID"], norm(r["TransactionDateTime"]), norm(r["Amount"]),
                                r["first_feed_date"], r["copies"], r["late_days"])
           for r in changes.feed_transactions_first_seen(spark, d).collect()}
    assert got == want


def test_merge_current_day_by_day_equals_all_at_once(spark):
    # Made-up account days: key 1 changes, key 2 vanishes and returns, key 3 is new on day 3.
    import datetime as _dt
    d1, d2, d3 = _dt.date(2026, 6, 1), _dt.date(2026, 6, 2), _dt.date(2026, 6, 3)
    rows = [(d1, 1, "a"), (d1, 2, "b"), (d2, 1, "a2"), (d3, 1, "a3"), (d3, 2, "b2"), (d3, 3, "c")]
    days = spark.createDataFrame(rows, "feed_date date, k long, v string")
    empty = spark.createDataFrame([], "k long, v string, first_seen date, last_seen date")
    at_once = changes.merge_current(empty, days, "k", ["k", "v"])
    step = empty
    for d in (d1, d2, d3, d2):
        step = changes.merge_current(step, days.where(days.feed_date == d), "k", ["k", "v"])
        step = spark.createDataFrame(step.collect(), step.schema)
    assert sorted(map(tuple, step.collect())) == sorted(map(tuple, at_once.collect())) == [
        (1, "a3", d1, d3), (2, "b2", d1, d3), (3, "c", d3, d3)]


def test_history_merged_day_by_day_equals_full_history(spark):
    # Made-up snapshots: key 1 changes twice and returns to an old value, key 2 skips a day, key 3 is new.
    import datetime as _dt
    days = [_dt.date(2026, 6, d) for d in (1, 2, 3, 4)]
    rows = [(days[0], 1, "a"), (days[0], 2, "x"), (days[1], 1, "b"), (days[2], 1, "a"), (days[2], 3, "n"),
            (days[3], 1, "a"), (days[3], 2, "y")]
    snaps = spark.createDataFrame(rows, "feed_date date, k long, v string")
    full = changes.version_history(snaps, "k", ["k", "v"]).select("k", "version", "valid_from", "valid_to",
                                                                  "is_current", "v")
    hist = spark.createDataFrame([], full.schema)
    for d in days + [days[3]]:
        hist = changes.merge_history(hist, snaps.where(snaps.feed_date == d), "k", ["k", "v"]).select(*full.columns)
        hist = spark.createDataFrame(hist.collect(), full.schema)
    assert sorted(map(tuple, hist.collect())) == sorted(map(tuple, full.collect()))
