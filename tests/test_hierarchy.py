"""Graph jobs against brute-force walks, union-find and pair matching."""

import datetime as dt
import unicodedata
from collections import Counter, defaultdict

import pandas as pd
import pytest

from ledgerloom.plans import hierarchy
from tests.conftest import data_root


def brute_chains(rows):
    mgr = dict(rows)
    out = {}
    for e in mgr:
        seen, cur, hops = {e}, e, 0
        while True:
            m = mgr[cur]
            if m is None:
                out[e] = (cur, hops, "ok")
                break
            if m not in mgr:
                out[e] = (cur, hops, "broken")
                break
            if m in seen:
                out[e] = (None, None, "cycle")
                break
            seen.add(m)
            cur, hops = m, hops + 1
    return out


def brute_span(rows):
    mgr = dict(rows)
    out = {}
    below = defaultdict(dict)
    for a in mgr:
        cur, hops, seen = a, 0, set()
        while mgr.get(cur) is not None and mgr[cur] in mgr and cur not in seen:
            seen.add(cur)
            cur, hops = mgr[cur], hops + 1
            if cur != a and cur not in below[a]:
                below[a][cur] = hops
    direct = Counter(m for e, m in mgr.items() if m is not None and m != e)
    for m, n in direct.items():
        if m not in mgr:
            continue  # only employees are listed
        under = {a: d[m] for a, d in below.items() if m in d and a != m}
        out[m] = (n, len(under), max(under.values()) if under else None)
    return out


# Made-up hierarchies for the test: a tree, a missing manager, a self-loop,
# a two-employee loop with a follower, and a deep chain.
def made_up_employees():
    rows = [(1, None), (2, 1), (3, 1), (4, 2), (5, 4), (6, 99), (7, 6), (8, 8), (9, 10), (10, 9), (11, 9)]
    rows += [(1000 + i, 1000 + i - 1 if i else 1) for i in range(3000)]
    return rows


def _frame(spark, rows):
    return spark.createDataFrame(rows, "EmployeeID bigint, ManagerID bigint")


def test_chains_made_up(spark):
    rows = made_up_employees()
    got = {r["EmployeeID"]: (r["top_id"], r["depth"], r["status"])
           for r in hierarchy.reporting_chains_of(_frame(spark, rows)).collect()}
    assert got == brute_chains(rows)


def test_span_made_up(spark):
    rows = [(1, None), (2, 1), (3, 1), (4, 2), (5, 4), (6, 99), (7, 6), (8, 8), (9, 10), (10, 9), (11, 9),
            (12, 11), (13, 5)]
    got = {r["EmployeeID"]: (r["direct_reports"], r["total_reports"], r["max_depth"])
           for r in hierarchy.management_span_of(_frame(spark, rows)).collect()}
    assert got == brute_span(rows)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_chains_and_span_real(spark, folder):
    df = spark.read.parquet(f"{data_root()}/{folder}/employees.parquet")
    rows = [(r["EmployeeID"], r["ManagerID"]) for r in df.collect()]
    got = {r["EmployeeID"]: (r["top_id"], r["depth"], r["status"])
           for r in hierarchy.reporting_chains_of(df).collect()}
    assert got == brute_chains(rows)
    span = {r["EmployeeID"]: (r["direct_reports"], r["total_reports"], r["max_depth"])
            for r in hierarchy.management_span_of(df).collect()}
    assert span == brute_span(rows)


def brute_groups(pdf):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = defaultdict(set)
    for cid, email, ni in pdf[["CustomerID", "Email", "NationalInsuranceNumber"]].itertuples(index=False):
        parent.setdefault(cid, cid)
        if isinstance(email, str) and email.strip(" ").lower():
            owners["e:" + email.strip(" ").lower()].add(cid)
        if isinstance(ni, str) and "".join(ni.split()).upper():
            owners["n:" + "".join(ni.split()).upper()].add(cid)
    for ids in owners.values():
        ids = sorted(ids)
        for x in ids[1:]:
            ra, rb = find(ids[0]), find(x)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = defaultdict(set)
    for c in parent:
        comp[find(c)].add(c)
    return {c: (min(g), len(g)) for g in comp.values() if len(g) >= 2 for c in g}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shared_contact_groups(spark, folder):
    path = f"{data_root()}/{folder}/customers.parquet"
    got = {r["CustomerID"]: (r["group_id"], r["group_size"])
           for r in hierarchy.shared_contact_groups_of(spark.read.parquet(path)).collect()}
    assert got == brute_groups(pd.read_parquet(path))


def test_contact_groups_long_chain(spark):
    # Made-up customers linked in one long chain, alternately by e-mail and NI number.
    rows = [(i, f"u{i // 2}@example.com", f"QQ{(i + 1) // 2:06d}A") for i in range(1, 400)]
    df = spark.createDataFrame(rows, "CustomerID bigint, Email string, NationalInsuranceNumber string")
    got = {r["CustomerID"]: (r["group_id"], r["group_size"])
           for r in hierarchy.shared_contact_groups_of(df).collect()}
    want = brute_groups(pd.DataFrame(rows, columns=["CustomerID", "Email", "NationalInsuranceNumber"]))
    assert got == want


def brute_pairs(pdf):
    def norm(v):
        return unicodedata.normalize("NFC", v.strip(" ")).lower() if isinstance(v, str) else ""

    keyed = defaultdict(set)
    emails = defaultdict(set)
    for cid, fn, ln, dob, email in pdf[["CustomerID", "FirstName", "LastName", "DateOfBirth", "Email"]].itertuples(
            index=False):
        if isinstance(email, str) and email.strip(" ").lower():
            emails[cid].add(email.strip(" ").lower())
        if norm(fn) and norm(ln) and not pd.isna(dob):
            keyed[(norm(fn), norm(ln), pd.Timestamp(dob))].add(cid)
    out = set()
    for (_, _, dob), ids in keyed.items():
        for a in ids:
            for b in ids:
                if a < b:
                    out.add((a, b, dob.to_pydatetime().replace(tzinfo=None), bool(emails[a] & emails[b])))
    return out


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_duplicate_candidates(spark, folder):
    path = f"{data_root()}/{folder}/customers.parquet"
    got = {(r["customer_a"], r["customer_b"], r["DateOfBirth"], r["shares_email"])
           for r in hierarchy.duplicate_customer_candidates_of(spark.read.parquet(path)).collect()}
    assert got == brute_pairs(pd.read_parquet(path))


def test_duplicate_candidates_made_up(spark):
    # Made-up customers: accents differ, case and spaces differ, e-mails shared or not.
    d = dt.datetime(1980, 5, 1)
    rows = [(1, "Zoë", "Smith", d, "a@x.org"), (2, " zoë ", "SMITH", d, "A@x.org "), (3, "Zoe", "Smith", d, "a@x.org"),
            (4, "Zoë", "Smith", None, None), (5, "", "Smith", d, None), (6, "ZOË", "smith", d, None)]
    df = spark.createDataFrame(rows, "CustomerID bigint, FirstName string, LastName string, DateOfBirth timestamp, "
                                     "Email string")
    got = {(r["customer_a"], r["customer_b"], r["shares_email"])
           for r in hierarchy.duplicate_customer_candidates_of(df).collect()}
    assert got == {(1, 2, True), (1, 6, False), (2, 6, False)}
