"""Runs that add one export at a time equal one run over all, also with late files and after stops."""

import datetime as dt
import hmac
import os
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.joins import customer_transaction_details_of
from ledgerloom.plans import changes, daily, exports, extracts, loads
from ledgerloom.plans.common import job_store
from ledgerloom.registry import bank_registry
from ledgerloom.sources import sinks
from ledgerloom.sources.commits import committed_loads
from ledgerloom.sources.sinks import CatalogStore, Store, scan_table, sink_overwrite, table_exists
from ledgerloom.streaming import feeds
from ledgerloom.streaming.transactions import run_account_totals, upsert_by_key

ACCOUNTS = "AccountID|CustomerID|CurrentBalance|Status"
CUSTOMERS = "CustomerID|FirstName"
TRANSACTIONS = "TransactionID|AccountID|TransactionDateTime|Amount"
# Made-up exports: changed and new rows, a re-sent and a late transaction, and a second file for the first day.
EXPORTS = {
    "2026-06-23/a.txt": {"ACCOUNTS": [ACCOUNTS, "1|1|10.00|Active", "2|1|20.00|Active"], "CUSTOMERS": [CUSTOMERS, "1|Ann"],
                         "TRANSACTIONS": [TRANSACTIONS, "10|1|2026-06-22 10:00:00|5.00", "11|2|2026-06-22 11:00:00|6.00"]},
    "2026-06-24/a.txt": {"ACCOUNTS": [ACCOUNTS, "2|2|25.00|Closed", "3|1|1.00|Active"], "CUSTOMERS": [CUSTOMERS, "2|Bo"],
                         "TRANSACTIONS": [TRANSACTIONS, "11|3|2026-06-22 11:00:00|7.00", "12|3|2026-06-23 09:00:00|8.00",
                                          "13|1|2026-06-22 23:00:00|9.00", "14|2|2026-06-23 01:00:00|1.00"]},
    "2026-06-25/a.txt": {"CUSTOMERS": [CUSTOMERS, "1|Anna"]},
    "2026-06-23/late.txt": {"ACCOUNTS": [ACCOUNTS, "3|2|99.00|Active", "4|2|4.00|Active"],
                            "TRANSACTIONS": [TRANSACTIONS, "12|4|2026-06-23 09:00:00|8.50"]},
}


def feed(spark, files, export=None):
    rows = []
    for name in files:
        text = [x for section, body in (export or EXPORTS)[name].items()
                for x in (f"HDR|{section}", *body, f"FTR|RECORDCOUNT|{len(body) - 1}", "")]
        rows += [(name, i, x) for i, x in enumerate(text, 1)]
    return spark.createDataFrame(rows, "feed_file string, line_no bigint, line string").coalesce(1)


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def stored_tables(spark):
    """The bank's tables before the exports; account 1 and customer 1 are repeated."""
    schemas = {s: bank_registry()[s].schema for s in ("TRANSACTIONS", "ACCOUNTS", "CUSTOMERS")}
    values = {"TRANSACTIONS": [{"TransactionID": 1, "AccountID": 1}, {"TransactionID": 2, "AccountID": 5},
                               {"TransactionID": 14, "AccountID": 5}, {"TransactionID": 3, "AccountID": None}],
              "ACCOUNTS": [{"AccountID": 1, "CustomerID": 1}, {"AccountID": 1, "CustomerID": 9}, {"AccountID": 5, "CustomerID": 1}],
              "CUSTOMERS": [{"CustomerID": 1, "FirstName": "A"}, {"CustomerID": 1, "FirstName": "A"}, {"CustomerID": 9}]}
    return [spark.createDataFrame([tuple(v.get(f.name) for f in schemas[s].fields) for v in values[s]], schemas[s]).coalesce(1)
            for s in schemas]


def rebuilt(spark, lines, tables):
    records = loads.dynamic_records(lines)

    def with_sent(base, section, key):
        sent = changes.one_per_key(changes.exported_rows(records, section), key)
        return base.join(sent, key, "left_anti").select(base.columns).unionByName(sent.select(base.columns))

    first = changes.one_per_key(changes.exported_rows(records, "TRANSACTIONS"), "TransactionID", newest=False)
    transactions = tables[0].unionByName(first.join(tables[0], "TransactionID", "left_anti").select(tables[0].columns))
    return customer_transaction_details_of(transactions, with_sent(tables[1], "ACCOUNTS", "AccountID"),
                                           with_sent(tables[2], "CUSTOMERS", "CustomerID"))


def test_silver_follows_each_export_and_survives_a_stop(spark, scratch_dir, monkeypatch):
    store, tables, names = Store(scratch_dir), stored_tables(spark), list(EXPORTS)
    assert daily.refresh_silver(spark, feed(spark, names[:1]), *tables, store) == 1
    with monkeypatch.context() as stop:
        stop.setattr(daily, "commit_load", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            daily.refresh_silver(spark, feed(spark, names[:3]), *tables, store)
    schema = daily.customer_transaction_details_schema(*tables)
    assert rows_of(daily.current_silver(spark, store, schema)) == rows_of(rebuilt(spark, feed(spark, names[:1]), tables))
    assert [daily.refresh_silver(spark, feed(spark, names[:n]), *tables, store) for n in (3, 4, 4)] == [2, 1, 0]
    got = rows_of(daily.current_silver(spark, store, schema))
    assert got == rows_of(rebuilt(spark, feed(spark, names), tables)) and sum(got.values()) == 7


def test_current_accounts_take_days_in_any_order_and_late_files(spark, scratch_dir, monkeypatch):
    lines, store, read = feed(spark, EXPORTS), Store(scratch_dir), []
    parse = daily.dynamic_records
    monkeypatch.setattr(daily, "dynamic_records", lambda x: read.append(
        {r.feed_file for r in x.select("feed_file").distinct().collect()}) or parse(x))
    on_time = lines.where("feed_file NOT LIKE '%late%'")
    days = [dt.date(2026, 6, d) for d in (24, 23, 25)]
    assert [daily.merge_export_day(spark, on_time, store, d) for d in [*days, days[0]]] == [1, 1, 1, 0]
    assert daily.merge_export_day(spark, lines, store, days[1]) == 1
    assert read[-1] == {"2026-06-23/late.txt"} and len(read) == 4
    got = sinks.scan_part(spark, store, daily.CURRENT, "rows").select(*changes.ACCOUNT_COLUMNS, "first_seen", "feed_date")
    changes.upsert_accounts(spark, parse(lines), store)
    assert rows_of(got) == rows_of(scan_table(spark, store, "accounts_current"))


def test_histories_take_late_files(spark, scratch_dir):
    names = list(EXPORTS)
    out = ["AccountID", "version", "valid_from", "valid_to", "is_current", *changes.ACCOUNT_COLUMNS[1:]]

    def history(folder, *runs):
        for run in runs:
            got = changes.history_of_files(spark, Store(f"{scratch_dir}/{folder}"), feed(spark, run), "h", "accounts", "AccountID",
                                           changes.ACCOUNT_COLUMNS, out)
        return rows_of(got)

    assert history("late", names[:3], names, names) == history("once", names)


def test_published_totals_stay_and_new_versions_are_added(spark, scratch_dir):
    names = list(EXPORTS)[:3]
    tables = []
    for folder, runs in (("daily", [names[:1], names]), ("once", [names])):
        store = Store(f"{scratch_dir}/{folder}")
        for run in runs:
            daily.publish_daily_totals(spark, loads.dynamic_records(feed(spark, run)), store)
        tables.append(rows_of(daily.published_totals(spark, store)))
    day, first, second = dt.date(2026, 6, 22), dt.date(2026, 6, 23), dt.date(2026, 6, 24)
    assert tables[0] == tables[1]
    assert {(r[0], r[1], r[2], r[3], float(r[4]), r[5], r[6]) for r in tables[0]} == {
        (day, 1, first, 2, 11.0, 2, False), (day, 2, second, 3, 20.0, 1, True), (first, 1, second, 2, 9.0, 2, True)}


# Made-up files whose column names change in case and order, repeat and grow.
GROWING = {"1.txt": {"CARDS": ["Id|Kind", "1|a", "2"], "NOTES": ["x", "n"]},
           "2.txt": {"CARDS": ["KIND|ID|Limit|kind", "b|3|9|c"]},
           "3.txt": {"CARDS": ["Wallet|id", "true|4", "|5"], "LOANS": ["LoanID"]}}


@pytest.mark.parametrize("order", [["1.txt", "2.txt", "3.txt"], ["3.txt", "1.txt", "2.txt"]])
def test_tables_grow_columns_in_any_order_of_files(spark, scratch_dir, order):
    store = Store(scratch_dir)
    for name in order:
        exports.append_export_files(spark, feed(spark, GROWING, GROWING), [name], store)
    rows = exports.evolving_rows(spark, store, "cards")
    got = set(rows_of(rows.select("feed_file", "line_no", "id", "kind", "limit", "wallet")))
    assert len(rows.columns) == 6 and got == {
        ("1.txt", 3, "1", "a", None, None), ("1.txt", 4, "2", None, None, None), ("2.txt", 3, "3", "c", "9", None),
        ("3.txt", 3, "4", None, None, "true"), ("3.txt", 4, "5", None, None, "")}
    assert exports.evolving_rows(spark, store, "notes").count() == 1


def test_files_appended_in_turn_are_split_once(spark, scratch_dir, monkeypatch):
    splits = []
    monkeypatch.setattr(exports, "dynamic_sections", lambda *a, **k: splits.append(a) or loads.dynamic_sections(*a, **k))
    feed(spark, GROWING, GROWING).write.parquet(f"{scratch_dir}/full_export_lines.parquet")
    rows = exports.evolving_table_append(spark, scratch_dir)
    assert len(splits) == 1 and rows.columns == ["feed_file", "line_no", "Id", "Kind", "Limit", "Wallet"]
    assert set(rows_of(rows)) == {
        ("1.txt", 3, "1", "a", None, None), ("1.txt", 4, "2", None, None, None), ("2.txt", 3, "3", "c", "9", None),
        ("3.txt", 3, "4", None, None, "true"), ("3.txt", 4, "5", None, None, "")}
    assert len(committed_loads(spark, Store(job_store(spark, scratch_dir).root + "/evolving"))) == 3


def test_late_lines_are_split_from_stored_rows(spark, scratch_dir, monkeypatch):
    folder = Path(scratch_dir, "in/2026-06-23")
    folder.mkdir(parents=True)
    # Made-up transactions: one of the same day and one of nine days before.
    (folder / "a.txt").write_text("HDR|TRANSACTIONS\nTransactionID|TransactionDateTime\n1|2026-06-23 08:00:00\n2|2026-06-14 08:00:00\n")
    read, split = [], feeds.split_late_transactions
    monkeypatch.setattr(feeds, "split_late_transactions", lambda typed: read.extend(typed.inputFiles()) or split(typed))
    store = Store(f"{scratch_dir}/store")
    feeds.ingest_with_late_split(spark, f"{scratch_dir}/in/*/*", f"{scratch_dir}/in", store, f"{scratch_dir}/checkpoint")
    assert read and all(name.endswith(".parquet") for name in read)
    assert [(r.TransactionID, r.days_late) for r in scan_table(spark, store, "late_transactions").collect()] == [(2, 9)]
    assert [r.TransactionID for r in scan_table(spark, store, "transactions").collect()] == [1]


def test_dynamic_load_takes_names_that_differ_in_case(spark, scratch_dir):
    store = Store(scratch_dir)
    assert loads.load_dynamic_feed(spark, feed(spark, GROWING, GROWING), store)["cards"] == 5
    assert {r.Id for r in scan_table(spark, store, "cards").collect()} == {1, 2, 3, 4, 5}


def test_named_tables_are_replaced_whole_and_keep_rows_when_nothing_comes(spark, scratch_dir):
    store = CatalogStore(scratch_dir, database="bank_of_the_test")
    export = {"f": {"BRANCHES": ["BranchID|BranchName", "1|North", "2|South"], "LOANS": ["LoanID", "7"]}}
    assert loads.load_typed_feed(spark, feed(spark, export, export), store) == {"bronze_branches": 2, "bronze_loans": 1}
    export = {"f": {"BRANCHES": ["BranchID|BranchName", "3|East"], "LOANS": ["LoanID"]}}
    loads.load_typed_feed(spark, feed(spark, export, export), store)
    assert [r.BranchName for r in spark.table("bank_of_the_test.bronze_branches").collect()] == ["East"]
    assert [r.LoanID for r in spark.table("bank_of_the_test.bronze_loans").collect()] == [7]
    profile = exports.profile_bank_tables(spark, store).where(
        "table_name = 'bronze_branches' AND column_name IN ('BranchID', 'Town')").collect()
    assert [tuple(r) for r in profile] == [("bronze_branches", "BranchID", 1, 1, 1, "3", "3"), ("bronze_branches", "Town", 3, 1, 0, None, None)]


def test_a_stop_between_the_renames_of_a_bucket_loses_nothing(spark, scratch_dir, monkeypatch):
    store = Store(scratch_dir)
    totals = spark.range(100).select(F.col("id").alias("AccountID"), F.lit(1).alias("total"))
    upsert_by_key(totals, store, "totals", "AccountID", buckets=2)
    with monkeypatch.context() as stop:
        stop.setattr(sinks, "_put_in_place", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            upsert_by_key(totals.where("AccountID = 1").withColumn("total", F.lit(2)), store, "totals", "AccountID", buckets=2)
    upsert_by_key(totals.where("AccountID = 1").withColumn("total", F.lit(2)), store, "totals", "AccountID", buckets=2)
    assert table_exists(spark, store, "totals")
    assert scan_table(spark, store, "totals").groupBy("total").count().orderBy("total").collect() == [(1, 99), (2, 1)]


def test_tokens_are_keyed(spark):
    def token(key):
        return spark.range(7, 8).select(extracts.keyed_token(F.col("id"), "account", key).alias("t")).first().t

    # A made-up key.
    assert token(b"a secret") == hmac.new(sha256(b"a secret").digest(), b"account:7", sha256).hexdigest() != token(b"another")


def test_exposure_counts_linked_customers_as_one(spark):
    customers = spark.createDataFrame([(1, "a@b.cc"), (2, "a@b.cc"), (3, None), (4, None), (1, "a@b.cc")], "CustomerID bigint, Email string")
    customers = customers.withColumn("NationalInsuranceNumber", F.lit(None).cast("string"))
    loans = spark.createDataFrame([(1, "Active", 100), (2, None, 50), (2, " CLOSED ", 900), (9, "Active", 7), (None, "Active", 7)],
                                  "CustomerID bigint, Status string, PrincipalAmount int").withColumn(
        "PrincipalAmount", F.col("PrincipalAmount").cast("decimal(18,2)"))
    accounts = spark.createDataFrame([(2, -10), (2, 500), (3, -40), (4, 3)], "CustomerID bigint, CurrentBalance int").withColumn(
        "CurrentBalance", F.col("CurrentBalance").cast("decimal(18,2)"))
    got = {tuple(float(x) for x in r) for r in extracts.connected_exposure_of(customers, loans, accounts).collect()}
    assert got == {(1, 2, 2, 150, 10, 160, 0.8), (3, 1, 0, 0, 40, 40, 0.2)}


def test_a_stopped_backfill_shows_no_part_of_a_day_and_goes_on(spark, scratch_dir, monkeypatch):
    lines, store = feed(spark, EXPORTS), Store(f"{scratch_dir}/store")
    tables = ["accounts", "customers", "transactions"]
    exports.backfill_feed_files(spark, lines, store, stop_after=1)
    assert {r["feed_file"] for r in exports.loaded_files(spark, store).collect()} == {"2026-06-23/a.txt", "2026-06-23/late.txt"}
    before = [exports.evolving_rows(spark, store, t).count() for t in tables]

    def stop(rows, to, table, load):
        if table == "customers":
            raise KeyboardInterrupt
        sinks.write_load(rows, to, table, load)

    with monkeypatch.context() as patch:
        patch.setattr(exports, "write_load", stop)
        with pytest.raises(KeyboardInterrupt):
            exports.backfill_feed_files(spark, lines, store)
    assert [exports.evolving_rows(spark, store, t).count() for t in tables] == before
    exports.backfill_feed_files(spark, lines, store)
    exports.backfill_feed_files(spark, lines, store)
    want = Counter((r["feed_file"], r["table_name"]) for r in loads.dynamic_records(lines).collect())
    assert Counter((r["feed_file"], t) for t in tables for r in exports.evolving_rows(spark, store, t).collect()) == want
    assert {r["feed_file"]: r["rows_loaded"] for r in exports.loaded_files(spark, store).collect()} == {
        f: sum(n for (name, _), n in want.items() if name == f) for f in EXPORTS}


def test_upsert_writes_one_file_for_each_bucket(spark, scratch_dir):
    store = sinks.Store(scratch_dir)
    totals = spark.range(200).select(F.col("id").alias("AccountID"), F.lit(1).alias("total")).repartition(6).persist()
    upsert_by_key(totals, store, "totals", "AccountID", buckets=4)
    upsert_by_key(totals.where("AccountID < 150").withColumn("total", F.lit(2)), store, "totals", "AccountID", buckets=4)
    files = sinks.scan_table(spark, store, "totals").inputFiles()
    assert len(files) == 4
    got = {r["AccountID"]: r["total"] for r in sinks.scan_table(spark, store, "totals").collect()}
    assert got == {i: 2 if i < 150 else 1 for i in range(200)}


def test_running_totals_keep_one_part_of_state_per_core(spark, scratch_dir):
    rows = spark.range(20).select(F.col("id").alias("AccountID"), F.lit(1).cast("decimal(18,2)").alias("Amount"),
                                  F.timestamp_seconds(F.col("id")).alias("TransactionDateTime"))
    rows.coalesce(1).write.parquet(f"{scratch_dir}/in")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        run_account_totals(spark, f"{scratch_dir}/in", rows.schema, sinks.Store(f"{scratch_dir}/store"), f"{scratch_dir}/checkpoint")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    parts = [p for p in os.listdir(f"{scratch_dir}/checkpoint/state/0") if p.isdigit()]
    assert len(parts) == spark.sparkContext.defaultParallelism
    assert sinks.scan_table(spark, sinks.Store(f"{scratch_dir}/store"), "account_totals").count() == 20
