"""Daily runs that read only new export files and change only what these touch.

``accounts_current_incremental`` merges one export day into a stored table of current accounts.
``silver_daily_refresh`` keeps the silver table of transactions, accounts and customers up to date.  Each run finds
the accounts that the new files touch and writes their silver rows anew, next to the rows of earlier runs; a
row counts until a later run has touched its account.  So the work of a day follows the rows of its accounts, and the
stored table is never rewritten.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.time import utc_date
from ledgerloom.operators.joins import customer_transaction_details_of
from ledgerloom.operators.lineage import stored
from ledgerloom.operators.sizing import broadcast_if_small, materialize_small
from ledgerloom.plans.changes import ACCOUNT_COLUMNS, SOURCE, exported_rows, one_per_key, transactions_first_seen
from ledgerloom.plans.common import feed_lines, job_store, read_table
from ledgerloom.plans.loads import dynamic_records
from ledgerloom.registry import bank_registry
from ledgerloom.sources.commits import commit_load, committed_loads, load_name, new_files, scan_committed, scan_log
from ledgerloom.sources.feed import feed_date
from ledgerloom.sources.sinks import Store, scan_part, sink_overwrite_parts, table_exists, write_load

CURRENT = "accounts_current_daily"


def merge_export_day(spark: SparkSession, lines: DataFrame, store: Store, day: date) -> int:
    """Merge the files of one export day that are not merged yet; returns their number.

    The table and the list of merged files are replaced in one step.  Each stored row knows the line it
    comes from, so a late file is merged without reading the others of its day, and days may come in any order.
    """
    of_day = lines.select("feed_file").distinct().where(feed_date(F.col("feed_file")) == F.lit(day))
    known = table_exists(spark, store, CURRENT)
    merged = scan_part(spark, store, CURRENT, "files") if known else None
    files = [r["feed_file"] for r in (of_day.join(merged, "feed_file", "left_anti") if known else of_day).collect()]
    if not files:
        return 0
    rows = exported_rows(dynamic_records(lines.where(F.col("feed_file").isin(files))), "ACCOUNTS").withColumn(
        "first_seen", F.col("feed_date"))
    names = spark.createDataFrame([(f,) for f in files], "feed_file string")
    if known:
        rows = scan_part(spark, store, CURRENT, "rows").unionByName(rows)
        names = merged.unionByName(names)
    first = F.min("first_seen").alias("_first")
    others = [c for c in rows.columns if c not in ("AccountID", "first_seen", *SOURCE)]
    newest = rows.groupBy("AccountID").agg(F.max(F.struct(*SOURCE, *others)).alias("_r"), first).select(
        "AccountID", *[F.col(f"_r.{c}").alias(c) for c in [*SOURCE, *others]], F.col("_first").alias("first_seen"))
    sink_overwrite_parts({"rows": newest, "files": names}, store, CURRENT)
    return len(files)


def accounts_current_incremental(spark: SparkSession, data_dir: str, day: date | None = None) -> DataFrame:
    """The current accounts after merging export day ``day`` (default: the newest) into the stored table.

    Where nothing is stored yet, the earlier export days are merged first, each in a run of its own.
    """
    store, lines = job_store(spark, data_dir), feed_lines(spark, data_dir)
    days = sorted(r["d"] for r in lines.select("feed_file").distinct().select(
        feed_date(F.col("feed_file")).alias("d")).distinct().where("d IS NOT NULL").collect())
    day = day or days[-1]
    for earlier in [] if table_exists(spark, store, CURRENT) else [d for d in days if d < day]:
        merge_export_day(spark, lines, store, earlier)
    merge_export_day(spark, lines, store, day)
    return scan_part(spark, store, CURRENT, "rows").select(
        *ACCOUNT_COLUMNS, "first_seen", F.col("feed_date").alias("last_seen"))


# ---------------------------------------------------------------------------
# The silver table, kept up to date

SILVER, TOUCHED = "silver", "touched_accounts"
SOURCE_FIELDS = [T.StructField("feed_date", T.DateType()), T.StructField("feed_file", T.StringType()),
                 T.StructField("line_no", T.LongType())]


def _sent(spark: SparkSession, store: Store, section: str) -> DataFrame:
    """The exported rows of one table that earlier runs have stored."""
    schema = T.StructType(SOURCE_FIELDS + bank_registry()[section].schema.fields)
    return scan_committed(spark, store, f"sent_{section.lower()}", schema).drop("load")


def _replaced(base: DataFrame, sent: DataFrame, key: str) -> DataFrame:
    """``base`` with all rows of each sent key replaced by the sent row."""
    keys = broadcast_if_small(*materialize_small(sent.select(key)))
    return base.join(keys, key, "left_anti").select(base.columns).unionByName(sent.select(base.columns))


def _within(rows: DataFrame, keys: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    return rows.join(broadcast_if_small(keys, keys.count()), key, how)


def refresh_silver(spark: SparkSession, lines: DataFrame, transactions: DataFrame, accounts: DataFrame, customers: DataFrame,
                   store: Store) -> int:
    """Bring the silver table in ``store`` up to date with all export files not applied yet; returns their number.

    The first run builds it from the stored tables.  An exported account or customer replaces all stored rows of
    its key, an exported transaction is added if its id is new.  Newer files win over older ones
    in whatever order they come, so a late file gives what it would have given in time.
    """
    done = committed_loads(spark, store)
    if not done:
        first = load_name(done, [])
        write_load(customer_transaction_details_of(transactions, accounts, customers), store, SILVER, first)
        commit_load(store, first, spark.createDataFrame([], "feed_file string"))
        done = [first]
    files = new_files(spark, store, lines)
    if not files:
        return 0
    load = load_name(done, files)
    records = stored(dynamic_records(lines.where(F.col("feed_file").isin(files))).where(
        F.col("table_name").isin("accounts", "customers", "transactions")))
    new = {s: stored(one_per_key(exported_rows(records, s), key, newest=s != "TRANSACTIONS"))
           for s, key in (("ACCOUNTS", "AccountID"), ("CUSTOMERS", "CustomerID"), ("TRANSACTIONS", "TransactionID"))}
    accounts_now = _replaced(accounts, one_per_key(_sent(spark, store, "ACCOUNTS").unionByName(new["ACCOUNTS"]), "AccountID"),
                             "AccountID")
    customers_now = _replaced(customers, one_per_key(_sent(spark, store, "CUSTOMERS").unionByName(new["CUSTOMERS"]), "CustomerID"),
                              "CustomerID")
    # Few transactions are new, so their ids go to the stored ones and not the other way.
    ids = new["TRANSACTIONS"].select("TransactionID")
    held = stored(_within(transactions.select("TransactionID"), ids, "TransactionID").distinct())
    fresh = stored(new["TRANSACTIONS"].join(held, "TransactionID", "left_anti").select(new["TRANSACTIONS"].columns))
    earlier = _sent(spark, store, "TRANSACTIONS")
    added = one_per_key(earlier.unionByName(fresh), "TransactionID", newest=False)
    touched = stored(
        new["ACCOUNTS"].select("AccountID")
        .unionByName(_within(accounts_now, new["CUSTOMERS"].select("CustomerID"), "CustomerID").select("AccountID"))
        # A late file may bring an older copy of a transaction that an earlier run has added.
        .unionByName(_within(earlier, fresh.select("TransactionID"), "TransactionID").select("AccountID"))
        .where("AccountID IS NOT NULL").distinct())
    columns = transactions.columns
    again = _within(transactions, touched, "AccountID").select(columns).unionByName(
        _within(added, touched, "AccountID").select(columns)).unionByName(
        _within(added.join(fresh.select("TransactionID"), "TransactionID", "left_semi"), touched, "AccountID", "left_anti").select(columns))
    write_load(customer_transaction_details_of(stored(again), accounts_now, customers_now), store, SILVER, load)
    for section, rows in {**new, "TRANSACTIONS": fresh}.items():
        write_load(rows, store, f"sent_{section.lower()}", load)
    write_load(touched, store, TOUCHED, load)
    commit_load(store, load, spark.createDataFrame([(f,) for f in files], "feed_file string"))
    return len(files)


def current_silver(spark: SparkSession, store: Store, schema: T.StructType) -> DataFrame:
    """The silver rows that no later run has written anew."""
    touched = scan_committed(spark, store, TOUCHED, T.StructType.fromDDL("AccountID bigint")).groupBy("AccountID").agg(
        F.max("load").alias("_last"))
    rows = scan_committed(spark, store, SILVER, schema)
    return rows.join(broadcast_if_small(*materialize_small(touched)), "AccountID", "left").where(
        "_last IS NULL OR load >= _last").select(schema.names)


def silver_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver table after every export day's new transactions and changed accounts and customers."""
    store = Store(job_store(spark, data_dir).root + "/refreshed")
    tables = [read_table(spark, data_dir, t) for t in ("transactions", "accounts", "customers")]
    refresh_silver(spark, feed_lines(spark, data_dir), *tables, store)
    return current_silver(spark, store, customer_transaction_details_schema(*tables))


def customer_transaction_details_schema(transactions: DataFrame, accounts: DataFrame, customers: DataFrame) -> T.StructType:
    return customer_transaction_details_of(transactions.limit(0), accounts.limit(0), customers.limit(0)).schema


# ---------------------------------------------------------------------------
# Published daily totals

TOTALS = "daily_totals"
TOTALS_FIELDS = "day date, version int, published_on date, txn_count bigint, net_amount decimal(28,2), added bigint"


def publish_daily_totals(spark: SparkSession, records: DataFrame, store: Store) -> None:
    """Add the versions of export dates that were not published yet; published ones are never written again."""
    first = transactions_first_seen(records).where("TransactionDateTime IS NOT NULL")
    each = first.groupBy(utc_date(F.col("TransactionDateTime")).alias("day"), F.col("first_feed_date").alias("published_on")).agg(
        F.count(F.lit(1)).alias("added"), F.sum(F.coalesce("Amount", F.lit(0))).alias("_amount"))
    by_day = W.partitionBy("day").orderBy("published_on")
    versions = each.select(
        "day", F.row_number().over(by_day).alias("version"), "published_on", F.sum("added").over(by_day).alias("txn_count"),
        F.sum("_amount").over(by_day).cast("decimal(28,2)").alias("net_amount"), "added")
    done = committed_loads(spark, store)
    published = scan_log(spark, store, "published_on date").select("published_on")
    new = stored(versions.join(F.broadcast(published), "published_on", "left_anti"))
    dates = sorted(r["published_on"] for r in new.select("published_on").distinct().collect())
    if dates:
        load = load_name(done, [str(d) for d in dates])
        write_load(new, store, TOTALS, load)
        commit_load(store, load, spark.createDataFrame([(d,) for d in dates], "published_on date"))


def published_totals(spark: SparkSession, store: Store) -> DataFrame:
    """All published versions; the latest of each day is the current one."""
    rows = scan_committed(spark, store, TOTALS, T.StructType.fromDDL(TOTALS_FIELDS)).drop("load")
    return rows.withColumn("is_current", F.col("version") == F.max("version").over(W.partitionBy("day")))


def daily_totals_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published version of each day's transaction totals, and which is the latest."""
    store = Store(job_store(spark, data_dir).root + "/totals")
    publish_daily_totals(spark, dynamic_records(feed_lines(spark, data_dir)), store)
    return published_totals(spark, store)
