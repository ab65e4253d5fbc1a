"""Change capture across daily exports: snapshots, day-to-day diffs, upserts and histories.

A day's snapshot of a table is every data line of its sections (dynamic rules,
any name case) in all files of that date, bound by column name, fields
stripped and empty as NULL; a key sent twice in a day keeps its latest line.
Every step is a keyed aggregation or join; nothing walks the days on the
driver.  The current-table merge collapses all pending days per key and
rewrites the stored table once, atomically.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.text import strip
from ledgerloom.functions.time import parse_timestamp, utc_date
from ledgerloom.operators.lineage import stored
from ledgerloom.operators.joins import join_measured
from ledgerloom.plans.common import feed_lines, job_store
from ledgerloom.plans.loads import dynamic_records
from ledgerloom.registry import bank_registry
from ledgerloom.sources.feed import feed_date
from ledgerloom.sources.sinks import Store, scan_table, sink_append, sink_overwrite, table_exists

ACCOUNT_COLUMNS = bank_registry()["ACCOUNTS"].columns
CUSTOMER_COLUMNS = bank_registry()["CUSTOMERS"].columns
TRANSACTION_COLUMNS = bank_registry()["TRANSACTIONS"].columns


def field(record: Column, name: str) -> Column:
    """A bound field stripped of white space; empty or absent is NULL."""
    v = strip(record.getItem(name))
    return F.when(v != "", v)


def daily_snapshots(records: DataFrame, table: str, columns: list[str], key: str) -> DataFrame:
    """One row per (feed_date, key): the key's latest line of that day, as text.

    Lines whose key is not a whole number are ignored.
    """
    rec = records.where(F.col("table_name") == table)
    vals = [field(F.col("record"), c).alias(c) for c in columns if c != key]
    keyed = rec.select(
        feed_date(F.col("feed_file")).alias("feed_date"),
        field(F.col("record"), key).try_cast("bigint").alias(key),
        "feed_file", "line_no", *vals,
    ).where(F.col(key).isNotNull())
    others = [c for c in columns if c != key]
    latest = keyed.groupBy("feed_date", key).agg(F.max(F.struct("feed_file", "line_no", *others)).alias("_l"))
    return latest.select("feed_date", key, *[F.col(f"_l.{c}").alias(c) for c in others])


def _export_dates(snapshots: DataFrame) -> DataFrame:
    """Each export date with the export date before it (small: one row per day)."""
    days = snapshots.select("feed_date").distinct()
    return days.select("feed_date", F.lag("feed_date").over(Window.orderBy("feed_date")).alias("prev_date"))


def day_diff(snapshots: DataFrame, columns: list[str], key: str) -> DataFrame:
    """Classify every key of each export date against the previous export date.

    ``snapshots`` is read twice (for the export dates and for the pairing), so
    callers store it first.  Each snapshot row is sent twice: as the current row of its
    own date and as the previous row of the next export date; one grouping by
    (date, key) then pairs them, so no full outer join reads the snapshots
    twice.
    """
    others = [c for c in columns if c != key]
    dates = _export_dates(snapshots)
    following = F.broadcast(dates.where(F.col("prev_date").isNotNull()).select(
        F.col("prev_date").alias("_d"), F.col("feed_date").alias("_next")))
    vals = F.struct(*[F.col(c) for c in others])
    tagged = snapshots.join(following, snapshots["feed_date"] == following["_d"], "left").select(
        key, F.explode(F.array(
            F.struct(F.col("feed_date").alias("d"), F.lit(True).alias("cur"), vals.alias("v")),
            F.struct(F.col("_next").alias("d"), F.lit(False).alias("cur"), vals.alias("v")),
        )).alias("e")).where(F.col("e.d").isNotNull())
    later = F.broadcast(dates.where(F.col("prev_date").isNotNull()).select(F.col("feed_date").alias("_day")))
    paired = tagged.join(later, F.col("e.d") == F.col("_day")).groupBy(F.col("e.d").alias("feed_date"), key).agg(
        F.max(F.when(F.col("e.cur"), F.col("e.v"))).alias("_c"),
        F.max(F.when(~F.col("e.cur"), F.col("e.v"))).alias("_p"))
    differs = [(c, ~F.col(f"_c.{c}").eqNullSafe(F.col(f"_p.{c}"))) for c in others]
    names = F.filter(F.array(*[F.when(d, F.lit(c)) for c, d in differs]), lambda x: x.isNotNull())
    cur, prev = F.col("_c").isNotNull(), F.col("_p").isNotNull()
    change = (F.when(~prev, "new").when(~cur, "absent")
              .when(F.size(names) > 0, "changed").otherwise("unchanged"))
    return paired.select("feed_date", key, change.alias("change"),
                         F.when(cur & prev, names).otherwise(F.array().cast("array<string>")).alias("changed_columns"))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return dynamic_records(feed_lines(spark, data_dir))


def accounts_day_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's exported accounts against the previous export day."""
    snaps = daily_snapshots(_records(spark, data_dir), "accounts", ACCOUNT_COLUMNS, "AccountID")
    return day_diff(stored(snaps), ACCOUNT_COLUMNS, "AccountID")


def customers_day_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's exported customers against the previous export day."""
    snaps = daily_snapshots(_records(spark, data_dir), "customers", CUSTOMER_COLUMNS, "CustomerID")
    return day_diff(stored(snaps), CUSTOMER_COLUMNS, "CustomerID")


def typed_value(text: Column, data_type: T.DataType) -> Column:
    """A snapshot's text in its declared type; a failed cast is NULL."""
    return parse_timestamp(text) if isinstance(data_type, T.TimestampType) else text.try_cast(data_type)


def typed_account_values(snap: DataFrame) -> DataFrame:
    """Account snapshot text typed to the declared schema; failed casts are NULL."""
    schema = bank_registry()["ACCOUNTS"].schema
    return snap.select("feed_date", *[typed_value(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


SOURCE = ["feed_date", "feed_file", "line_no"]


def exported_rows(records: DataFrame, section: str) -> DataFrame:
    """Typed rows of one table with the export date, file and line they come from (``SOURCE``).

    The table's first column is its key; lines whose key is not a whole number are ignored.
    """
    schema = bank_registry()[section].schema
    values = [typed_value(field(F.col("record"), f.name), f.dataType).alias(f.name) for f in schema.fields]
    return records.where(F.col("table_name") == section.lower()).select(
        feed_date(F.col("feed_file")).alias("feed_date"), "feed_file", "line_no", *values).where(
        F.col(schema.fields[0].name).isNotNull())


def one_per_key(rows: DataFrame, key: str, newest: bool = True) -> DataFrame:
    """The newest (or oldest) of the rows of each key, by ``SOURCE``."""
    others = [c for c in rows.columns if c not in (key, *SOURCE)]
    choose = F.max if newest else F.min
    return rows.groupBy(key).agg(choose(F.struct(*SOURCE, *others)).alias("_r")).select(
        *[F.col(c) if c == key else F.col(f"_r.{c}").alias(c) for c in rows.columns])


def collapse_days(days: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Several days of rows collapsed per key: the latest day's values, first and last day seen."""
    others = [c for c in columns if c != key]
    per_key = days.groupBy(key).agg(
        F.max(F.struct("feed_date", *others)).alias("_l"),
        F.min("feed_date").alias("_first"))
    return per_key.select(key, *[F.col(f"_l.{c}").alias(c) for c in others],
                          F.col("_first").alias("first_seen"), F.col("_l.feed_date").alias("last_seen"))


def merge_current(current: DataFrame, days: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Merge export days into a current table: insert new keys, replace known ones.

    ``days`` has ``feed_date`` and the table columns, for one or many days.
    For each key the newest day wins, as if the days were applied one by one
    in date order; a day older than the key's ``last_seen`` does not
    overwrite newer values, so applying days again, or late, changes nothing.
    """
    inc = collapse_days(days, key, columns).select(
        *[F.col(c).alias(f"_n_{c}") if c != key else F.col(c) for c in columns],
        F.col("first_seen").alias("_n_first"), F.col("last_seen").alias("_n_last"))
    j = current.join(inc, key, "full")
    take_new = F.col("_n_last").isNotNull() & (F.col("last_seen").isNull() | (F.col("_n_last") >= F.col("last_seen")))
    cols = [F.col(key)] + [F.when(take_new, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c) for c in columns if c != key]
    return j.select(
        *cols,
        F.least(F.col("first_seen"), F.col("_n_first")).alias("first_seen"),
        F.greatest(F.col("last_seen"), F.col("_n_last")).alias("last_seen"),
    )


def upsert_accounts(spark: SparkSession, records: DataFrame, store: Store, table: str = "accounts_current") -> None:
    """Merge every export day into the stored current accounts table with one rewrite.

    The days are collapsed per key first (newest day wins), so a backfill of
    many days costs one join with the stored table, not one per day.
    """
    snaps = typed_account_values(daily_snapshots(records, "accounts", ACCOUNT_COLUMNS, "AccountID"))
    if table_exists(spark, store, table):
        current = scan_table(spark, store, table)
    else:
        current = spark.createDataFrame([], snaps.drop("feed_date").schema) \
            .withColumn("first_seen", F.lit(None).cast("date")).withColumn("last_seen", F.lit(None).cast("date"))
    sink_overwrite(merge_current(current, snaps, "AccountID", ACCOUNT_COLUMNS), store, table)


def accounts_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current accounts table after merging every daily export in date order."""
    store = job_store(spark, data_dir)
    upsert_accounts(spark, _records(spark, data_dir), store)
    return scan_table(spark, store, "accounts_current")


def version_history(snapshots: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Type-2 history: a new version when any value differs from the key's latest version.

    Absence starts no version.  The window is per key over its export days,
    so its size is bounded by the number of days, whatever the key.
    """
    others = [c for c in columns if c != key]
    by_day = Window.partitionBy(key).orderBy("feed_date")
    prev = [F.lag(F.col(c)).over(by_day) for c in others]
    first = F.lag("feed_date").over(by_day).isNull()
    changed = first
    for c, p in zip(others, prev):
        changed = changed | ~F.col(c).eqNullSafe(p)
    starts = snapshots.withColumn("_start", changed).where("_start")
    by_version = Window.partitionBy(key).orderBy("feed_date")
    return starts.select(
        key,
        F.row_number().over(by_version).cast("int").alias("version"),
        F.col("feed_date").alias("valid_from"),
        F.lead("feed_date").over(by_version).alias("valid_to"),
        *others,
    ).withColumn("is_current", F.col("valid_to").isNull())


def merge_history(history: DataFrame, snapshots: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Merge new export days into a stored type-2 history.

    Only keys present in ``snapshots`` are rebuilt: their current version and
    the new days are ordered by date, a version starts where values change,
    numbering continues from the stored version, and the current version is
    closed (``valid_to`` set, no longer current) when a newer one starts.
    Versions that start on or after a key's first incoming day are derived anew, so
    applying days again, as after a stop before they were logged, changes nothing.
    """
    others = [c for c in columns if c != key]
    touched = snapshots.groupBy(key).agg(F.min("feed_date").alias("_first"))
    known = history.join(touched, key, "left")
    ended = F.col("valid_to").isNotNull() & (F.col("valid_to") < F.col("_first"))
    current = known.where((F.col("valid_from") < F.col("_first")) & ~ended).select(
        key, F.col("valid_from").alias("feed_date"), *others,
        F.col("version").alias("_base"), F.lit(True).alias("_old"))
    incoming = snapshots.select(key, "feed_date", *others, F.lit(None).cast("int").alias("_base"),
                                F.lit(False).alias("_old"))
    seq = current.unionByName(incoming)
    order = Window.partitionBy(key).orderBy("feed_date", F.col("_old").desc())
    changed = F.lag("feed_date").over(order).isNull()
    for c in others:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(order))
    starts = seq.withColumn("_start", changed).where("_start")
    by_version = Window.partitionBy(key).orderBy("feed_date", F.col("_old").desc())
    base = F.coalesce(F.max("_base").over(Window.partitionBy(key)), F.lit(1))
    rebuilt = starts.select(
        key,
        (base + F.row_number().over(by_version) - 1).cast("int").alias("version"),
        F.col("feed_date").alias("valid_from"),
        F.lead("feed_date").over(by_version).alias("valid_to"),
        *others,
    ).withColumn("is_current", F.col("valid_to").isNull())
    kept = known.where(F.col("_first").isNull() | ((F.col("valid_from") < F.col("_first")) & ended)).drop("_first")
    return kept.unionByName(rebuilt.select(*history.columns))


def history_of_files(spark: SparkSession, store: Store, lines: DataFrame, table: str, section: str, key: str,
                     columns: list[str], out_columns: list[str]) -> DataFrame:
    """Merge export files that are not in ``table``'s log yet, then record them.

    A late file changes the snapshot of its day, so that day and the days after it are merged anew.
    """
    log = f"{table}_files"
    files = lines.select("feed_file").distinct()
    if table_exists(spark, store, log):
        files = files.join(scan_table(spark, store, log), "feed_file", "left_anti")
    files = stored(files)
    since = files.select(F.min(feed_date(F.col("feed_file")))).first()[0]
    if since is None and table_exists(spark, store, table):
        return scan_table(spark, store, table)
    snaps = daily_snapshots(dynamic_records(lines.where(feed_date(F.col("feed_file")) >= F.lit(since))), section, columns, key)
    if table_exists(spark, store, table):
        history = scan_table(spark, store, table)
    else:
        empty = snaps.drop("feed_date").limit(0)
        history = empty.select(key, F.lit(None).cast("int").alias("version"), F.lit(None).cast("date").alias(
            "valid_from"), F.lit(None).cast("date").alias("valid_to"), F.lit(None).cast("boolean").alias(
            "is_current"), *[c for c in columns if c != key])
    merged = merge_history(history, snaps, key, columns).select(*out_columns)
    sink_overwrite(merged, store, table)
    sink_append(files, store, log)
    return scan_table(spark, store, table)


def customers_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer version across export days, merged into the stored history."""
    out = ["CustomerID", "version", "valid_from", "valid_to", "is_current"] + [
        c for c in CUSTOMER_COLUMNS if c != "CustomerID"]
    return history_of_files(spark, job_store(spark, data_dir), feed_lines(spark, data_dir), "customers_history",
                            "customers", "CustomerID", CUSTOMER_COLUMNS, out)


def account_versions(records: DataFrame) -> DataFrame:
    snaps = daily_snapshots(records, "accounts", ACCOUNT_COLUMNS, "AccountID")
    hist = version_history(snaps, "AccountID", ACCOUNT_COLUMNS)
    return hist.select("AccountID", "version", "valid_from", "valid_to", "is_current", "Status", "CloseDate",
                       F.col("CurrentBalance").try_cast("decimal(18,2)").alias("CurrentBalance"))


def accounts_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account version across export days (balances, closures, reopenings), merged and stored."""
    store = job_store(spark, data_dir)
    out = ["AccountID", "version", "valid_from", "valid_to", "is_current"] + [
        c for c in ACCOUNT_COLUMNS if c != "AccountID"]
    full = history_of_files(spark, store, feed_lines(spark, data_dir), "accounts_history_full", "accounts", "AccountID",
                            ACCOUNT_COLUMNS, out)
    return full.select("AccountID", "version", "valid_from", "valid_to", "is_current", "Status", "CloseDate",
                       F.col("CurrentBalance").try_cast("decimal(18,2)").alias("CurrentBalance"))


def transactions_first_seen(records: DataFrame) -> DataFrame:
    """One row per TransactionID from its first copy across exports, with copies and lateness."""
    t = records.where(F.col("table_name") == "transactions")
    rec = F.col("record")
    typed = t.select(
        feed_date(F.col("feed_file")).alias("feed_date"), "feed_file", "line_no",
        field(rec, "TransactionID").try_cast("bigint").alias("TransactionID"),
        field(rec, "AccountID").try_cast("bigint").alias("AccountID"),
        parse_timestamp(field(rec, "TransactionDateTime")).alias("TransactionDateTime"),
        field(rec, "Amount").try_cast("decimal(18,2)").alias("Amount"),
    ).where(F.col("TransactionID").isNotNull())
    first = typed.groupBy("TransactionID").agg(
        F.min(F.struct("feed_date", "feed_file", "line_no", "AccountID", "TransactionDateTime", "Amount")).alias("_f"),
        F.count("*").alias("copies"))
    ts = F.col("_f.TransactionDateTime")
    return first.select(
        "TransactionID", F.col("_f.AccountID").alias("AccountID"), ts.alias("TransactionDateTime"),
        F.col("_f.Amount").alias("Amount"), F.col("_f.feed_date").alias("first_feed_date"), "copies",
        (F.datediff(F.col("_f.feed_date"), utc_date(ts)) - 1).cast("int").alias("late_days"))


def feed_transactions_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions de-duplicated across daily exports, keeping the first copy."""
    return transactions_first_seen(_records(spark, data_dir))


def transactions_with_account_version_of(records: DataFrame) -> DataFrame:
    """As-of join: each first-seen transaction with the account version valid on its UTC date.

    Versions per account are bounded by the number of export days; the
    version table is broadcast only when its measured size allows; beyond it, hot accounts are split.
    """
    tx = transactions_first_seen(records)
    versions = account_versions(records).select(
        F.col("AccountID").alias("_acc"), "version", "valid_from", "valid_to", "Status", "CurrentBalance")
    day = utc_date(F.col("TransactionDateTime"))
    valid = (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))
    j = join_measured(tx, versions, "AccountID", "_acc", "left", valid)
    return j.select("TransactionID", "AccountID", "TransactionDateTime", "version", "Status", "CurrentBalance")


def transactions_with_account_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each exported transaction with the version of its account valid on its date."""
    return transactions_with_account_version_of(_records(spark, data_dir))
