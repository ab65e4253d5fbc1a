"""Per-account activity patterns: sessions, velocity, rolling spend, balance breaks, pass-through movements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import SUM_TYPE, total
from ledgerloom.functions.time import utc_date
from ledgerloom.operators.ordered import count_ahead_in_key, previous_in_key, running_max_in_key, time_bucket
from ledgerloom.plans.common import read_table
from ledgerloom.plans.quality import TRANSACTION_COLUMNS

MINUTE_MICROS = 60_000_000


def _timed(transactions: DataFrame) -> DataFrame:
    return transactions.where(F.col("AccountID").isNotNull() & F.col("TransactionDateTime").isNotNull())


def account_sessions_of(transactions: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """Bursts of activity per account separated by at least ``idle_minutes`` of quiet."""
    t = _timed(transactions).select("AccountID", "TransactionDateTime", "Amount") \
        .withColumn("_bucket", time_bucket(F.col("TransactionDateTime")))
    prev = previous_in_key(t, "AccountID", ["TransactionDateTime"], ["TransactionDateTime"], "_bucket")
    gap = F.unix_micros("TransactionDateTime") - F.unix_micros(F.col("_prev.TransactionDateTime"))
    starts = F.col("_prev").isNull() | (gap >= F.lit(idle_minutes * MINUTE_MICROS))
    marked = prev.withColumn("_start", F.when(starts, F.col("TransactionDateTime"))).drop("_prev")
    tagged = running_max_in_key(marked, "AccountID", ["TransactionDateTime"], F.col("_start"), "_bucket",
                                "session_start")
    return tagged.groupBy("AccountID", "session_start").agg(
        F.max("TransactionDateTime").alias("session_end"),
        F.count("*").alias("txn_count"),
        total(F.col("Amount")).alias("net_amount"),
    )


def account_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's transactions grouped into sessions split by 30 idle minutes."""
    return account_sessions_of(read_table(spark, data_dir, "transactions"))


def transaction_velocity_alerts_of(transactions: DataFrame, min_count: int = 5, minutes: int = 10) -> DataFrame:
    """Accounts with ``min_count`` or more distinct transactions within ``minutes``."""
    t = _timed(transactions).select(*TRANSACTION_COLUMNS).distinct().select("AccountID", "TransactionDateTime")
    counted = count_ahead_in_key(t, "AccountID", "TransactionDateTime", minutes * MINUTE_MICROS)
    hits = counted.where(F.col("ahead") >= min_count)
    return hits.groupBy("AccountID", F.col("TransactionDateTime").alias("window_start")).agg(
        F.max("ahead").cast("bigint").alias("txn_count"))


def transaction_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts making five or more transactions within ten minutes."""
    return transaction_velocity_alerts_of(read_table(spark, data_dir, "transactions"))


def rolling_30_day_spend_of(transactions: DataFrame, days: int = 30) -> DataFrame:
    """Outgoing spend and transaction count over the ``days`` days ending each active day.

    Rows are reduced to one per (account, day) first; the range window then
    runs over an account's active days only, which the time span bounds.
    """
    t = _timed(transactions).where(F.col("Amount").isNotNull())
    daily = t.groupBy("AccountID", utc_date(F.col("TransactionDateTime")).alias("day")).agg(
        F.coalesce(F.sum(F.when(F.col("Amount") < 0, F.col("Amount"))), F.lit(0)).alias("_spend"),
        F.count("*").alias("_n"))
    frame = Window.partitionBy("AccountID").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "AccountID", "day",
        (-F.sum("_spend").over(frame)).cast(SUM_TYPE).alias("spend_30d"),
        F.sum("_n").over(frame).cast("bigint").alias("txn_30d"))


def rolling_30_day_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and active day, spend over the thirty days ending that day."""
    return rolling_30_day_spend_of(read_table(spark, data_dir, "transactions"))


def running_balance_breaks_of(transactions: DataFrame) -> DataFrame:
    """Transactions whose reported balance is not the previous balance plus the amount."""
    t = transactions.select(*TRANSACTION_COLUMNS).distinct().where(
        F.col("AccountID").isNotNull() & F.col("TransactionDateTime").isNotNull()
        & F.col("Amount").isNotNull() & F.col("BalanceAfter").isNotNull()
    ).select("AccountID", "TransactionID", "TransactionDateTime", "Amount", "BalanceAfter") \
        .withColumn("_bucket", time_bucket(F.col("TransactionDateTime")))
    order = ["TransactionDateTime", "TransactionID", "Amount", "BalanceAfter"]
    prev = previous_in_key(t, "AccountID", order, ["BalanceAfter"], "_bucket")
    expected = (F.col("_prev.BalanceAfter") + F.col("Amount")).cast("decimal(20,2)")
    return prev.where(F.col("_prev").isNotNull() & (expected != F.col("BalanceAfter"))).select(
        "AccountID", "TransactionID", "TransactionDateTime", expected.alias("expected"),
        F.col("BalanceAfter").alias("reported"))


def running_balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose reported balance does not follow from the previous one."""
    return running_balance_breaks_of(read_table(spark, data_dir, "transactions"))


def pass_through_movements_of(transactions: DataFrame, least: str = "1000.00", hours: int = 48,
                              share: str = "0.9") -> DataFrame:
    """Incoming payments of at least ``least`` of which ``share`` or more leaves the account within ``hours``.

    Outflows are summed by running totals, read at each payment's time and at the end of its span.  Time is cut
    into buckets as long as the span and each outflow also counts in the bucket before its own, so a
    busy account is spread over many tasks.  Exact repeats of a transaction count once.
    """
    span = hours * 3_600_000_000
    rows = transactions.where("AccountID IS NOT NULL AND TransactionDateTime IS NOT NULL AND Amount IS NOT NULL").distinct() \
        .withColumn("_at", F.unix_micros("TransactionDateTime")).withColumn("_bucket", F.floor(F.col("_at") / span))
    payment = ["TransactionID", "AccountID", "TransactionDateTime", "Amount"]
    paid_in = rows.where(F.col("Amount") >= F.lit(least).cast("decimal(18,2)")).groupBy(*payment, "_at", "_bucket").agg(
        F.count("*").cast("int").alias("_rows"))
    reads = paid_in.withColumn("_end", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn(
        "_at", F.col("_at") + F.col("_end") * F.lit(span))
    outflows = rows.where("Amount < 0").select(
        "AccountID", "_at", (-F.col("Amount")).alias("_out"),
        F.explode(F.array(F.col("_bucket"), F.col("_bucket") - 1)).alias("_bucket"))
    so_far = Window.partitionBy("AccountID", "_bucket").orderBy("_at").rangeBetween(Window.unboundedPreceding, 0)
    read = reads.unionByName(outflows, allowMissingColumns=True).withColumns({
        "_count": F.count("_out").over(so_far), "_total": F.coalesce(F.sum("_out").over(so_far), F.lit(0)),
        "_last": F.max(F.when(F.col("_out").isNotNull(), F.col("_at"))).over(so_far)}).where("_end IS NOT NULL")
    sign = F.col("_end") * 2 - 1
    found = read.groupBy(*payment, "_rows").agg(
        F.sum(F.col("_count") * sign).alias("out_count"),
        (F.max(F.when(F.col("_end") == 1, F.col("_total"))) - F.max(F.when(F.col("_end") == 0, F.col("_total")))).cast(
            SUM_TYPE).alias("out_total"),
        F.timestamp_micros(F.max("_last")).alias("last_out_at"))
    return found.where(F.col("out_total") >= F.col("Amount") * F.lit(share).cast("decimal(4,3)")).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), "_rows"))).select(*payment, "out_count", "out_total", "last_out_at")


def pass_through_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large incoming payments that leave the same account within two days."""
    return pass_through_movements_of(read_table(spark, data_dir, "transactions"))
