"""Bounded-error summaries: distinct counts, quantiles and a reproducible sample.

These read the data once and keep a fixed-size sketch per group (HyperLogLog++
for distinct counts, Greenwald-Khanna for quantiles), so they scale to any
number of rows per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.time import utc_date
from ledgerloom.plans.common import read_table

# Relative standard deviation of the distinct-count sketches: 0.5% keeps every
# estimate well inside a 3% bound.
DISTINCT_RSD = 0.005
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_customers_per_category_of(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Estimated distinct customers per merchant category.

    Transactions are reduced to distinct (account, category) pairs before the
    join, which leaves the distinct customer count unchanged and removes the
    hot account's repeats before any shuffle.
    """
    pairs = transactions.where(F.col("MerchantCategory").isNotNull() & F.col("AccountID").isNotNull()) \
        .select("AccountID", "MerchantCategory").distinct()
    owners = accounts.where(F.col("CustomerID").isNotNull()).select("AccountID", "CustomerID").distinct()
    j = pairs.join(owners, "AccountID")
    return j.groupBy("MerchantCategory").agg(
        F.approx_count_distinct("CustomerID", DISTINCT_RSD).cast("double").alias("approx_customers"))


def approx_customers_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct customers spending in each merchant category."""
    return approx_customers_per_category_of(read_table(spark, data_dir, "transactions"),
                                            read_table(spark, data_dir, "accounts"))


def approx_daily_active_accounts_of(transactions: DataFrame) -> DataFrame:
    t = transactions.where(F.col("AccountID").isNotNull() & F.col("TransactionDateTime").isNotNull())
    return t.groupBy(utc_date(F.col("TransactionDateTime")).alias("day")).agg(
        F.approx_count_distinct("AccountID", DISTINCT_RSD).cast("double").alias("approx_accounts"))


def approx_daily_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct accounts transacting each UTC day."""
    return approx_daily_active_accounts_of(read_table(spark, data_dir, "transactions"))


def approx_amount_quantiles_of(transactions: DataFrame) -> DataFrame:
    size = F.abs(F.col("Amount"))
    t = transactions.where(F.col("Amount").isNotNull())
    q = t.groupBy("Channel").agg(
        F.count("*").alias("n"),
        F.percentile_approx(size, [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
    )
    return q.select("Channel", "n", *[F.col("_q")[i].cast("decimal(18,2)").alias(name)
                                      for i, name in enumerate(["p50", "p90", "p99"])])


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of transaction size per channel."""
    return approx_amount_quantiles_of(read_table(spark, data_dir, "transactions"))


def transaction_audit_sample_of(transactions: DataFrame, fraction: float = 0.01, seed: int = 20260701) -> DataFrame:
    """Each stored row kept independently with probability ``fraction``; the same seed and files give the same rows.

    A row is drawn by a hash of its file and its position there, so repeated rows are drawn on
    their own, the way files are split makes no difference, and nothing is shuffled.
    """
    cols = ["TransactionID", "AccountID", "Channel", "Amount", "TransactionDateTime"]
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return transactions.where(F.pmod(place, F.lit(1_000_000)) < int(fraction * 1_000_000)).select(*cols)


def transaction_audit_sample(spark: SparkSession, data_dir: str, seed: int = 20260701) -> DataFrame:
    """A reproducible one-percent random sample of transactions for manual audit."""
    return transaction_audit_sample_of(read_table(spark, data_dir, "transactions"), seed=seed)
