"""Data quality: rows the joins drop, exact repeats and conflicting identifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.joins import hot_keys, skew_split_join
from ledgerloom.plans.common import read_table

TRANSACTION_COLUMNS = [
    "TransactionID", "AccountID", "TransactionTypeID", "TransactionDateTime", "Amount", "Currency",
    "Channel", "MerchantCategory", "Description", "BalanceAfter", "EmployeeID",
]


def orphan_transactions_of(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transactions the silver join drops because their account is missing.

    A left anti join keeps NULL keys (they never match), so one join yields
    both reasons.  Hot accounts are checked against a broadcast of their few
    ids, the rest by a shuffle join.
    """
    known = accounts.where(F.col("AccountID").isNotNull()).select(F.col("AccountID").alias("_acc")).distinct()
    lost = skew_split_join(transactions, known, "AccountID", "_acc", hot_keys(transactions, "AccountID"),
                           "left_anti")
    reason = F.when(F.col("AccountID").isNull(), "null_account").otherwise("no_account")
    return lost.select("TransactionID", "AccountID", "TransactionDateTime", "Amount", reason.alias("reason"))


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction rows whose account is NULL or does not exist."""
    return orphan_transactions_of(read_table(spark, data_dir, "transactions"), read_table(spark, data_dir, "accounts"))


def orphan_accounts_of(accounts: DataFrame, customers: DataFrame, account_types: DataFrame) -> DataFrame:
    """Account rows with a missing customer or an unknown account type, one row per reason."""
    cust = customers.where(F.col("CustomerID").isNotNull()).select("CustomerID").distinct() \
        .withColumn("_has_customer", F.lit(True))
    types = account_types.where(F.col("AccountTypeID").isNotNull()).select("AccountTypeID").distinct() \
        .withColumn("_has_type", F.lit(True))
    j = accounts.select("AccountID", "CustomerID", "AccountTypeID") \
        .join(cust, "CustomerID", "left").join(types, "AccountTypeID", "left")
    reasons = F.array(
        F.when(F.col("CustomerID").isNull(), F.lit("null_customer")),
        F.when(F.col("CustomerID").isNotNull() & F.col("_has_customer").isNull(), F.lit("no_customer")),
        F.when(F.col("AccountTypeID").isNull(), F.lit("null_type")),
        F.when(F.col("AccountTypeID").isNotNull() & F.col("_has_type").isNull(), F.lit("no_type")),
    )
    out = j.select("AccountID", "CustomerID", "AccountTypeID",
                   F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))
    return out


def orphan_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account rows whose customer is missing or whose account type is unknown."""
    return orphan_accounts_of(read_table(spark, data_dir, "accounts"), read_table(spark, data_dir, "customers"),
                              read_table(spark, data_dir, "account_types"))


def transactions_exact_dedup_of(transactions: DataFrame) -> DataFrame:
    """Distinct transaction rows with their number of copies (NULL equals NULL)."""
    return transactions.groupBy(*TRANSACTION_COLUMNS).agg(F.count("*").alias("copies"))


def transactions_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated transaction rows removed; differing rows sharing an id kept."""
    return transactions_exact_dedup_of(read_table(spark, data_dir, "transactions"))


def _differs(c: str) -> Column:
    """Across a group: true when the values of ``c`` are not all equal, NULL counting as a value."""
    nulls = F.count_if(F.col(c).isNull())
    return F.coalesce(F.min(c) != F.max(c), F.lit(False)) | ((nulls > 0) & (F.count(c) > 0))


def transaction_id_conflicts_of(transactions: DataFrame) -> DataFrame:
    """TransactionIDs carried by differing rows, with the competing amounts.

    Rows are first reduced to distinct versions with their copy counts, so the
    per-id work is over versions, not over repeated copies.
    """
    versions = transactions_exact_dedup_of(transactions)
    others = [c for c in TRANSACTION_COLUMNS if c != "TransactionID"]
    per_id = versions.groupBy("TransactionID").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count("*").alias("versions"),
        F.array_sort(F.collect_set("Amount")).alias("amounts"),
        *[_differs(c).alias(f"_d_{c}") for c in others],
    )
    names = F.filter(F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in others]), lambda x: x.isNotNull())
    return per_id.where(F.col("versions") >= 2).select(
        "TransactionID", "rows", "versions", "amounts", names.alias("differing_columns"))


def transaction_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """TransactionIDs carried by rows that differ, such as corrections."""
    return transaction_id_conflicts_of(read_table(spark, data_dir, "transactions"))
