"""Transactions and accounts stored by account, so that jobs which join them again and again move no rows.

Both tables are kept in as many buckets by ``AccountID``, and a join reads bucket with bucket.  Transactions of busy
accounts, and those without an account, would fill single buckets; they are kept in a plain table of their own and meet
the few accounts they belong to by broadcast.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.joins import SILVER_COLUMNS, hot_keys, join_transactions_accounts
from ledgerloom.operators.sizing import broadcast_if_small, materialize_small
from ledgerloom.plans.common import job_store, read_table

KEY = "AccountID"


@dataclass(frozen=True)
class ByAccount:
    """The stored tables, and the accounts whose transactions lie in ``busy_transactions``."""

    transactions: DataFrame
    busy_transactions: DataFrame
    accounts: DataFrame
    busy: list


def _bucketed(df: DataFrame, name: str, root: str, buckets: int) -> DataFrame:
    """``df`` as the named table, one sorted file a bucket; files of an earlier table of that name stay where they are."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    df.repartition(buckets, KEY).write.bucketBy(buckets, KEY).sortBy(KEY).option(
        "path", f"{root}/{name}-{uuid.uuid4().hex}").saveAsTable(name)
    return spark.table(name)


def store_by_account(transactions: DataFrame, accounts: DataFrame, root: str, name: str, buckets: int | None = None) -> ByAccount:
    """Store both tables by account under ``root``; their names in the catalog start with ``name``.

    ``buckets`` is the number of shuffle partitions unless given.
    """
    spark = transactions.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    busy = hot_keys(transactions, KEY)
    apart = F.col(KEY).isNull() | F.col(KEY).isin(busy)
    plain = f"{root}/{name}_busy-{uuid.uuid4().hex}"
    transactions.where(apart).write.parquet(plain)
    return ByAccount(_bucketed(transactions.where(~apart), f"{name}_transactions", root, buckets),
                     spark.read.schema(transactions.schema).parquet(plain),
                     _bucketed(accounts, f"{name}_accounts", root, buckets), busy)


def join_by_account(tables: ByAccount) -> DataFrame:
    """Every match of a transaction with its account; NULL and unknown accounts drop out and repeated ones multiply."""
    few = broadcast_if_small(*materialize_small(tables.accounts.where(F.col(KEY).isin(tables.busy))))
    joined = join_transactions_accounts(tables.transactions, tables.accounts).unionByName(
        join_transactions_accounts(tables.busy_transactions, few))
    names = [F.col(f"{side}_{source}").alias(name) for side, source, name in SILVER_COLUMNS if side != "c"]
    return joined.select(*names, F.col("a_CustomerID").alias("CustomerID"))


def transactions_with_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction with the account it belongs to, from tables stored by account."""
    root = job_store(spark, data_dir).root
    name = "by_account_" + root.rsplit("-", 1)[-1]
    return join_by_account(store_by_account(read_table(spark, data_dir, "transactions"), read_table(spark, data_dir, "accounts"),
                                            f"{root}/by_account", name))
