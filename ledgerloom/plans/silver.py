"""The silver job: stored transactions, accounts and customers to one wide table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.joins import customer_transaction_details_of
from ledgerloom.plans.common import feed_lines, job_store, read_table
from ledgerloom.plans.loads import load_typed_feed
from ledgerloom.registry import bank_registry
from ledgerloom.sources.sinks import Store, scan_table, sink_overwrite

SILVER_TABLE = "customer_transaction_details"


def build_silver(spark: SparkSession, store: Store, transactions: DataFrame, accounts: DataFrame,
                 customers: DataFrame) -> DataFrame:
    """Join, overwrite the silver table and return it as stored."""
    sink_overwrite(customer_transaction_details_of(transactions, accounts, customers), store, SILVER_TABLE)
    return scan_table(spark, store, SILVER_TABLE)


def customer_transaction_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver join of the stored transactions, accounts and customers in ``data_dir``."""
    return build_silver(
        spark, job_store(spark, data_dir),
        read_table(spark, data_dir, "transactions"),
        read_table(spark, data_dir, "accounts"),
        read_table(spark, data_dir, "customers"),
    )


def feed_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed load of the daily exports, then the silver join of the loaded tables.

    The silver table is built only after every bronze table was written.
    """
    store = job_store(spark, data_dir)
    registry = bank_registry()
    load_typed_feed(spark, feed_lines(spark, data_dir), store, registry)
    bronze = {name: scan_table(spark, store, registry[name].target)
              for name in ("TRANSACTIONS", "ACCOUNTS", "CUSTOMERS")}
    return build_silver(spark, store, bronze["TRANSACTIONS"], bronze["ACCOUNTS"], bronze["CUSTOMERS"])
