"""Extracts for people outside the bank's core systems: masked rows for analysts, exposures for the regulator."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerloom.functions.time import utc_date
from ledgerloom.operators.joins import customer_transaction_details_of
from ledgerloom.plans.common import read_table
from ledgerloom.plans.hierarchy import shared_contact_groups_of

#: Silver columns that leave unchanged.
COPIED = ["Amount", "TransactionCurrency", "Channel", "MerchantCategory", "BranchID", "AccountTypeID", "AccountStatus"]
MASKING_KEY = "spark.ledgerloom.masking.key"


def keyed_token(value: Column, purpose: str, key: bytes) -> Column:
    """HMAC-SHA-256 of a value as hex text: without ``key`` nobody can work out the token of a known id.

    ``purpose`` keeps the tokens of different columns apart.  The key is hashed to one block, as the standard
    does with long keys; it stands in the query plan, so plans of this job are as secret as the key.
    """
    from hashlib import sha256

    block = sha256(key).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in block)) for pad in (0x36, 0x5C))
    message = F.encode(F.concat(F.lit(f"{purpose}:"), value.cast("string")), "UTF-8")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def masked_silver(silver: DataFrame, key: bytes) -> DataFrame:
    """Silver rows with tokens for ids, years for birth dates and no other personal details."""
    tokens = [keyed_token(F.col(c), name, key).alias(f"{name}_token") for name, c in
              (("transaction", "TransactionID"), ("account", "AccountID"), ("customer", "CustomerID"))]
    return silver.select(
        *tokens, utc_date(F.col("TransactionDateTime")).alias("txn_date"), *COPIED,
        F.year(utc_date(F.col("DateOfBirth"))).alias("birth_year"), "CustomerSegment", "County")


def masked_silver_extract(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """The silver table for analysts.

    ``key`` defaults to the session's ``spark.ledgerloom.masking.key``; without one a key is drawn for this run, so that
    tokens of different runs can't be linked.
    """
    if key is None:
        named = spark.conf.get(MASKING_KEY, None)
        key = named.encode() if named else secrets.token_bytes(32)
    tables = [read_table(spark, data_dir, t) for t in ("transactions", "accounts", "customers")]
    return masked_silver(customer_transaction_details_of(*tables), key)


def connected_exposure_of(customers: DataFrame, loans: DataFrame, accounts: DataFrame) -> DataFrame:
    """Open lending and overdrafts per group of customers linked by shared contacts; others are groups of their own."""
    groups = shared_contact_groups_of(customers).select("CustomerID", "group_id")
    members = customers.select("CustomerID").where("CustomerID IS NOT NULL").distinct().join(groups, "CustomerID", "left").select(
        "CustomerID", F.coalesce("group_id", "CustomerID").alias("group_id"))
    running = F.coalesce(F.lower(F.trim("Status")) != "closed", F.lit(True))
    # Both tables are summed per customer first, so that a customer with very many rows is one row in the join.
    lent = loans.where(running).groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("PrincipalAmount").alias("lent"))
    owed = accounts.where("CurrentBalance < 0").groupBy("CustomerID").agg((-F.sum("CurrentBalance")).alias("owed"))
    per_group = members.join(lent, "CustomerID", "left").join(owed, "CustomerID", "left").groupBy("group_id").agg(
        F.count(F.lit(1)).alias("customers"), F.coalesce(F.sum("loans"), F.lit(0)).alias("loans"),
        F.coalesce(F.sum("lent"), F.lit(0)).cast("decimal(28,2)").alias("loan_principal"),
        F.coalesce(F.sum("owed"), F.lit(0)).cast("decimal(28,2)").alias("overdrawn"))
    exposed = per_group.withColumn("exposure", (F.col("loan_principal") + F.col("overdrawn")).cast("decimal(28,2)")).where(
        "exposure > 0")
    total = exposed.agg(F.sum("exposure").alias("_total"))  # one row
    return exposed.join(F.broadcast(total)).select(
        "*", (F.col("exposure").cast("double") / F.col("_total").cast("double")).alias("share")).drop("_total")


def connected_customer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total lending and overdrafts per group of connected customers."""
    return connected_exposure_of(*[read_table(spark, data_dir, t) for t in ("customers", "loans", "accounts")])
