"""Bank reports over the stored tables.

Each report aggregates before it joins wherever the semantics allow, so the
largest table (transactions) is reduced per key with map-side combining
before any shuffle, and a hot account collapses to a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import SUM_TYPE, is_active, segment_of, total
from ledgerloom.functions.time import (plus_days, utc_date, utc_midnight, utc_month, utc_timestamp_literal,
                                       whole_days_between)
from ledgerloom.operators.joins import hot_keys, skew_split_join
from ledgerloom.plans.common import read_table

DEFAULT_AS_OF = "2026-07-01 00:00:00"


# ---------------------------------------------------------------------------
# Deposits and branches


def branch_balances_of(accounts: DataFrame, branches: DataFrame) -> DataFrame:
    per_branch = accounts.groupBy("BranchID").agg(
        F.count("*").alias("account_rows"),
        F.countDistinct("AccountID").alias("accounts"),
        total(F.col("CurrentBalance")).alias("total_balance"),
        F.count_if(F.col("CurrentBalance") < 0).alias("negative_rows"),
    )
    regions = branches.select("BranchID", "Region")
    return per_branch.join(regions, "BranchID", "left").select(
        "BranchID", "Region", "account_rows", "accounts", "total_balance", "negative_rows")


def branch_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account balances and counts per branch and region."""
    return branch_balances_of(read_table(spark, data_dir, "accounts"), read_table(spark, data_dir, "branches"))


def branch_scorecard_of(branches: DataFrame, employees: DataFrame, accounts: DataFrame,
                        loans: DataFrame) -> DataFrame:
    staff = employees.groupBy("BranchID").agg(F.count("*").alias("employees"))
    acc = accounts.groupBy("BranchID").agg(
        F.count("*").alias("account_rows"),
        F.countDistinct("CustomerID").alias("customers"),
        total(F.when(F.col("CurrentBalance") > 0, F.col("CurrentBalance"))).alias("deposits"),
        total(F.when(F.col("CurrentBalance") < 0, F.col("CurrentBalance"))).alias("overdrawn"),
    )
    lending = loans.groupBy("BranchID").agg(
        F.count("*").alias("loans"), total(F.col("PrincipalAmount")).alias("loan_principal"))
    out = branches.select("BranchID", "BranchName", "Region")
    for part in (staff, acc, lending):
        out = out.join(part, "BranchID", "left")
    zero = F.lit(0).cast(SUM_TYPE)
    return out.select(
        "BranchID", "BranchName", "Region",
        F.coalesce("employees", F.lit(0)).cast("bigint").alias("employees"),
        F.coalesce("account_rows", F.lit(0)).cast("bigint").alias("account_rows"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("deposits", zero).alias("deposits"),
        F.coalesce("overdrawn", zero).alias("overdrawn"),
        F.coalesce("loans", F.lit(0)).cast("bigint").alias("loans"),
        F.coalesce("loan_principal", zero).alias("loan_principal"),
    )


def branch_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff, accounts, customers, deposits and lending per branch."""
    return branch_scorecard_of(
        read_table(spark, data_dir, "branches"), read_table(spark, data_dir, "employees"),
        read_table(spark, data_dir, "accounts"), read_table(spark, data_dir, "loans"))


# ---------------------------------------------------------------------------
# Transaction activity


def monthly_account_activity_of(transactions: DataFrame) -> DataFrame:
    t = transactions.where(F.col("AccountID").isNotNull() & F.col("TransactionDateTime").isNotNull())
    amount = F.col("Amount")
    agg = t.groupBy("AccountID", utc_month(F.col("TransactionDateTime")).alias("month")).agg(
        F.count("*").alias("txn_count"),
        total(F.when(amount < 0, amount)).alias("debit_total"),
        total(F.when(amount > 0, amount)).alias("credit_total"),
    )
    return agg.withColumn("net", (F.col("debit_total") + F.col("credit_total")).cast(SUM_TYPE))


def monthly_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, debits, credits and net per account and UTC month."""
    return monthly_account_activity_of(read_table(spark, data_dir, "transactions"))


def account_monthly_statements_of(accounts: DataFrame, transactions: DataFrame, start: str = "2026-01-01 00:00:00",
                                  end: str = DEFAULT_AS_OF) -> DataFrame:
    """Opening balance, money in and out, and closing balance per account and UTC month, quiet months included.

    ``CurrentBalance`` is the balance at ``end``; earlier ones follow by taking back the later months' amounts.
    Exact repeats of a transaction count once.  An account stored with differing balances has NULL balances.
    """
    first, last = utc_timestamp_literal(start), utc_timestamp_literal(end)
    at, amount = F.col("TransactionDateTime"), F.col("Amount")
    moved = transactions.where(F.col("AccountID").isNotNull() & amount.isNotNull() & (at >= first) & (at < last)) \
        .distinct().groupBy("AccountID", utc_month(at).alias("month")).agg(
        F.count("*").alias("txn_count"),
        total(F.when(amount > 0, amount)).alias("money_in"),
        total(F.when(amount < 0, -amount)).alias("money_out"))
    balance = F.when(F.min("CurrentBalance") == F.max("CurrentBalance"), F.min("CurrentBalance"))
    final_month = utc_month(F.timestamp_micros(F.unix_micros(last) - 1))
    months = accounts.groupBy("AccountID").agg(balance.alias("_balance")).withColumn(
        "month", F.explode(F.sequence(utc_month(first), final_month, F.expr("INTERVAL 1 MONTH"))))
    none = F.lit(0).cast(SUM_TYPE)
    filled = months.join(moved, ["AccountID", "month"], "left").withColumns({
        "txn_count": F.coalesce("txn_count", F.lit(0)).cast("bigint"),
        "money_in": F.coalesce("money_in", none), "money_out": F.coalesce("money_out", none)})
    later = Window.partitionBy("AccountID").orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    closing = F.col("_balance") - F.coalesce(F.sum(F.col("money_in") - F.col("money_out")).over(later), none)
    return filled.withColumn("closing_balance", closing.cast(SUM_TYPE)).select(
        "AccountID", "month", "txn_count",
        (F.col("closing_balance") - F.col("money_in") + F.col("money_out")).cast(SUM_TYPE).alias("opening_balance"),
        "money_in", "money_out", "closing_balance")


def account_monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly statement figures of every account for the first half of 2026."""
    return account_monthly_statements_of(read_table(spark, data_dir, "accounts"), read_table(spark, data_dir, "transactions"))


def daily_channel_volume_of(transactions: DataFrame) -> DataFrame:
    t = transactions.where(F.col("TransactionDateTime").isNotNull())
    return t.groupBy(utc_date(F.col("TransactionDateTime")).alias("day"), "Channel").agg(
        F.count("*").alias("txn_count"),
        total(F.abs(F.col("Amount"))).alias("gross_value"),
        total(F.col("Amount")).alias("net_value"),
        F.countDistinct("AccountID").alias("accounts"),
    )


def daily_channel_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily transaction counts and values per channel."""
    return daily_channel_volume_of(read_table(spark, data_dir, "transactions"))


def card_spend(transactions: DataFrame) -> DataFrame:
    """Card purchases: rows with a merchant category and a negative amount."""
    return transactions.where(F.col("MerchantCategory").isNotNull() & (F.col("Amount") < 0))


def _spend_per_account(transactions: DataFrame) -> DataFrame:
    """Card spend pre-aggregated per (account, category) before any join."""
    return card_spend(transactions).groupBy("AccountID", "MerchantCategory").agg(
        F.count("*").alias("_rows"), F.sum("Amount").alias("_amount"))


def segment_category_spend_of(transactions: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Card spend per segment and category over the silver join.

    Spend is summed per (account, category) first, then joined to the
    account's customers; the join multiplies pre-aggregated rows exactly as it
    would multiply the raw ones.
    """
    spend = _spend_per_account(transactions)
    owners = accounts.select("AccountID", "CustomerID").join(
        customers.select("CustomerID", segment_of(F.col("CustomerSegment")).alias("segment")), "CustomerID")
    joined = spend.join(owners, "AccountID")
    return joined.groupBy("segment", "MerchantCategory").agg(
        F.sum("_rows").cast("bigint").alias("txn_rows"),
        F.countDistinct("CustomerID").alias("customers"),
        (-F.sum("_amount")).cast(SUM_TYPE).alias("spend"),
    )


def segment_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card spend per customer segment and merchant category, through the silver join."""
    return segment_category_spend_of(read_table(spark, data_dir, "transactions"),
                                     read_table(spark, data_dir, "accounts"),
                                     read_table(spark, data_dir, "customers"))


def spend_rollup_of(transactions: DataFrame, accounts: DataFrame, customers: DataFrame,
                    branches: DataFrame) -> DataFrame:
    """Card spend by region, segment and category with subtotals (ROLLUP)."""
    spend = _spend_per_account(transactions)
    owners = accounts.select("AccountID", "CustomerID", "BranchID").join(
        customers.select("CustomerID", segment_of(F.col("CustomerSegment")).alias("segment")), "CustomerID")
    joined = spend.join(owners, "AccountID").join(branches.select("BranchID", "Region"), "BranchID", "left")
    rolled = joined.rollup("Region", "segment", "MerchantCategory").agg(
        F.sum("_rows").cast("bigint").alias("txn_rows"),
        (-F.sum("_amount")).cast(SUM_TYPE).alias("spend"),
        (F.grouping("Region") + F.grouping("segment") + F.grouping("MerchantCategory")).cast("int").alias("level"),
    )
    return rolled.select("Region", "segment", "MerchantCategory", "level", "txn_rows", "spend")


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card spend rolled up by region, customer segment and merchant category."""
    return spend_rollup_of(read_table(spark, data_dir, "transactions"), read_table(spark, data_dir, "accounts"),
                           read_table(spark, data_dir, "customers"), read_table(spark, data_dir, "branches"))


def top_categories_monthly_of(transactions: DataFrame, k: int = 3) -> DataFrame:
    t = card_spend(transactions).where(F.col("TransactionDateTime").isNotNull())
    monthly = t.groupBy(utc_month(F.col("TransactionDateTime")).alias("month"), "MerchantCategory").agg(
        (-F.sum("Amount")).cast(SUM_TYPE).alias("spend"))
    ranked = monthly.withColumn("rank", F.rank().over(Window.partitionBy("month").orderBy(F.col("spend").desc())))
    return ranked.where(F.col("rank") <= k).select("month", F.col("rank").cast("int"), "MerchantCategory", "spend")


def top_categories_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three merchant categories with the most card spend in each month (ties kept)."""
    return top_categories_monthly_of(read_table(spark, data_dir, "transactions"))


def largest_transactions_per_account_of(transactions: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` transactions by absolute amount per account.

    The filter on ``row_number`` lets Spark limit each account's rows inside
    every task before the shuffle, so a hot account moves only ``k`` rows per
    task.
    """
    t = transactions.where(F.col("AccountID").isNotNull() & F.col("Amount").isNotNull())
    order = Window.partitionBy("AccountID").orderBy(
        F.abs(F.col("Amount")).desc(), F.col("Amount").desc(),
        F.col("TransactionDateTime").desc_nulls_last(), F.col("TransactionID").asc())
    ranked = t.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return ranked.select("AccountID", F.col("position").cast("int"), "TransactionID", "Amount", "TransactionDateTime")


def largest_transactions_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three largest transactions by absolute amount for every account."""
    return largest_transactions_per_account_of(read_table(spark, data_dir, "transactions"))


def heavy_hitter_accounts_of(transactions: DataFrame, share: float = 0.01) -> DataFrame:
    """Accounts holding at least ``share`` of all transaction rows with an account.

    The total is one scalar computed first; it reaches the plan as a literal,
    so no cross join or global window is needed.
    """
    t = transactions.where(F.col("AccountID").isNotNull())
    n = t.count()
    per_account = t.groupBy("AccountID").agg(
        F.count("*").alias("txn_rows"), total(F.abs(F.col("Amount"))).alias("value"))
    return per_account.where(F.col("txn_rows") >= F.lit(share * n)).select(
        "AccountID", "txn_rows", (F.col("txn_rows") / F.lit(float(n))).cast("double").alias("share"), "value")


def heavy_hitter_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that alone carry at least one percent of all transactions."""
    return heavy_hitter_accounts_of(read_table(spark, data_dir, "transactions"))


def employee_branch_volume_of(employees: DataFrame, transactions: DataFrame) -> DataFrame:
    per_emp = transactions.where(F.col("EmployeeID").isNotNull()).groupBy("EmployeeID").agg(
        F.count("*").alias("txn_count"),
        total(F.abs(F.col("Amount"))).alias("value"),
        F.min("TransactionDateTime").alias("first_at"),
        F.max("TransactionDateTime").alias("last_at"),
    )
    return employees.select("EmployeeID", "BranchID").join(per_emp, "EmployeeID", "left").select(
        "EmployeeID", "BranchID",
        F.coalesce("txn_count", F.lit(0)).cast("bigint").alias("txn_count"),
        F.coalesce("value", F.lit(0).cast(SUM_TYPE)).alias("value"),
        "first_at", "last_at",
    )


def employee_branch_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch transactions processed per employee and their value."""
    return employee_branch_volume_of(read_table(spark, data_dir, "employees"),
                                     read_table(spark, data_dir, "transactions"))


# ---------------------------------------------------------------------------
# Customers and compliance


def customer_overview_of(customers: DataFrame, accounts: DataFrame, cards: DataFrame, loans: DataFrame,
                         transactions: DataFrame) -> DataFrame:
    """The customer single view: accounts, balances, cards, loans, last activity.

    Cards and transactions are reduced per account first and only then
    attached to the account's customer.
    """
    owned = accounts.where(F.col("CustomerID").isNotNull())
    acc = owned.groupBy("CustomerID").agg(
        F.countDistinct("AccountID").alias("accounts"),
        F.countDistinct(F.when(is_active(F.col("Status")), F.col("AccountID"))).alias("active_accounts"),
        total(F.col("CurrentBalance")).alias("total_balance"),
    )
    pairs = owned.where(F.col("AccountID").isNotNull()).select("CustomerID", "AccountID").distinct()
    cards_per_acc = cards.where(F.col("AccountID").isNotNull()).groupBy("AccountID").agg(F.count("*").alias("_cards"))
    last_per_acc = transactions.where(F.col("AccountID").isNotNull()).groupBy("AccountID").agg(
        F.max("TransactionDateTime").alias("_last"))
    per_acc = cards_per_acc.join(last_per_acc, "AccountID", "full")
    via_acc = pairs.join(per_acc, "AccountID").groupBy("CustomerID").agg(
        F.sum("_cards").alias("cards"), F.max("_last").alias("last_transaction_at"))
    lend = loans.where(F.col("CustomerID").isNotNull()).groupBy("CustomerID").agg(
        F.count("*").alias("loans"), total(F.col("PrincipalAmount")).alias("loan_principal"))
    out = customers.select("CustomerID").distinct()
    for part in (acc, via_acc, lend):
        out = out.join(part, "CustomerID", "left")
    zero = F.lit(0).cast(SUM_TYPE)
    return out.select(
        "CustomerID",
        F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
        F.coalesce("active_accounts", F.lit(0)).cast("bigint").alias("active_accounts"),
        F.coalesce("total_balance", zero).alias("total_balance"),
        F.coalesce("cards", F.lit(0)).cast("bigint").alias("cards"),
        F.coalesce("loans", F.lit(0)).cast("bigint").alias("loans"),
        F.coalesce("loan_principal", zero).alias("loan_principal"),
        "last_transaction_at",
    )


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer with accounts, balances, cards, loans and last activity."""
    return customer_overview_of(*[read_table(spark, data_dir, n)
                                  for n in ("customers", "accounts", "cards", "loans", "transactions")])


def kyc_exceptions_of(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    kyc = customers.groupBy("CustomerID").agg(
        F.bool_or(F.coalesce(F.lower(F.trim(F.col("KYCStatus"))) == "verified", F.lit(False))).alias("_verified"),
        F.array_sort(F.collect_set(F.trim(F.col("KYCStatus")))).alias("kyc_statuses"),
    )
    active = accounts.where(is_active(F.col("Status"))).select("AccountID", "CustomerID").distinct()
    return active.join(kyc.where(~F.col("_verified")), "CustomerID").select("AccountID", "CustomerID", "kyc_statuses")


def kyc_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active accounts whose customer has no verified identity check."""
    return kyc_exceptions_of(read_table(spark, data_dir, "accounts"), read_table(spark, data_dir, "customers"))


def currency_mismatch_transactions_of(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    t = transactions.where(F.col("Currency").isNotNull() & F.col("AccountID").isNotNull()).select(
        "TransactionID", "AccountID", "Amount", F.col("Currency").alias("TransactionCurrency"))
    a = accounts.where(F.col("Currency").isNotNull()).select(
        F.col("AccountID").alias("_acc"), F.col("Currency").alias("AccountCurrency"))
    joined = skew_split_join(t, a, "AccountID", "_acc", hot_keys(transactions, "AccountID"))
    differ = F.upper(F.trim("TransactionCurrency")) != F.upper(F.trim("AccountCurrency"))
    return joined.where(differ).select("TransactionID", "AccountID", "Amount", "TransactionCurrency", "AccountCurrency")


def currency_mismatch_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions booked in a currency other than their account's."""
    return currency_mismatch_transactions_of(read_table(spark, data_dir, "transactions"),
                                             read_table(spark, data_dir, "accounts"))


# ---------------------------------------------------------------------------
# Account health


def _with_type(accounts: DataFrame, account_types: DataFrame, *cols: str) -> DataFrame:
    return accounts.join(account_types.select("AccountTypeID", *cols), "AccountTypeID")


def overdraft_breaches_of(accounts: DataFrame, account_types: DataFrame) -> DataFrame:
    j = _with_type(accounts, account_types, "OverdraftLimit")
    breach = F.col("CurrentBalance") < -F.col("OverdraftLimit")
    return j.where(breach).select(
        "AccountID", "AccountTypeID", "CurrentBalance", "OverdraftLimit",
        (-F.col("CurrentBalance") - F.col("OverdraftLimit")).cast("decimal(20,2)").alias("excess"))


def overdraft_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts overdrawn beyond their account type's overdraft limit."""
    return overdraft_breaches_of(read_table(spark, data_dir, "accounts"), read_table(spark, data_dir, "account_types"))


def min_balance_breaches_of(accounts: DataFrame, account_types: DataFrame) -> DataFrame:
    j = _with_type(accounts, account_types, "MinBalance")
    keep = is_active(F.col("Status")) & (F.col("CurrentBalance") < F.col("MinBalance"))
    return j.where(keep).select(
        "AccountID", "AccountTypeID", "CurrentBalance", "MinBalance",
        (F.col("MinBalance") - F.col("CurrentBalance")).cast("decimal(20,2)").alias("shortfall"))


def min_balance_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active accounts below the minimum balance of their account type."""
    return min_balance_breaches_of(read_table(spark, data_dir, "accounts"),
                                   read_table(spark, data_dir, "account_types"))


def monthly_interest_estimate_of(accounts: DataFrame, account_types: DataFrame) -> DataFrame:
    j = _with_type(accounts, account_types, "InterestRate").where(F.col("CurrentBalance") > 0)
    interest = F.round(F.col("CurrentBalance") * F.col("InterestRate") / F.lit(12), 2).cast("decimal(18,2)")
    return j.select("AccountID", "AccountTypeID", "CurrentBalance", "InterestRate",
                    interest.alias("monthly_interest"))


def monthly_interest_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One month's interest on each account with a positive balance."""
    return monthly_interest_estimate_of(read_table(spark, data_dir, "accounts"),
                                        read_table(spark, data_dir, "account_types"))


def dormant_accounts_of(accounts: DataFrame, transactions: DataFrame, as_of: str = DEFAULT_AS_OF,
                        idle_days: int = 90) -> DataFrame:
    cutoff = utc_timestamp_literal(as_of)
    active = accounts.where(is_active(F.col("Status")) & F.col("AccountID").isNotNull()).select("AccountID").distinct()
    last = transactions.where(F.col("TransactionDateTime").isNotNull() & (F.col("TransactionDateTime") < cutoff)) \
        .groupBy("AccountID").agg(F.max("TransactionDateTime").alias("last_transaction_at"))
    j = active.join(last, "AccountID", "left")
    dormant = F.col("last_transaction_at").isNull() | (
        F.col("last_transaction_at") < plus_days(cutoff, -idle_days))
    return j.where(dormant).select(
        "AccountID", "last_transaction_at",
        whole_days_between(F.col("last_transaction_at"), cutoff).alias("days_idle"))


def dormant_accounts(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Active accounts with no transaction in the ninety days before ``as_of``."""
    return dormant_accounts_of(read_table(spark, data_dir, "accounts"),
                               read_table(spark, data_dir, "transactions"), as_of)


def card_expiry_watch_of(cards: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 60) -> DataFrame:
    start = utc_timestamp_literal(as_of)
    end = plus_days(start, days)
    keep = is_active(F.col("Status")) & (F.col("ExpiryDate") >= start) & (F.col("ExpiryDate") < end)
    return cards.where(keep).select("CardID", "AccountID", "ExpiryDate",
                                    whole_days_between(start, F.col("ExpiryDate")).alias("days_to_expiry"))


def card_expiry_watch(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Active cards expiring within sixty days of ``as_of``."""
    return card_expiry_watch_of(read_table(spark, data_dir, "cards"), as_of)


def balance_reconciliation_of(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Stored balance against the balance reported on the account's latest transaction."""
    t = transactions.where(F.col("TransactionDateTime").isNotNull() & F.col("AccountID").isNotNull())
    latest = t.groupBy("AccountID").agg(
        F.max(F.struct("TransactionDateTime", "TransactionID", "BalanceAfter")).alias("_l"))
    j = accounts.select("AccountID", "CurrentBalance").join(latest, "AccountID")
    diff = (F.col("CurrentBalance") - F.col("_l.BalanceAfter")).cast("decimal(20,2)")
    return j.select("AccountID", "CurrentBalance", F.col("_l.BalanceAfter").alias("last_balance_after"),
                    diff.alias("difference"), (diff == 0).alias("matches"))


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's stored balance against its latest reported balance."""
    return balance_reconciliation_of(read_table(spark, data_dir, "accounts"),
                                     read_table(spark, data_dir, "transactions"))


def account_open_cohorts_of(accounts: DataFrame) -> DataFrame:
    a = accounts.where(F.col("AccountID").isNotNull() & F.col("OpenDate").isNotNull())
    close = F.col("CloseDate")
    chosen = a.groupBy("AccountID").agg(F.min(F.struct(
        F.col("OpenDate").alias("o"), close.isNull().alias("n"), (-F.unix_micros(close)).alias("c"),
        close.alias("close"))).alias("_r"))
    opened, closed = F.col("_r.o"), F.col("_r.close")
    in_year = closed.isNotNull() & (closed < plus_days(opened, 365))
    per = chosen.select(utc_month(opened).alias("cohort_month"), in_year.alias("_in_year"))
    return per.groupBy("cohort_month").agg(
        F.count("*").alias("accounts"), F.count_if("_in_year").alias("closed_in_year"),
    ).withColumn("closed_share", (F.col("closed_in_year") / F.col("accounts")).cast("double"))


def account_open_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohorts of opened accounts and the share closed within a year."""
    return account_open_cohorts_of(read_table(spark, data_dir, "accounts"))


# ---------------------------------------------------------------------------
# Lending


def loan_cash_flow_forecast_of(loans: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Principal and interest that running loans are due to pay per future month and loan type.

    Every loan is repaid in equal monthly instalments; payments made or missed so far change nothing.
    """
    status = F.lower(F.trim(F.coalesce("Status", F.lit(""))))
    running = loans.where((F.col("PrincipalAmount") > 0) & (F.col("InterestRate") >= 0) & (F.col("TermMonths") > 0)
                          & F.col("StartDate").isNotNull() & ~status.isin("closed", "defaulted"))
    due = running.select(
        "LoanType", F.col("PrincipalAmount").cast("double").alias("p"), F.col("TermMonths").alias("n"),
        (F.col("InterestRate").cast("double") / 1200).alias("r"), utc_date(F.col("StartDate")).alias("start"),
        F.explode(F.sequence(F.lit(1), F.col("TermMonths").cast("int"))).alias("k")).withColumn(
        "due", F.add_months("start", F.col("k"))).where(utc_midnight(F.col("due")) >= utc_timestamp_literal(as_of))
    growth = F.log1p("r")
    whole, before = F.expm1(F.col("n") * growth), F.expm1((F.col("k") - 1) * growth)
    principal = F.when(F.col("r") == 0, F.col("p") / F.col("n")).otherwise(F.col("p") * F.col("r") * (before + 1) / whole)
    interest = F.when(F.col("r") == 0, 0.0).otherwise(F.col("p") * F.col("r") * (whole - before) / whole)
    return due.groupBy(F.trunc("due", "month").alias("month"), "LoanType").agg(
        F.count("*").alias("instalments"), F.sum(principal).alias("principal"), F.sum(interest).alias("interest"))


def loan_cash_flow_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Future instalments of the running loans per month and loan type."""
    return loan_cash_flow_forecast_of(read_table(spark, data_dir, "loans"))


def loan_portfolio_summary_of(loans: DataFrame) -> DataFrame:
    return loans.groupBy("LoanType", "Status").agg(
        F.count("*").alias("loans"),
        total(F.col("PrincipalAmount")).alias("principal"),
        F.avg(F.col("InterestRate").cast("double")).alias("avg_rate"),
        F.avg(F.col("TermMonths").cast("double")).alias("avg_term"),
    )


def loan_portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan book per loan type and status."""
    return loan_portfolio_summary_of(read_table(spark, data_dir, "loans"))


def loan_repayment_performance_of(payments: DataFrame) -> DataFrame:
    status = F.col("PaymentStatus")
    agg = payments.groupBy("LoanID").agg(
        F.count("*").alias("instalments"),
        F.sum("AmountDue").cast(SUM_TYPE).alias("due_total"),
        total(F.col("AmountPaid")).alias("paid_total"),
        F.count_if(status == "Late").alias("late"),
        F.count_if(status == "Partial").alias("partial"),
        F.count_if(status == "Missed").alias("missed"),
    )
    ratio = F.when(F.col("due_total") != 0, F.col("paid_total").cast("double") / F.col("due_total").cast("double"))
    return agg.select("LoanID", "instalments", "due_total", "paid_total", ratio.alias("paid_ratio"),
                      "late", "partial", "missed")


def loan_repayment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of what fell due that was paid, and late, partial and missed instalments, per loan."""
    return loan_repayment_performance_of(read_table(spark, data_dir, "loan_payments"))


def loan_arrears_ageing_of(loans: DataFrame, payments: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    cutoff = utc_timestamp_literal(as_of)
    due = payments.where(F.col("DueDate") < cutoff)
    unpaid = F.col("AmountPaid").isNull() | (F.col("AmountPaid") < F.col("AmountDue"))
    shortfall = F.col("AmountDue") - F.coalesce(F.col("AmountPaid"), F.lit(0))
    per_loan = due.groupBy("LoanID").agg(
        F.count_if(unpaid).alias("unpaid_instalments"),
        total(F.when(unpaid, shortfall)).alias("arrears"),
        F.min(F.when(unpaid, F.col("DueDate"))).alias("oldest_unpaid_due"),
    )
    j = loans.select("LoanID").join(per_loan, "LoanID", "left")
    days = F.coalesce(whole_days_between(F.col("oldest_unpaid_due"), cutoff), F.lit(0))
    bucket = (F.when(days <= 0, "current").when(days <= 30, "1-30").when(days <= 60, "31-60")
              .when(days <= 90, "61-90").otherwise("90+"))
    return j.select(
        "LoanID",
        F.coalesce("unpaid_instalments", F.lit(0)).cast("bigint").alias("unpaid_instalments"),
        F.coalesce("arrears", F.lit(0).cast(SUM_TYPE)).alias("arrears"),
        "oldest_unpaid_due", days.alias("days_past_due"), bucket.alias("bucket"))


def loan_arrears_ageing(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Unpaid instalments, arrears and days past due per loan, bucketed for collections."""
    return loan_arrears_ageing_of(read_table(spark, data_dir, "loans"),
                                  read_table(spark, data_dir, "loan_payments"), as_of)
