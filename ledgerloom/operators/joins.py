"""The silver join: transactions with their account and the account's customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.sizing import DEFAULT_BROADCAST_ROWS, materialize_small

# Keys holding at least this share of a sample of the large side are joined by broadcast.
HOT_KEY_SHARE = 0.01
HOT_KEY_SAMPLE = 0.02
# Tasks that share the rows of one hot key where its other side is too large to broadcast.
HOT_KEY_SPREAD = 32

# Silver columns in output order: (source alias, source column, output name).
SILVER_COLUMNS: list[tuple[str, str, str]] = [
    ("t", "TransactionID", "TransactionID"),
    ("t", "TransactionTypeID", "TransactionTypeID"),
    ("t", "TransactionDateTime", "TransactionDateTime"),
    ("t", "Amount", "Amount"),
    ("t", "Currency", "TransactionCurrency"),
    ("t", "Channel", "Channel"),
    ("t", "MerchantCategory", "MerchantCategory"),
    ("t", "Description", "Description"),
    ("t", "BalanceAfter", "BalanceAfter"),
    ("t", "EmployeeID", "EmployeeID"),
    ("a", "AccountID", "AccountID"),
    ("a", "BranchID", "BranchID"),
    ("a", "AccountTypeID", "AccountTypeID"),
    ("a", "SortCode", "SortCode"),
    ("a", "AccountNumber", "AccountNumber"),
    ("a", "OpenDate", "OpenDate"),
    ("a", "CloseDate", "CloseDate"),
    ("a", "Status", "AccountStatus"),
    ("a", "CurrentBalance", "AccountCurrentBalance"),
    ("a", "Currency", "AccountCurrency"),
    ("c", "CustomerID", "CustomerID"),
    ("c", "FirstName", "FirstName"),
    ("c", "LastName", "LastName"),
    ("c", "DateOfBirth", "DateOfBirth"),
    ("c", "NationalInsuranceNumber", "NationalInsuranceNumber"),
    ("c", "Email", "Email"),
    ("c", "Phone", "Phone"),
    ("c", "AddressLine1", "AddressLine1"),
    ("c", "Town", "Town"),
    ("c", "County", "County"),
    ("c", "PostCode", "PostCode"),
    ("c", "CustomerSegment", "CustomerSegment"),
    ("c", "KYCStatus", "KYCStatus"),
    ("c", "CreatedDate", "CreatedDate"),
]


# Join keys the silver columns do not carry from that side.
_KEYS = {"t": ["AccountID"], "a": ["CustomerID"], "c": []}


def _prefixed(df: DataFrame, alias: str) -> DataFrame:
    cols = [src for a, src, _ in SILVER_COLUMNS if a == alias]
    cols += [k for k in _KEYS[alias] if k not in cols]
    return df.select(*[F.col(c).alias(f"{alias}_{c}") for c in cols])


def join_transactions_accounts(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Attach each transaction's account rows on ``AccountID`` (inner; repeated keys multiply)."""
    t = _prefixed(transactions, "t")
    a = _prefixed(accounts, "a")
    return t.join(a, t["t_AccountID"] == a["a_AccountID"], "inner")


def accounts_with_customers(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Accounts joined to their customers on ``CustomerID`` (inner)."""
    a = _prefixed(accounts, "a")
    c = _prefixed(customers, "c")
    return a.join(c, a["a_CustomerID"] == c["c_CustomerID"], "inner")


def hot_keys(big: DataFrame, key: str, share: float = HOT_KEY_SHARE, fraction: float = HOT_KEY_SAMPLE,
             seed: int = 17) -> list:
    """Keys that hold at least ``share`` of a seeded sample of ``big``'s rows.

    Keys are counted within the sample with a threshold of half the share, so
    at most ``2 / share`` keys can be returned: the list has a size bound that
    does not grow with the data.
    """
    sample = big.select(key).where(F.col(key).isNotNull()).sample(fraction=fraction, seed=seed)
    counts = sample.groupBy(key).count()
    total = sample.count()
    if total == 0:
        return []
    rows = counts.where(F.col("count") >= F.lit(max(1.0, total * share / 2))).collect()
    return [r[key] for r in rows]


def skew_split_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str, hot: list,
                    how: str = "inner", also: Column | None = None, limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Equi-join that keeps hot keys out of single tasks; the rest takes the usual shuffle join.

    Rows of ``big`` whose key is hot meet the matching rows of ``small`` by
    broadcast where these are measured to be at most ``limit``.  Beyond it the hot rows of
    ``big`` are spread over several tasks and those of ``small`` are copied to each.  NULL keys
    are never hot.  The two parts partition the keys,
    so their union is exactly the plain join for ``inner``, ``left``,
    ``left_semi`` and ``left_anti``.  ``also`` is a further condition of the join.
    """
    cond = F.col(big_key) == F.col(small_key)
    if also is not None:
        cond = cond & also
    if not hot:
        return big.join(small, cond, how)
    is_hot: Column = F.coalesce(F.col(big_key).isin(hot), F.lit(False))
    small_hot = F.coalesce(F.col(small_key).isin(hot), F.lit(False))
    big_rows = big.where(is_hot)
    small_rows, n = materialize_small(small.where(small_hot))
    if n <= limit:
        hot_part = big_rows.join(F.broadcast(small_rows), cond, how)
    else:
        dealt = big_rows.withColumn("_part", F.pmod(F.xxhash64(*big.columns), F.lit(HOT_KEY_SPREAD)))
        copied = small_rows.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(HOT_KEY_SPREAD - 1))))
        hot_part = dealt.join(copied, cond & (F.col("_part") == F.col("_copy")), how).drop("_part", "_copy")
    cold_part = big.where(~is_hot).join(small.where(~small_hot), cond, how)
    return hot_part.unionByName(cold_part)


def join_measured(big: DataFrame, small: DataFrame, big_key: str, small_key: str, how: str = "inner",
                  also: Column | None = None, limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join with a derived table: by broadcast up to ``limit`` rows, else by a shuffle that splits hot keys."""
    small, n = materialize_small(small)
    if n > limit:
        return skew_split_join(big, small, big_key, small_key, hot_keys(big, big_key), how, also, limit)
    cond = F.col(big_key) == F.col(small_key)
    return big.join(F.broadcast(small), cond if also is None else cond & also, how)


def customer_transaction_details_of(transactions: DataFrame, accounts: DataFrame,
                                    customers: DataFrame) -> DataFrame:
    """The 34-column silver table: every (transaction, account, customer) match.

    Inner joins on ``AccountID`` and then the account's ``CustomerID``; NULL
    and unmatched keys drop out and repeated keys multiply.  Accounts meet
    customers first, and transactions, by far the largest table, are shuffled
    once against that result; inner joins associate, so the rows are the
    same.  Accounts that hold a large share of transactions (found from a
    sample, so their number is bounded) are joined apart from the rest.
    """
    t = _prefixed(transactions, "t")
    ac = accounts_with_customers(accounts, customers)
    hot = hot_keys(transactions, "AccountID")
    joined = skew_split_join(t, ac, "t_AccountID", "a_AccountID", hot)
    return joined.select(*[F.col(f"{a}_{src}").alias(out) for a, src, out in SILVER_COLUMNS])
