"""Models meet their quality bars; round trips lose and repeat nothing."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from ledgerloom.plans import models, roundtrip
from ledgerloom.plans.common import read_table
from tests.conftest import data_root


def test_default_model_held_out_auc(spark):
    d = f"{data_root()}/sf0.1"
    scored, auc = models.loan_default_scores(read_table(spark, d, "loans"), read_table(spark, d, "loan_payments"))
    assert auc >= 0.80
    labelled = read_table(spark, d, "loans").where(F.col("Status").isNotNull()).count()
    assert scored.count() == labelled
    assert scored.where((F.col("default_score") < 0) | (F.col("default_score") > 1)).count() == 0
    assert scored.where(F.col("held_out") != (F.pmod("LoanID", F.lit(5)) == 0)).count() == 0


def test_clusters_cover_every_customer(spark):
    d = f"{data_root()}/sf0.01"
    out = models.customer_behaviour_clusters(spark, d)
    ids = read_table(spark, d, "customers").select("CustomerID").distinct().count()
    assert out.count() == ids == out.select("CustomerID").distinct().count()
    assert out.select("segment").distinct().count() == 5


def test_anomalies_are_judged_by_the_account_or_by_its_type(spark):
    # Made-up transactions: accounts 7 and 8 pay about 10 and 1,000 each time, account 9 has only two payments.
    at = dt.datetime(2026, 3, 1)
    rows = [(i, 7, at, -10.0 - i % 3) for i in range(1, 60)] + [(999, 7, at, -5000.0)]
    rows += [(100 + i, 8, at, -1000.0 - i % 7) for i in range(1, 60)]
    rows += [(300, 9, at, -11.0), (301, 9, at, -900.0), (302, 5, at, -3.0), (303, None, at, -3.0)]
    t = spark.createDataFrame(rows, "TransactionID long, AccountID long, TransactionDateTime timestamp, Amount double") \
        .withColumn("Amount", F.col("Amount").cast("decimal(18,2)"))
    a = spark.createDataFrame([(7, 1), (7, None), (8, 2), (9, 1), (6, 1)], "AccountID long, AccountTypeID long")
    scores = {r["TransactionID"]: r for r in models.transaction_anomaly_scores_of(t, a).collect()}
    assert set(scores) == {r[0] for r in rows} - {303}
    assert {i for i, r in scores.items() if r["flagged"]} == {999, 301}
    assert {r["compared_with"] for r in scores.values() if r["AccountID"] == 9} == {"account type"}
    amounts = np.array([r[3] for r in rows if r[1] == 8])
    middle = np.median(amounts)
    want = 0.6745 * abs(-1006.0 - middle) / np.median(abs(amounts - middle))
    assert abs(scores[106]["anomaly_score"] - want) < 1e-9
    assert scores[302]["anomaly_score"] == 0.0 and scores[302]["compared_with"] == "account"


def test_balance_forecast_follows_a_linear_trend(spark):
    # Made-up account whose monthly net falls by 10 each month: -40 in January ... -90 in June.
    rows = [(1, 1, dt.datetime(2026, m, 5), float(-30 - 10 * m)) for m in range(1, 7)]
    t = spark.createDataFrame(rows, "TransactionID long, AccountID long, TransactionDateTime timestamp, Amount double") \
        .withColumn("Amount", F.col("Amount").cast("decimal(18,2)"))
    a = spark.createDataFrame([(1, dt.datetime(2020, 1, 1), 1000.0)], "AccountID long, OpenDate timestamp, CurrentBalance double") \
        .withColumn("CurrentBalance", F.col("CurrentBalance").cast("decimal(18,2)"))
    got = {r["months_ahead"]: float(r["forecast_balance"]) for r in models.balance_forecast_of(t, a).collect()}
    assert got == {1: 900.0, 2: 790.0, 3: 670.0}


def test_balance_forecast_counts_months_without_transactions_as_zero(spark):
    # Made-up nets by month of 2026; the fit runs from an account's first month to June.
    nets = {1: {1: 100.0, 4: -50.0}, 2: {6: 30.0}, 3: {2: 10.0, 3: 20.0, 5: -7.5, 6: 1.0}}
    rows = [(a, dt.datetime(2026, m, 5), x / 2) for a, months in nets.items() for m, x in months.items() for _ in range(2)]
    t = spark.createDataFrame(rows, "AccountID long, TransactionDateTime timestamp, Amount double") \
        .withColumn("Amount", F.col("Amount").cast("decimal(18,2)"))
    a = spark.createDataFrame([(i, None, 0.0) for i in (1, 2, 3, 4)], "AccountID long, OpenDate timestamp, CurrentBalance double") \
        .withColumn("CurrentBalance", F.col("CurrentBalance").cast("decimal(18,2)"))
    got = {(r["AccountID"], r["months_ahead"]): float(r["forecast_balance"]) for r in models.balance_forecast_of(t, a).collect()}
    for account, months in nets.items():
        x = np.arange(min(months), 7)
        y = [months.get(m, 0.0) for m in x]
        line = np.polyfit(x, y, 1) if len(x) > 1 else [0.0, y[0]]
        ahead = np.cumsum(np.polyval(line, [7, 8, 9]))
        assert all(abs(got[account, i + 1] - v) < 0.006 for i, v in enumerate(ahead))
    assert [got[4, i] for i in (1, 2, 3)] == [0.0, 0.0, 0.0]


def test_round_trip_is_lossless(spark):
    d = f"{data_root()}/odd"
    rows = {r["table_name"]: r for r in roundtrip.feed_round_trip(spark, d).collect()}
    assert set(rows) == {"accounts", "customers", "transactions"}
    for r in rows.values():
        assert r["rows_differing"] == 0 and r["rows_in"] == r["rows_out"]


def test_round_trip_quotes_awkward_text(spark):
    # Made-up customers whose text holds pipes, quotes and edge spaces.
    from ledgerloom.registry import bank_registry
    schema = bank_registry()["CUSTOMERS"].schema
    row = [1, ' Ann', 'O"Neil|Smith', None, None, 'a|b', '"', None, None, None, None, '', '  ', None]
    df = spark.createDataFrame([row, [2] + [None] * 13], schema)
    out = roundtrip.round_trip_report(spark, {"CUSTOMERS": df}).collect()[0]
    assert (out["rows_in"], out["rows_out"], out["rows_differing"]) == (2, 2, 0)


def test_compared_rows_count_copies_and_nulls(spark):
    source = spark.createDataFrame([(1, None), (1, None), (2, "a"), (3, "b")], "k long, v string")
    loaded = spark.createDataFrame([(1, None), (2, "a"), (2, "a"), (3, "c"), (4, None)], "k long, v string")
    assert roundtrip.compare_rows(source, loaded) == (4, 5, 2)
    assert roundtrip.compare_rows(source.limit(0), loaded.limit(0)) == (0, 0, 0)


def test_loan_risk_by_branch_covers_every_labelled_loan(spark):
    d = f"{data_root()}/sf0.01"
    loans = read_table(spark, d, "loans")
    scored, _ = models.loan_default_scores(loans, read_table(spark, d, "loan_payments"))
    out = models.loan_risk_by_branch_of(loans, scored).collect()
    labelled = loans.where(F.col("Status").isNotNull())
    assert sum(r["loans"] for r in out) == labelled.count()
    assert sum(r["defaults"] for r in out) == labelled.where(F.col("Status") == "Defaulted").count()
    assert all(0.0 <= r["mean_score"] <= 1.0 and 0.0 <= r["flagged_share"] <= 1.0 for r in out)
