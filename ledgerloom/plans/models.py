"""Models over the bank tables with Spark MLlib: default risk, behaviour segments,
transaction anomalies and balance forecasts.

Features are built with keyed aggregations (payments per loan, transactions
per account, then per customer), so every model input is one row per entity
however skewed the transactions are.  Trained models are saved to the store
under a new folder per run.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import SUM_TYPE
from ledgerloom.functions.time import utc_month, utc_timestamp_literal, whole_days_between
from ledgerloom.operators.joins import join_measured
from ledgerloom.operators.lineage import stored
from ledgerloom.operators.sizing import materialize_small
from ledgerloom.plans.common import job_store, read_table
from ledgerloom.sources.sinks import Store, sink_overwrite

DEFAULT_AS_OF = "2026-07-01 00:00:00"
CHANNELS = ["Online", "Mobile", "Branch", "ATM", "Phone"]


# ---------------------------------------------------------------------------
# Loan default


def loan_features(loans: DataFrame, payments: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per loan: its terms and a summary of its repayment history."""
    status = F.col("PaymentStatus")
    late_days = whole_days_between(F.col("DueDate"), F.col("PaymentDate"))
    pay = payments.groupBy("LoanID").agg(
        F.count("*").alias("instalments"),
        F.count_if(status == "Missed").alias("missed"),
        F.count_if(status == "Late").alias("late"),
        F.count_if(status == "Partial").alias("partial"),
        F.sum("AmountDue").cast("double").alias("due"),
        F.sum("AmountPaid").cast("double").alias("paid"),
        F.count_if(F.col("PaymentDate").isNull()).alias("unpaid_dates"),
        F.avg(F.greatest(late_days, F.lit(0))).alias("avg_days_late"),
    )
    cutoff = utc_timestamp_literal(as_of)
    j = loans.join(pay, "LoanID", "left")
    n = F.coalesce(F.col("instalments"), F.lit(0)).cast("double")

    def share(c: str):
        return F.when(n > 0, F.col(c) / n).otherwise(F.lit(0.0))

    return j.select(
        "LoanID", "Status", F.coalesce("LoanType", F.lit("unknown")).alias("LoanType"),
        F.coalesce(F.col("PrincipalAmount").cast("double"), F.lit(0.0)).alias("principal"),
        F.coalesce(F.col("InterestRate").cast("double"), F.lit(-1.0)).alias("rate"),
        F.coalesce(F.col("TermMonths").cast("double"), F.lit(-1.0)).alias("term"),
        F.coalesce(whole_days_between(F.col("StartDate"), cutoff).cast("double"), F.lit(-1.0)).alias("age_days"),
        n.alias("instalments"),
        share("missed").alias("missed_share"), share("late").alias("late_share"),
        share("partial").alias("partial_share"), share("unpaid_dates").alias("undated_share"),
        F.when(F.col("due") > 0, F.coalesce(F.col("paid"), F.lit(0.0)) / F.col("due")).otherwise(F.lit(1.0))
        .alias("paid_ratio"),
        F.coalesce("avg_days_late", F.lit(0.0)).alias("avg_days_late"),
    )


LOAN_NUMERIC = ["principal", "rate", "term", "age_days", "instalments", "missed_share", "late_share",
                "partial_share", "undated_share", "paid_ratio", "avg_days_late"]


def _score(prob_col: str = "probability"):
    return vector_to_array(F.col(prob_col))[1]


def train_default_model(features: DataFrame, seed: int = 7):
    """Fit a gradient-boosted tree classifier on labelled, not held-out loans."""
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="LoanType", outputCol="_type_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_type_idx"], outputCols=["_type_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=LOAN_NUMERIC + ["_type_vec"], outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=seed),
    ])
    return pipeline.fit(features.where(~F.col("held_out")))


def loan_default_scores(loans: DataFrame, payments: DataFrame, store: Store | None = None) -> tuple[DataFrame, float]:
    """Default scores for every labelled loan and the held-out area under the ROC curve.

    A loan is held out when ``LoanID % 5 == 0``; the model learns only from
    the others.  With a store, the model is saved under a new folder and the
    held-out AUC is written beside it.
    """
    f = loan_features(loans, payments).where(F.col("Status").isNotNull()).select(
        "*", (F.col("Status") == "Defaulted").cast("int").alias("label"),
        (F.pmod(F.col("LoanID"), F.lit(5)) == 0).alias("held_out"))
    f, _ = materialize_small(f)
    model = train_default_model(f)
    scored = model.transform(f).select("LoanID", "label", "held_out", _score().alias("default_score"))
    scored, _ = materialize_small(scored)
    held = scored.where("held_out").select(F.col("default_score").alias("rawPrediction"),
                                            F.col("label").cast("double").alias("label"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                        metricName="areaUnderROC").evaluate(held)
    if store is not None:
        run = f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}"
        model.write().save(store.path(f"models/loan_default/{run}"))
        metrics = scored.sparkSession.createDataFrame([(run, float(auc))], "run string, held_out_auc double")
        sink_overwrite(metrics, store, f"models/loan_default_metrics/{run}")
    return scored, auc


def loan_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default score for every labelled loan from a model trained on the loans not held out."""
    scored, _ = loan_default_scores(read_table(spark, data_dir, "loans"),
                                    read_table(spark, data_dir, "loan_payments"), job_store(spark, data_dir))
    return scored


# ---------------------------------------------------------------------------
# Customer behaviour segments


def customer_behaviour_features(customers: DataFrame, accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Spending behaviour per customer: volume, value, channel mix, categories, balances.

    Transactions are reduced per account (and per account and category)
    before they meet the account's customer.
    """
    t = transactions.where(F.col("AccountID").isNotNull())
    per_acc = t.groupBy("AccountID").agg(
        F.count("*").alias("n"),
        F.sum(F.abs(F.col("Amount"))).cast("double").alias("value"),
        F.sum(F.when(F.col("Amount") < 0, -F.col("Amount"))).cast("double").alias("spend"),
        *[F.count_if(F.col("Channel") == c).alias(f"ch_{c}") for c in CHANNELS],
    )
    cats = t.where(F.col("MerchantCategory").isNotNull()).select("AccountID", "MerchantCategory").distinct()
    owners = accounts.where(F.col("CustomerID").isNotNull() & F.col("AccountID").isNotNull()) \
        .select("AccountID", "CustomerID").distinct()
    per_cust = owners.join(per_acc, "AccountID").groupBy("CustomerID").agg(
        F.sum("n").alias("n"), F.sum("value").alias("value"), F.sum("spend").alias("spend"),
        *[F.sum(f"ch_{c}").alias(f"ch_{c}") for c in CHANNELS])
    n_cats = owners.join(cats, "AccountID").groupBy("CustomerID").agg(
        F.countDistinct("MerchantCategory").alias("categories"))
    bal = accounts.where(F.col("CustomerID").isNotNull()).groupBy("CustomerID").agg(
        F.coalesce(F.sum("CurrentBalance"), F.lit(0)).cast("double").alias("balance"),
        F.countDistinct("AccountID").alias("accounts"))
    ids = customers.where(F.col("CustomerID").isNotNull()).select("CustomerID").distinct()
    j = ids.join(per_cust, "CustomerID", "left").join(n_cats, "CustomerID", "left").join(bal, "CustomerID", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("double")
    balance = F.coalesce("balance", F.lit(0.0))
    return j.select(
        "CustomerID",
        F.log1p(n).alias("log_txns"),
        F.log1p(F.coalesce("value", F.lit(0.0))).alias("log_value"),
        F.log1p(F.coalesce("spend", F.lit(0.0))).alias("log_spend"),
        *[F.when(n > 0, F.col(f"ch_{c}") / n).otherwise(F.lit(0.0)).alias(f"share_{c.lower()}") for c in CHANNELS],
        F.coalesce("categories", F.lit(0)).cast("double").alias("categories"),
        (F.signum(balance) * F.log1p(F.abs(balance))).alias("log_balance"),
        F.coalesce("accounts", F.lit(0)).cast("double").alias("accounts"),
    )


BEHAVIOUR_FEATURES = ["log_txns", "log_value", "log_spend"] + [f"share_{c.lower()}" for c in CHANNELS] + [
    "categories", "log_balance", "accounts"]


def customer_behaviour_clusters_of(customers: DataFrame, accounts: DataFrame, transactions: DataFrame,
                                   k: int = 5, seed: int = 11) -> DataFrame:
    """K-means segments of customers on standardised behaviour features.

    Output: one row per customer with its segment and the features that
    describe it, plus its distance to the segment centre.
    """
    f, _ = materialize_small(customer_behaviour_features(customers, accounts, transactions))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=BEHAVIOUR_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=40),
    ])
    model = pipeline.fit(f)
    centres = model.stages[-1].clusterCenters()
    out = model.transform(f)
    centre_of = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])[F.col("segment")]
    diff = F.zip_with(vector_to_array(F.col("features")), centre_of, lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x))
    return out.select("CustomerID", F.col("segment").cast("int").alias("segment"), distance.alias("distance"),
                      *BEHAVIOUR_FEATURES)


def customer_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers clustered by spending behaviour into five segments."""
    return customer_behaviour_clusters_of(read_table(spark, data_dir, "customers"),
                                          read_table(spark, data_dir, "accounts"),
                                          read_table(spark, data_dir, "transactions"))


# ---------------------------------------------------------------------------
# Transaction anomalies


def usual_amounts(transactions: DataFrame, key: str, name: str) -> DataFrame:
    """Per value of ``key``: how many transactions there are, their median amount and how far they usually lie from it.

    The distance is the median absolute deviation, scaled to compare with a standard deviation, or the standard
    deviation where most amounts are equal.  Both medians come from bounded quantile sketches (fixed memory
    per key, combined before the shuffle), so a busy account costs no more than any other.
    """
    amount = F.col("Amount").cast("double")
    known = transactions.where(F.col(key).isNotNull())
    middle = known.groupBy(F.col(key).alias("_key")).agg(
        F.percentile_approx(amount, 0.5, 1000).alias("_median"), F.stddev_pop(amount).alias("_std"), F.count("*").alias("_n"))
    around = join_measured(known, middle, key, "_key")
    spread = F.percentile_approx(F.abs(amount - F.col("_median")), 0.5, 1000) / F.lit(0.6745)
    return around.groupBy(F.col("_key").alias(f"_{name}")).agg(
        F.first("_n").alias(f"{name}_transactions"), F.first("_median").alias(f"{name}_median"),
        F.when(spread > 0, spread).otherwise(F.first("_std")).alias(f"{name}_spread"))


def transaction_anomaly_scores_of(transactions: DataFrame, accounts: DataFrame, threshold: float = 3.5,
                                  least_history: int = 10) -> DataFrame:
    """How unusual each transaction is: the distance of its amount from the usual one, in usual distances.

    The usual amount is that of its account.  An account with fewer than ``least_history`` transactions says little about
    itself and is compared with all accounts of its type (the highest type where an account is stored twice);
    ``compared_with`` tells which.  An unknown account has only its own transactions to go by.
    """
    t = transactions.where(F.col("AccountID").isNotNull() & F.col("Amount").isNotNull()).select(
        "TransactionID", "AccountID", "TransactionDateTime", "Amount")
    types = accounts.where(F.col("AccountID").isNotNull()).groupBy(F.col("AccountID").alias("_acc")).agg(
        F.max("AccountTypeID").alias("AccountTypeID"))
    typed = stored(join_measured(t, types, "AccountID", "_acc", "left").drop("_acc"))
    scored = join_measured(typed, usual_amounts(typed, "AccountID", "account"), "AccountID", "_account")
    scored = join_measured(scored, usual_amounts(typed, "AccountTypeID", "type"), "AccountTypeID", "_type", "left")
    by_type = (F.col("account_transactions") < least_history) & F.col("type_median").isNotNull()
    usual = F.when(by_type, F.col("type_median")).otherwise(F.col("account_median"))
    spread = F.when(by_type, F.col("type_spread")).otherwise(F.col("account_spread"))
    score = F.when(spread > 0, F.abs(F.col("Amount").cast("double") - usual) / spread).otherwise(F.lit(0.0))
    return scored.select("TransactionID", "AccountID", "TransactionDateTime", "Amount", "account_median",
                         F.when(by_type, "account type").otherwise("account").alias("compared_with"),
                         usual.alias("usual_amount"), score.alias("anomaly_score"), (score >= threshold).alias("flagged"))


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction scored for how unusual its amount is for its account or, with little history, its account's type."""
    return transaction_anomaly_scores_of(read_table(spark, data_dir, "transactions"), read_table(spark, data_dir, "accounts"))


# ---------------------------------------------------------------------------
# Balance forecast


def balance_forecast_of(transactions: DataFrame, accounts: DataFrame, as_of: str = DEFAULT_AS_OF,
                        horizon: int = 3) -> DataFrame:
    """End-of-month balance forecasts for the next ``horizon`` months per account.

    The net flow of each month, from the account's first transaction to the month before ``as_of``, is fitted
    with a least squares line; months without transactions count as zero.  The months are consecutive, so the fit
    needs two sums per account and one keyed aggregation.  The forecast adds the projected nets to the
    account's stored balance.  An account with one month of history projects
    that month's net; one with none keeps its balance.
    """
    cutoff = utc_timestamp_literal(as_of)
    t = transactions.where(F.col("AccountID").isNotNull() & F.col("TransactionDateTime").isNotNull()
                           & F.col("Amount").isNotNull() & (F.col("TransactionDateTime") < cutoff))
    start_month = F.trunc(F.to_date(F.lit(as_of[:10])), "month")
    # Months are numbered from that of ``as_of``, which is 0.
    month = F.round(F.months_between(utc_month(F.col("TransactionDateTime")), start_month)).cast("int")
    sums = t.select("AccountID", "Amount", month.alias("x")).groupBy("AccountID").agg(
        F.min("x").alias("first"), F.greatest(F.max("x"), F.lit(-1)).alias("last"),
        F.sum("Amount").cast("double").alias("sy"), F.sum(F.col("x") * F.col("Amount")).cast("double").alias("sxy"))
    n = F.col("last") - F.col("first") + 1
    middle = (F.col("first") + F.col("last")) / F.lit(2.0)
    slope = F.when(n > 1, (F.col("sxy") - middle * F.col("sy")) * 12 / (n * (n * n - 1))).otherwise(F.lit(0.0))
    lines = sums.select("AccountID", slope.alias("slope"), (F.col("sy") / n - slope * middle).alias("intercept"))
    latest = accounts.where(F.col("AccountID").isNotNull()).groupBy("AccountID").agg(
        F.max(F.struct(F.col("OpenDate").isNotNull(), "OpenDate", "CurrentBalance")).alias("_a"))
    base = latest.select("AccountID", F.col("_a.CurrentBalance").alias("balance")).join(lines, "AccountID", "left")
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    ahead = base.select("*", steps)
    # Months ahead are x = 0 (the as_of month) .. horizon-1 relative to as_of's month.
    cum_net = F.coalesce(
        F.col("step") * F.col("intercept") + F.col("slope") * (F.col("step") - 1) * F.col("step") / F.lit(2.0),
        F.lit(0.0))
    month_end = F.last_day(F.add_months(start_month, F.col("step") - 1))
    return ahead.select(
        "AccountID", month_end.alias("month_end"), F.col("step").cast("int").alias("months_ahead"),
        "balance", (F.col("balance").cast("double") + cum_net).cast(SUM_TYPE).alias("forecast_balance"))


def balance_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's forecast end-of-month balance for the next three months."""
    return balance_forecast_of(read_table(spark, data_dir, "transactions"), read_table(spark, data_dir, "accounts"))


def loan_risk_by_branch_of(loans: DataFrame, scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Default risk per branch and loan type: loans scored, mean score, share flagged, defaults seen.

    ``scored`` is the output of :func:`loan_default_scores` (one row per
    labelled loan); the join to the loans is on the loan's key and the
    result has one row per (BranchID, LoanType), NULL forming its own group.
    """
    j = scored.join(loans.select("LoanID", "BranchID", "LoanType"), "LoanID")
    return j.groupBy("BranchID", "LoanType").agg(
        F.count("*").alias("loans"),
        F.avg("default_score").alias("mean_score"),
        (F.count_if(F.col("default_score") >= F.lit(threshold)) / F.count("*")).cast("double").alias("flagged_share"),
        F.sum("label").cast("bigint").alias("defaults"),
    )


def loan_risk_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default-risk summary per branch and loan type from the default model's scores."""
    loans = read_table(spark, data_dir, "loans")
    scored, _ = loan_default_scores(loans, read_table(spark, data_dir, "loan_payments"), job_store(spark, data_dir))
    return loan_risk_by_branch_of(loans, scored)
