"""Physical plans stay on the JVM and never fall back to nested-loop or cartesian joins."""

import pytest

from ledgerloom.operators.joins import customer_transaction_details_of, join_transactions_accounts
from ledgerloom.plans import activity, approx, byaccount, changes, hierarchy, loads, quality, reports
from ledgerloom.plans.common import feed_lines, read_table
from tests.conftest import data_root

BAD_JOINS = ("BroadcastNestedLoopJoin", "CartesianProduct")
PYTHON = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def builders(spark, d):
    t, a, c = (read_table(spark, d, n) for n in ("transactions", "accounts", "customers"))
    lines = feed_lines(spark, d)
    return {
        "silver": lambda: customer_transaction_details_of(t, a, c),
        "typed_rows": lambda: loads.typed_kept_rows(lines),
        "dynamic_records": lambda: loads.dynamic_records(lines),
        "rejected": lambda: loads.rejected_rows_of(loads.typed_kept_rows(lines)),
        "sections": lambda: loads.feed_sections_of(lines),
        "segment_spend": lambda: reports.segment_category_spend_of(t, a, c),
        "overview": lambda: reports.customer_overview_of(c, a, read_table(spark, d, "cards"),
                                                         read_table(spark, d, "loans"), t),
        "orphans": lambda: quality.orphan_transactions_of(t, a),
        "sessions": lambda: activity.account_sessions_of(t),
        "velocity": lambda: activity.transaction_velocity_alerts_of(t),
        "balance_breaks": lambda: activity.running_balance_breaks_of(t),
        "day_diff": lambda: changes.accounts_day_diff(spark, d),
        "as_of": lambda: changes.transactions_with_account_version(spark, d),
        "quantiles": lambda: approx.approx_amount_quantiles_of(t),
        "contact_groups": lambda: hierarchy.shared_contact_groups_of(c),
    }


@pytest.mark.parametrize("name", sorted([
    "silver", "typed_rows", "dynamic_records", "rejected", "sections", "segment_spend", "overview", "orphans",
    "sessions", "velocity", "balance_breaks", "day_diff", "as_of", "quantiles", "contact_groups"]))
def test_plan_has_no_python_or_loop_joins(spark, name):
    plan = plan_of(builders(spark, f"{data_root()}/sf0.001")[name]())
    for op in BAD_JOINS + PYTHON:
        assert op not in plan, f"{name} plan uses {op}"


def test_scan_is_pruned_and_filtered(spark):
    t = read_table(spark, f"{data_root()}/sf0.001", "transactions")
    plan = plan_of(reports.segment_category_spend_of(t, read_table(spark, f"{data_root()}/sf0.001", "accounts"),
                                                     read_table(spark, f"{data_root()}/sf0.001", "customers")))
    assert "PushedFilters: [IsNotNull(Amount), IsNotNull(MerchantCategory), LessThan(Amount,0.00)" in plan \
        or "LessThan(Amount,0.00)" in plan
    assert "Description" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_block_table_is_broadcast_only_within_its_measured_size(spark):
    from ledgerloom.operators.sections import attach_ranges, measure_ranges

    # Made-up lines and two long ranges: few ranges, but many blocks once exploded.
    lines = spark.range(1, 2001).selectExpr("'f' AS feed_file", "id AS line_no", "'x' AS line")
    ranges = spark.createDataFrame([("f", 0, 1000), ("f", 1000, 2000)], "feed_file string, lo long, hi long")
    n = measure_ranges(ranges, "lo", "hi", block_lines=10)
    assert n == 202
    hinted = attach_ranges(lines, ranges, "lo", "hi", block_lines=10, broadcast_limit=500, block_rows=n)
    not_hinted = attach_ranges(lines, ranges, "lo", "hi", block_lines=10, broadcast_limit=100, block_rows=n)
    assert "broadcast" in hinted._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in not_hinted._jdf.queryExecution().analyzed().toString().lower()
    assert hinted.count() == not_hinted.count() == 2000


def test_tables_stored_by_account_join_without_a_shuffle(spark, scratch_dir):
    t, a = (read_table(spark, f"{data_root()}/sf0.01", n) for n in ("transactions", "accounts"))
    tables = byaccount.store_by_account(t, a, scratch_dir, "plan_test", buckets=4)
    assert tables.busy and tables.busy_transactions.count() + tables.transactions.count() == t.count()
    joined = plan_of(join_transactions_accounts(tables.transactions.hint("merge"), tables.accounts))
    assert "SortMergeJoin" in joined and "Exchange" not in joined
