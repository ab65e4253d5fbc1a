"""Every report with a SQL statement returns the same rows as DuckDB running that SQL."""

import pytest

from ledgerloom.plans import activity, byaccount, loads, quality, reports, silver
from ledgerloom.plans.common import statement, statement_names
from tests.compare import assert_same, duck, duck_rows, spark_rows
from tests.conftest import data_root

JOBS = {
    "customer_transaction_details": silver.customer_transaction_details,
    "transactions_with_accounts": byaccount.transactions_with_accounts,
    "branch_balances": reports.branch_balances,
    "branch_scorecard": reports.branch_scorecard,
    "monthly_account_activity": reports.monthly_account_activity,
    "account_monthly_statements": reports.account_monthly_statements,
    "daily_channel_volume": reports.daily_channel_volume,
    "segment_category_spend": reports.segment_category_spend,
    "spend_rollup": reports.spend_rollup,
    "top_categories_monthly": reports.top_categories_monthly,
    "largest_transactions_per_account": reports.largest_transactions_per_account,
    "heavy_hitter_accounts": reports.heavy_hitter_accounts,
    "employee_branch_volume": reports.employee_branch_volume,
    "customer_overview": reports.customer_overview,
    "kyc_exceptions": reports.kyc_exceptions,
    "currency_mismatch_transactions": reports.currency_mismatch_transactions,
    "overdraft_breaches": reports.overdraft_breaches,
    "min_balance_breaches": reports.min_balance_breaches,
    "monthly_interest_estimate": reports.monthly_interest_estimate,
    "dormant_accounts": reports.dormant_accounts,
    "card_expiry_watch": reports.card_expiry_watch,
    "balance_reconciliation": reports.balance_reconciliation,
    "account_open_cohorts": reports.account_open_cohorts,
    "loan_cash_flow_forecast": reports.loan_cash_flow_forecast,
    "loan_portfolio_summary": reports.loan_portfolio_summary,
    "loan_repayment_performance": reports.loan_repayment_performance,
    "loan_arrears_ageing": reports.loan_arrears_ageing,
    "orphan_transactions": quality.orphan_transactions,
    "orphan_accounts": quality.orphan_accounts,
    "transactions_exact_dedup": quality.transactions_exact_dedup,
    "transaction_id_conflicts": quality.transaction_id_conflicts,
    "account_sessions": activity.account_sessions,
    "transaction_velocity_alerts": activity.transaction_velocity_alerts,
    "pass_through_movements": activity.pass_through_movements,
    "rolling_30_day_spend": activity.rolling_30_day_spend,
    "running_balance_breaks": activity.running_balance_breaks,
    "tagged_data_lines": loads.tagged_data_lines,
    "last_section_per_table": loads.last_section_per_table,
    "footer_audit": loads.footer_audit,
    "feed_sections": loads.feed_sections_report,
    "typed_feed_load": loads.typed_feed_load,
    "load_summary": loads.load_summary,
    "feed_file_inventory": loads.feed_file_inventory,
}
SQL_JOBS = sorted(set(JOBS) & set(statement_names()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", SQL_JOBS)
def test_query_matches_sql(spark, name, folder):
    data_dir = f"{data_root()}/{folder}"
    got = spark_rows(JOBS[name](spark, data_dir))
    want = duck_rows(duck(data_dir), statement(name))
    assert_same(got, want, f"{name} on {folder}")


def test_every_statement_has_a_job():
    assert set(statement_names()) <= set(JOBS)
