-- Per account and month of the first half of 2026: opening balance, money in and out, closing balance.
WITH moves AS (
  SELECT AccountID, TransactionDateTime AS moved_at, Amount
  FROM (SELECT DISTINCT * FROM transactions)
  WHERE Amount IS NOT NULL AND TransactionDateTime >= '2026-01-01' AND TransactionDateTime < '2026-07-01'
), balances AS (
  SELECT AccountID, CASE WHEN count(DISTINCT CurrentBalance) = 1 THEN min(CurrentBalance) END AS balance
  FROM accounts GROUP BY AccountID
), months AS (
  SELECT unnest(generate_series(DATE '2026-01-01', DATE '2026-06-01', INTERVAL 1 MONTH)) AS month
)
SELECT b.AccountID, CAST(month AS DATE) AS month,
       count(*) FILTER (WHERE moved_at < month + INTERVAL 1 MONTH) AS txn_count,
       any_value(balance) - coalesce(sum(Amount), 0) AS opening_balance,
       coalesce(sum(Amount) FILTER (WHERE Amount > 0 AND moved_at < month + INTERVAL 1 MONTH), 0) AS money_in,
       coalesce(-sum(Amount) FILTER (WHERE Amount < 0 AND moved_at < month + INTERVAL 1 MONTH), 0) AS money_out,
       any_value(balance) - coalesce(sum(Amount) FILTER (WHERE moved_at >= month + INTERVAL 1 MONTH), 0) AS closing_balance
FROM balances b CROSS JOIN months LEFT JOIN moves m ON m.AccountID = b.AccountID AND m.moved_at >= month
GROUP BY b.AccountID, month
