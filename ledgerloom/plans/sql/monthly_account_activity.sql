-- Per account and UTC month: transactions, debits, credits and net.
SELECT AccountID,
       CAST(date_trunc('month', TransactionDateTime) AS DATE) AS month,
       count(*) AS txn_count,
       coalesce(sum(Amount) FILTER (WHERE Amount < 0), 0) AS debit_total,
       coalesce(sum(Amount) FILTER (WHERE Amount > 0), 0) AS credit_total,
       coalesce(sum(Amount) FILTER (WHERE Amount < 0), 0)
         + coalesce(sum(Amount) FILTER (WHERE Amount > 0), 0) AS net
FROM transactions
WHERE AccountID IS NOT NULL AND TransactionDateTime IS NOT NULL
GROUP BY 1, 2
