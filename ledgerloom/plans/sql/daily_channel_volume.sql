-- Per UTC day and channel: counts, gross and net value, distinct accounts.
SELECT CAST(TransactionDateTime AS DATE) AS day, Channel,
       count(*) AS txn_count,
       coalesce(sum(abs(Amount)), 0) AS gross_value,
       coalesce(sum(Amount), 0) AS net_value,
       count(DISTINCT AccountID) AS accounts
FROM transactions
WHERE TransactionDateTime IS NOT NULL
GROUP BY 1, 2
