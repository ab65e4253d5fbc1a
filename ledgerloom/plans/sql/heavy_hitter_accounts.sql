-- Accounts with at least one percent of all transaction rows that name an account.
WITH t AS (SELECT * FROM transactions WHERE AccountID IS NOT NULL),
n AS (SELECT count(*) AS n FROM t)
SELECT t.AccountID, count(*) AS txn_rows, count(*) / any_value(n.n) AS share,
       coalesce(sum(abs(t.Amount)), 0) AS value
FROM t CROSS JOIN n
GROUP BY t.AccountID
HAVING count(*) >= 0.01 * any_value(n.n)
