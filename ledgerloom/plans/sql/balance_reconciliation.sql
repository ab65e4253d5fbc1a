-- Stored balance against the balance on the account's latest transaction.
WITH r AS (
  SELECT AccountID, BalanceAfter,
         row_number() OVER (PARTITION BY AccountID
                            ORDER BY TransactionDateTime DESC, TransactionID DESC, BalanceAfter DESC NULLS LAST) AS rn
  FROM transactions WHERE TransactionDateTime IS NOT NULL AND AccountID IS NOT NULL)
SELECT a.AccountID, a.CurrentBalance, r.BalanceAfter AS last_balance_after,
       a.CurrentBalance - r.BalanceAfter AS difference,
       (a.CurrentBalance - r.BalanceAfter) = 0 AS matches
FROM accounts a JOIN r ON r.AccountID = a.AccountID AND r.rn = 1
