-- Distinct transactions whose balance is not the previous balance plus the amount.
WITH d AS (SELECT DISTINCT * FROM transactions
           WHERE AccountID IS NOT NULL AND TransactionDateTime IS NOT NULL AND Amount IS NOT NULL
             AND BalanceAfter IS NOT NULL),
o AS (SELECT *, lag(BalanceAfter) OVER (PARTITION BY AccountID
                                        ORDER BY TransactionDateTime, TransactionID, Amount, BalanceAfter) AS prev
      FROM d)
SELECT AccountID, TransactionID, TransactionDateTime, prev + Amount AS expected, BalanceAfter AS reported
FROM o WHERE prev IS NOT NULL AND prev + Amount <> BalanceAfter
