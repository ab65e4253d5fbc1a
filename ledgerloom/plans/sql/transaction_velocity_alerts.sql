-- Five or more distinct transactions of one account within ten minutes of a row.
WITH d AS (SELECT DISTINCT * FROM transactions WHERE AccountID IS NOT NULL AND TransactionDateTime IS NOT NULL),
c AS (SELECT AccountID, TransactionDateTime AS window_start,
             count(*) OVER (PARTITION BY AccountID ORDER BY TransactionDateTime
                            RANGE BETWEEN CURRENT ROW AND INTERVAL 599999999 MICROSECONDS FOLLOWING) AS txn_count
      FROM d)
SELECT DISTINCT AccountID, window_start, txn_count FROM c WHERE txn_count >= 5
