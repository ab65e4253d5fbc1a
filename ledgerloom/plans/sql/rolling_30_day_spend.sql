-- Outgoing spend and transactions over the thirty days ending each active day.
WITH d AS (SELECT AccountID, CAST(TransactionDateTime AS DATE) AS day,
                  coalesce(sum(Amount) FILTER (WHERE Amount < 0), 0) AS spend, count(*) AS n
           FROM transactions
           WHERE AccountID IS NOT NULL AND TransactionDateTime IS NOT NULL AND Amount IS NOT NULL
           GROUP BY 1, 2)
SELECT AccountID, day, -sum(spend) OVER w AS spend_30d, sum(n) OVER w AS txn_30d
FROM d
WINDOW w AS (PARTITION BY AccountID ORDER BY day RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW)
