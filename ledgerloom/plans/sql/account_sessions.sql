-- Sessions per account: a new one starts after a gap of 30 minutes or more.
WITH t AS (SELECT AccountID, TransactionDateTime AS ts, Amount FROM transactions
           WHERE AccountID IS NOT NULL AND TransactionDateTime IS NOT NULL),
g AS (SELECT *, lag(ts) OVER (PARTITION BY AccountID ORDER BY ts) AS prev FROM t),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY AccountID ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT AccountID, min(ts) AS session_start, max(ts) AS session_end, count(*) AS txn_count,
       coalesce(sum(Amount), 0) AS net_amount
FROM s GROUP BY AccountID, sid
