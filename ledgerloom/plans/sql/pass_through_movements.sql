-- Incoming payments of 1,000 or more of which nine tenths or more leave the account within 48 hours.
WITH counted AS (
  SELECT row_number() OVER () AS n, *
  FROM (SELECT DISTINCT * FROM transactions)
  WHERE AccountID IS NOT NULL AND TransactionDateTime IS NOT NULL AND Amount IS NOT NULL
)
SELECT p.TransactionID, p.AccountID, p.TransactionDateTime, p.Amount, count(*) AS out_count,
       -sum(o.Amount) AS out_total, max(o.TransactionDateTime) AS last_out_at
FROM counted p JOIN counted o
  ON o.AccountID = p.AccountID AND o.Amount < 0 AND o.TransactionDateTime > p.TransactionDateTime
  AND o.TransactionDateTime <= p.TransactionDateTime + INTERVAL 48 HOUR
WHERE p.Amount >= 1000
GROUP BY p.n, p.TransactionID, p.AccountID, p.TransactionDateTime, p.Amount
HAVING -sum(o.Amount) >= 0.9 * p.Amount
