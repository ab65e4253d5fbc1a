-- Top three merchant categories by card spend per UTC month, ties at the cut kept.
WITH m AS (
  SELECT CAST(date_trunc('month', TransactionDateTime) AS DATE) AS month, MerchantCategory,
         -sum(Amount) AS spend
  FROM transactions
  WHERE MerchantCategory IS NOT NULL AND TransactionDateTime IS NOT NULL AND Amount < 0
  GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY month ORDER BY spend DESC) AS rk FROM m)
SELECT month, CAST(rk AS INTEGER) AS rank, MerchantCategory, spend FROM r WHERE rk <= 3
