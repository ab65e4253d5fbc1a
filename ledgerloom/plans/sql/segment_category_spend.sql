-- Card spend per customer segment and merchant category over the silver join.
WITH j AS (
  SELECT t.Amount, t.MerchantCategory, c.CustomerID,
         CASE lower(trim(c.CustomerSegment))
           WHEN 'retail' THEN 'Retail' WHEN 'premier' THEN 'Premier'
           WHEN 'private' THEN 'Private' WHEN 'smallbusiness' THEN 'SmallBusiness'
           ELSE 'Unknown' END AS segment
  FROM transactions t
  JOIN accounts a ON t.AccountID = a.AccountID
  JOIN customers c ON a.CustomerID = c.CustomerID
  WHERE t.MerchantCategory IS NOT NULL AND t.Amount < 0)
SELECT segment, MerchantCategory, count(*) AS txn_rows,
       count(DISTINCT CustomerID) AS customers, -sum(Amount) AS spend
FROM j GROUP BY 1, 2
