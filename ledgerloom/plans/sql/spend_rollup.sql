-- Card spend by region, segment and category with subtotals at every level.
WITH j AS (
  SELECT t.Amount, t.MerchantCategory, b.Region,
         CASE lower(trim(c.CustomerSegment))
           WHEN 'retail' THEN 'Retail' WHEN 'premier' THEN 'Premier'
           WHEN 'private' THEN 'Private' WHEN 'smallbusiness' THEN 'SmallBusiness'
           ELSE 'Unknown' END AS segment
  FROM transactions t
  JOIN accounts a ON t.AccountID = a.AccountID
  JOIN customers c ON a.CustomerID = c.CustomerID
  LEFT JOIN branches b ON a.BranchID = b.BranchID
  WHERE t.MerchantCategory IS NOT NULL AND t.Amount < 0)
SELECT Region, segment, MerchantCategory,
       CAST(grouping(Region) + grouping(segment) + grouping(MerchantCategory) AS INTEGER) AS level,
       count(*) AS txn_rows, -sum(Amount) AS spend
FROM j GROUP BY ROLLUP (Region, segment, MerchantCategory)
