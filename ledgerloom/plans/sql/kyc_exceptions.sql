-- Active accounts whose customer has no verified KYC row.
WITH k AS (
  SELECT CustomerID,
         bool_or(coalesce(lower(trim(KYCStatus)) = 'verified', false)) AS verified,
         coalesce(list_sort(list(DISTINCT trim(KYCStatus)) FILTER (WHERE KYCStatus IS NOT NULL)), []) AS kyc_statuses
  FROM customers GROUP BY CustomerID)
SELECT DISTINCT a.AccountID, a.CustomerID, k.kyc_statuses
FROM accounts a JOIN k ON a.CustomerID = k.CustomerID
WHERE lower(trim(a.Status)) = 'active' AND NOT k.verified
