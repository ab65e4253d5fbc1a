-- Transactions whose account is NULL or missing.
SELECT t.TransactionID, t.AccountID, t.TransactionDateTime, t.Amount,
       CASE WHEN t.AccountID IS NULL THEN 'null_account' ELSE 'no_account' END AS reason
FROM transactions t
WHERE t.AccountID IS NULL OR NOT EXISTS (SELECT 1 FROM accounts a WHERE a.AccountID = t.AccountID)
