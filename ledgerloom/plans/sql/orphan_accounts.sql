-- Account rows with a missing customer or an unknown account type, one row per reason.
SELECT AccountID, CustomerID, AccountTypeID, 'null_customer' AS reason FROM accounts WHERE CustomerID IS NULL
UNION ALL
SELECT AccountID, CustomerID, AccountTypeID, 'no_customer' FROM accounts a
WHERE CustomerID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.CustomerID = a.CustomerID)
UNION ALL
SELECT AccountID, CustomerID, AccountTypeID, 'null_type' FROM accounts WHERE AccountTypeID IS NULL
UNION ALL
SELECT AccountID, CustomerID, AccountTypeID, 'no_type' FROM accounts a
WHERE AccountTypeID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM account_types t WHERE t.AccountTypeID = a.AccountTypeID)
