-- Transactions in a currency other than their account's.
SELECT t.TransactionID, t.AccountID, t.Amount, t.Currency AS TransactionCurrency, a.Currency AS AccountCurrency
FROM transactions t JOIN accounts a ON t.AccountID = a.AccountID
WHERE t.Currency IS NOT NULL AND a.Currency IS NOT NULL AND upper(trim(t.Currency)) <> upper(trim(a.Currency))
