-- Distinct transaction rows with their number of copies.
SELECT TransactionID, AccountID, TransactionTypeID, TransactionDateTime, Amount, Currency, Channel,
       MerchantCategory, Description, BalanceAfter, EmployeeID, count(*) AS copies
FROM transactions
GROUP BY ALL
