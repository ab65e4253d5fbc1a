-- Every match of a transaction with its account.
SELECT t.TransactionID, t.TransactionTypeID, t.TransactionDateTime, t.Amount, t.Currency AS TransactionCurrency, t.Channel,
       t.MerchantCategory, t.Description, t.BalanceAfter, t.EmployeeID, a.AccountID, a.BranchID, a.AccountTypeID, a.SortCode,
       a.AccountNumber, a.OpenDate, a.CloseDate, a.Status AS AccountStatus, a.CurrentBalance AS AccountCurrentBalance,
       a.Currency AS AccountCurrency, a.CustomerID
FROM transactions t JOIN accounts a ON t.AccountID = a.AccountID
