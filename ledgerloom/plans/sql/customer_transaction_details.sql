-- The 34-column silver table: transactions with their account and the account's customer.
SELECT t.TransactionID, t.TransactionTypeID, t.TransactionDateTime, t.Amount, t.Currency AS TransactionCurrency,
       t.Channel, t.MerchantCategory, t.Description, t.BalanceAfter, t.EmployeeID,
       a.AccountID, a.BranchID, a.AccountTypeID, a.SortCode, a.AccountNumber, a.OpenDate, a.CloseDate,
       a.Status AS AccountStatus, a.CurrentBalance AS AccountCurrentBalance, a.Currency AS AccountCurrency,
       c.CustomerID, c.FirstName, c.LastName, c.DateOfBirth, c.NationalInsuranceNumber, c.Email, c.Phone,
       c.AddressLine1, c.Town, c.County, c.PostCode, c.CustomerSegment, c.KYCStatus, c.CreatedDate
FROM transactions t
JOIN accounts a ON t.AccountID = a.AccountID
JOIN customers c ON a.CustomerID = c.CustomerID
