-- TransactionIDs carried by differing rows.
WITH v AS (
  SELECT TransactionID, AccountID, TransactionTypeID, TransactionDateTime, Amount, Currency, Channel,
         MerchantCategory, Description, BalanceAfter, EmployeeID, count(*) AS copies
  FROM transactions GROUP BY ALL),
g AS (
  SELECT TransactionID, sum(copies) AS rows, count(*) AS versions,
         coalesce(list_sort(list(DISTINCT Amount) FILTER (WHERE Amount IS NOT NULL)), []) AS amounts,
         [c FOR c IN [
           CASE WHEN count(DISTINCT coalesce(CAST(AccountID AS VARCHAR), '<null>')) > 1 THEN 'AccountID' END,
           CASE WHEN count(DISTINCT coalesce(CAST(TransactionTypeID AS VARCHAR), '<null>')) > 1 THEN 'TransactionTypeID' END,
           CASE WHEN count(DISTINCT coalesce(CAST(TransactionDateTime AS VARCHAR), '<null>')) > 1 THEN 'TransactionDateTime' END,
           CASE WHEN count(DISTINCT coalesce(CAST(Amount AS VARCHAR), '<null>')) > 1 THEN 'Amount' END,
           CASE WHEN count(DISTINCT coalesce('=' || Currency, '<null>')) > 1 THEN 'Currency' END,
           CASE WHEN count(DISTINCT coalesce('=' || Channel, '<null>')) > 1 THEN 'Channel' END,
           CASE WHEN count(DISTINCT coalesce('=' || MerchantCategory, '<null>')) > 1 THEN 'MerchantCategory' END,
           CASE WHEN count(DISTINCT coalesce('=' || Description, '<null>')) > 1 THEN 'Description' END,
           CASE WHEN count(DISTINCT coalesce(CAST(BalanceAfter AS VARCHAR), '<null>')) > 1 THEN 'BalanceAfter' END,
           CASE WHEN count(DISTINCT coalesce(CAST(EmployeeID AS VARCHAR), '<null>')) > 1 THEN 'EmployeeID' END
         ] IF c IS NOT NULL] AS differing_columns
  FROM v GROUP BY TransactionID)
SELECT * FROM g WHERE versions >= 2
