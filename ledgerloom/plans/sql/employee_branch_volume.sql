-- Per employee: branch transactions processed and their value.
SELECT e.EmployeeID, e.BranchID, count(t.EmployeeID) AS txn_count,
       coalesce(sum(abs(t.Amount)), 0) AS value,
       min(t.TransactionDateTime) AS first_at, max(t.TransactionDateTime) AS last_at
FROM employees e LEFT JOIN transactions t ON t.EmployeeID = e.EmployeeID
GROUP BY e.EmployeeID, e.BranchID
