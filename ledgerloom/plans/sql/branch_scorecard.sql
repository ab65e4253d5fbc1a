-- One row per branch: staff, accounts, customers, deposits and lending.
WITH e AS (SELECT BranchID, count(*) AS n FROM employees GROUP BY BranchID),
a AS (SELECT BranchID, count(*) AS account_rows, count(DISTINCT CustomerID) AS customers,
             coalesce(sum(CurrentBalance) FILTER (WHERE CurrentBalance > 0), 0) AS deposits,
             coalesce(sum(CurrentBalance) FILTER (WHERE CurrentBalance < 0), 0) AS overdrawn
      FROM accounts GROUP BY BranchID),
l AS (SELECT BranchID, count(*) AS loans, coalesce(sum(PrincipalAmount), 0) AS principal FROM loans GROUP BY BranchID)
SELECT b.BranchID, b.BranchName, b.Region,
       coalesce(e.n, 0) AS employees, coalesce(a.account_rows, 0) AS account_rows,
       coalesce(a.customers, 0) AS customers, coalesce(a.deposits, 0) AS deposits,
       coalesce(a.overdrawn, 0) AS overdrawn, coalesce(l.loans, 0) AS loans,
       coalesce(l.principal, 0) AS loan_principal
FROM branches b
LEFT JOIN e ON e.BranchID = b.BranchID
LEFT JOIN a ON a.BranchID = b.BranchID
LEFT JOIN l ON l.BranchID = b.BranchID
