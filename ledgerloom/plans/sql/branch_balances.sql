-- Balances and counts per branch; unknown or NULL branches form their own group.
SELECT a.BranchID, b.Region,
       count(*) AS account_rows,
       count(DISTINCT a.AccountID) AS accounts,
       coalesce(sum(a.CurrentBalance), 0) AS total_balance,
       count(*) FILTER (WHERE a.CurrentBalance < 0) AS negative_rows
FROM accounts a LEFT JOIN branches b ON a.BranchID = b.BranchID
GROUP BY a.BranchID, b.Region
