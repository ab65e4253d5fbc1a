-- Loan book per loan type and status.
SELECT LoanType, Status, count(*) AS loans, coalesce(sum(PrincipalAmount), 0) AS principal,
       avg(CAST(InterestRate AS DOUBLE)) AS avg_rate, avg(CAST(TermMonths AS DOUBLE)) AS avg_term
FROM loans GROUP BY 1, 2
