-- One month's interest, rounded half away from zero in exact integer arithmetic.
WITH j AS (
  SELECT a.AccountID, a.AccountTypeID, a.CurrentBalance, t.InterestRate,
         CAST(a.CurrentBalance * 100 AS HUGEINT) * CAST(t.InterestRate * 1000000 AS HUGEINT) AS units
  FROM accounts a JOIN account_types t ON a.AccountTypeID = t.AccountTypeID
  WHERE a.CurrentBalance > 0)
SELECT AccountID, AccountTypeID, CurrentBalance, InterestRate,
       CAST(CAST(sign(units) * ((abs(units) + 6000000) // 12000000) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS monthly_interest
FROM j
