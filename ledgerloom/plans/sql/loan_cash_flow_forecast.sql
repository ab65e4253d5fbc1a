-- Principal and interest due per month from July 2026 on, from equal monthly instalments.
WITH running AS (
  SELECT LoanType, CAST(PrincipalAmount AS DOUBLE) AS p, CAST(InterestRate AS DOUBLE) / 1200 AS r, TermMonths AS n,
         CAST(StartDate AS DATE) AS start
  FROM loans
  WHERE PrincipalAmount > 0 AND InterestRate >= 0 AND TermMonths > 0 AND StartDate IS NOT NULL
    AND lower(trim(coalesce(Status, ''))) NOT IN ('closed', 'defaulted')
), instalments AS (
  SELECT *, unnest(generate_series(1, n)) AS k FROM running
), parts AS (
  SELECT LoanType, start + to_months(CAST(k AS INTEGER)) AS due,
         CASE WHEN r = 0 THEN p / n ELSE p * r / (1 - pow(1 + r, -n)) END AS payment,
         CASE WHEN r = 0 THEN 0 ELSE p * r * (1 - pow(1 + r, k - 1 - n)) / (1 - pow(1 + r, -n)) END AS interest
  FROM instalments
)
SELECT CAST(date_trunc('month', due) AS DATE) AS month, LoanType, count(*) AS instalments,
       sum(payment - interest) AS principal, sum(interest) AS interest
FROM parts
WHERE due >= DATE '2026-07-01'
GROUP BY 1, 2
