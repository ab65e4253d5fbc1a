-- Monthly cohorts of opened accounts and the share closed within a year.
WITH r AS (
  SELECT AccountID, OpenDate, CloseDate,
         row_number() OVER (PARTITION BY AccountID ORDER BY OpenDate ASC, CloseDate DESC NULLS LAST) AS rn
  FROM accounts WHERE AccountID IS NOT NULL AND OpenDate IS NOT NULL)
SELECT CAST(date_trunc('month', OpenDate) AS DATE) AS cohort_month,
       count(*) AS accounts,
       count(*) FILTER (WHERE CloseDate IS NOT NULL AND CloseDate < OpenDate + INTERVAL 365 DAY) AS closed_in_year,
       count(*) FILTER (WHERE CloseDate IS NOT NULL AND CloseDate < OpenDate + INTERVAL 365 DAY) / count(*) AS closed_share
FROM r WHERE rn = 1 GROUP BY 1
