-- Arrears per loan as of 2026-07-01 UTC, bucketed by days past due.
WITH p AS (
  SELECT LoanID,
         count(*) FILTER (WHERE AmountPaid IS NULL OR AmountPaid < AmountDue) AS unpaid,
         coalesce(sum(AmountDue - coalesce(AmountPaid, 0)) FILTER (WHERE AmountPaid IS NULL OR AmountPaid < AmountDue), 0) AS arrears,
         min(DueDate) FILTER (WHERE AmountPaid IS NULL OR AmountPaid < AmountDue) AS oldest
  FROM loan_payments WHERE DueDate < TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY LoanID),
j AS (
  SELECT l.LoanID, coalesce(p.unpaid, 0) AS unpaid_instalments, coalesce(p.arrears, 0) AS arrears,
         p.oldest AS oldest_unpaid_due,
         coalesce(CAST(floor((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(p.oldest)) / 86400000000) AS INTEGER), 0) AS days_past_due
  FROM loans l LEFT JOIN p ON p.LoanID = l.LoanID)
SELECT *, CASE WHEN days_past_due <= 0 THEN 'current' WHEN days_past_due <= 30 THEN '1-30'
               WHEN days_past_due <= 60 THEN '31-60' WHEN days_past_due <= 90 THEN '61-90' ELSE '90+' END AS bucket
FROM j
