-- Per loan: what fell due, what was paid, and late, partial and missed instalments.
SELECT LoanID, count(*) AS instalments, sum(AmountDue) AS due_total,
       coalesce(sum(AmountPaid), 0) AS paid_total,
       CASE WHEN sum(AmountDue) <> 0 THEN CAST(coalesce(sum(AmountPaid), 0) AS DOUBLE) / CAST(sum(AmountDue) AS DOUBLE) END AS paid_ratio,
       count(*) FILTER (WHERE PaymentStatus = 'Late') AS late,
       count(*) FILTER (WHERE PaymentStatus = 'Partial') AS partial,
       count(*) FILTER (WHERE PaymentStatus = 'Missed') AS missed
FROM loan_payments GROUP BY LoanID
