-- The three largest transactions by absolute amount per account.
SELECT AccountID, CAST(pos AS INTEGER) AS position, TransactionID, Amount, TransactionDateTime
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY AccountID
           ORDER BY abs(Amount) DESC, Amount DESC, TransactionDateTime DESC NULLS LAST, TransactionID ASC) AS pos
  FROM transactions WHERE AccountID IS NOT NULL AND Amount IS NOT NULL)
WHERE pos <= 3
