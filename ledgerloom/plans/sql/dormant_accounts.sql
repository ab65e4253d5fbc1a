-- Active accounts idle for ninety days before 2026-07-01 UTC.
WITH act AS (SELECT DISTINCT AccountID FROM accounts
             WHERE lower(trim(Status)) = 'active' AND AccountID IS NOT NULL),
last AS (SELECT AccountID, max(TransactionDateTime) AS last_at FROM transactions
         WHERE TransactionDateTime < TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY AccountID)
SELECT act.AccountID, last.last_at AS last_transaction_at,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(last.last_at)) / 86400000000) AS INTEGER) AS days_idle
FROM act LEFT JOIN last ON last.AccountID = act.AccountID
WHERE last.last_at IS NULL OR last.last_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 90 DAY
