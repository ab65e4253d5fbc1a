-- Active cards expiring within sixty days of 2026-07-01 UTC.
SELECT CardID, AccountID, ExpiryDate,
       CAST(floor((epoch_us(ExpiryDate) - epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00')) / 86400000000) AS INTEGER) AS days_to_expiry
FROM cards
WHERE lower(trim(Status)) = 'active'
  AND ExpiryDate >= TIMESTAMPTZ '2026-07-01 00:00:00+00'
  AND ExpiryDate < TIMESTAMPTZ '2026-07-01 00:00:00+00' + INTERVAL 60 DAY
