-- Active accounts below their type's minimum balance.
SELECT a.AccountID, a.AccountTypeID, a.CurrentBalance, t.MinBalance, t.MinBalance - a.CurrentBalance AS shortfall
FROM accounts a JOIN account_types t ON a.AccountTypeID = t.AccountTypeID
WHERE lower(trim(a.Status)) = 'active' AND a.CurrentBalance < t.MinBalance
