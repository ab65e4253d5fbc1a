-- Accounts overdrawn beyond their type's overdraft limit.
SELECT a.AccountID, a.AccountTypeID, a.CurrentBalance, t.OverdraftLimit,
       -a.CurrentBalance - t.OverdraftLimit AS excess
FROM accounts a JOIN account_types t ON a.AccountTypeID = t.AccountTypeID
WHERE a.CurrentBalance < -t.OverdraftLimit
