-- The customer single view.
WITH ids AS (SELECT DISTINCT CustomerID FROM customers),
acc AS (SELECT CustomerID, count(DISTINCT AccountID) AS accounts,
               count(DISTINCT AccountID) FILTER (WHERE lower(trim(Status)) = 'active') AS active_accounts,
               coalesce(sum(CurrentBalance), 0) AS total_balance
        FROM accounts GROUP BY CustomerID),
pairs AS (SELECT DISTINCT CustomerID, AccountID FROM accounts WHERE AccountID IS NOT NULL),
crd AS (SELECT p.CustomerID, count(*) AS cards FROM pairs p JOIN cards k ON k.AccountID = p.AccountID GROUP BY 1),
ln AS (SELECT CustomerID, count(*) AS loans, coalesce(sum(PrincipalAmount), 0) AS principal FROM loans GROUP BY 1),
tx AS (SELECT p.CustomerID, max(t.TransactionDateTime) AS last_at
       FROM pairs p JOIN transactions t ON t.AccountID = p.AccountID GROUP BY 1)
SELECT ids.CustomerID, coalesce(acc.accounts, 0) AS accounts,
       coalesce(acc.active_accounts, 0) AS active_accounts,
       coalesce(acc.total_balance, 0) AS total_balance, coalesce(crd.cards, 0) AS cards,
       coalesce(ln.loans, 0) AS loans, coalesce(ln.principal, 0) AS loan_principal,
       tx.last_at AS last_transaction_at
FROM ids
LEFT JOIN acc ON acc.CustomerID = ids.CustomerID
LEFT JOIN crd ON crd.CustomerID = ids.CustomerID
LEFT JOIN ln ON ln.CustomerID = ids.CustomerID
LEFT JOIN tx ON tx.CustomerID = ids.CustomerID
