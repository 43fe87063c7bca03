-- Ledger postings with no chart-of-accounts row, per account text, department and type.
SELECT account, department, account_type, count(*) AS entries, sum(amount) AS amount,
       min(posting_date) AS first_date, max(posting_date) AS last_date
FROM ledger_entries l
WHERE NOT EXISTS (
    SELECT 1 FROM account_map c
    WHERE trim(c.account_number) = split_part(l.account, ' ', 1)
      AND c.department = coalesce(l.department, '- No Department -')
      AND c.acct_type = l.account_type)
GROUP BY ALL
