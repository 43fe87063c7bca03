-- Valid ledger rows, exact repeats once.
SELECT DISTINCT entry_id, book_year, posting_date, subsidiary, party_name, department_path, department, account,
       account_type, amount, memo
FROM ledger_entries
WHERE posting_date IS NOT NULL AND amount IS NOT NULL AND account_type IS NOT NULL
  AND regexp_full_match(split_part(account, ' ', 1), '[0-9]+')
