-- Monthly ledger totals per book year and account number over distinct postings.
SELECT book_year, split_part(account, ' ', 1) AS account_number, date_trunc('month', posting_date)::DATE AS month,
       sum(amount) AS amount, count(*) AS entries
FROM (SELECT DISTINCT * FROM ledger_entries)
GROUP BY ALL
