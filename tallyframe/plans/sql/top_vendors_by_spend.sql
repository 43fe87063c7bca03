-- Twenty vendors with the greatest spend per book year.
WITH spend AS (
    SELECT book_year, substr(party_name, 11) AS vendor, sum(amount) AS spend, count(*) AS postings
    FROM ledger_entries
    WHERE party_name LIKE 'VEND%'
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY book_year ORDER BY spend DESC NULLS LAST, vendor ASC NULLS LAST) AS rank
    FROM spend
)
SELECT book_year, CAST(rank AS INTEGER) AS rank, vendor, spend, postings FROM ranked WHERE rank <= 20
