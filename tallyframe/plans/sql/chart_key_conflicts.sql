-- Chart-of-accounts keys held by two or more rows.
SELECT trim(account_number) AS account_number, department, acct_type,
       count(*) AS rows,
       count(DISTINCT functional_line) AS distinct_lines,
       count(DISTINCT row(functional_line, account_rollup, account_name)) > 1 AS conflicting
FROM account_map
GROUP BY ALL
HAVING count(*) >= 2
