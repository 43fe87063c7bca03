-- Every chart row on every closed month end since January 2019 (as_of 2026-07-15).
SELECT s.month, c.account_number, c.department, c.acct_type, c.account_name, c.functional_line, c.account_rollup
FROM account_map c
CROSS JOIN (SELECT last_day(CAST(range AS DATE)) AS month
            FROM range(DATE '2019-01-01', DATE '2026-07-01', INTERVAL 1 MONTH)) s
