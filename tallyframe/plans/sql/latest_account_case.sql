-- Each account's latest closed, non-retained case.
WITH cases AS (
    SELECT a.account_id, c.case_number, c.case_type, c.closed_type, c.cancellation_arr, c.contract_end_date
    FROM accounts a CROSS JOIN unnest(a.cases) AS t(c)
    WHERE split_part(c.closed_type, ' - ', 1) = 'Closed' AND c.closed_type != 'Closed - Retained'
), latest_case AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY case_number DESC) AS rn FROM cases)
    WHERE rn = 1
)
SELECT l.account_id, l.case_number, l.case_type, l.closed_type, l.cancellation_arr,
       (SELECT max(contract_end_date) FROM cases c WHERE c.account_id = l.account_id) AS latest_contract_end
FROM latest_case l
