-- Currency symbols with several or missing rates, and entry currencies without a rate.
WITH r AS (
    SELECT currency, count(*) AS rates, count(rate) AS non_null_rates, min(rate) AS min_rate, max(rate) AS max_rate
    FROM fx_rates GROUP BY 1
), u AS (
    SELECT billing_currency AS currency, count(*) AS entries FROM time_entries WHERE billing_currency IS NOT NULL GROUP BY 1
)
SELECT coalesce(r.currency, u.currency) AS currency, coalesce(r.rates, 0) AS rates,
       coalesce(r.non_null_rates, 0) AS non_null_rates, r.min_rate, r.max_rate, coalesce(u.entries, 0) AS entries,
       CASE WHEN coalesce(r.non_null_rates, 0) = 0 THEN 'missing' WHEN r.min_rate <> r.max_rate THEN 'conflict'
            ELSE 'ok' END AS issue
FROM r FULL OUTER JOIN u ON r.currency = u.currency
WHERE coalesce(r.currency, u.currency) IS NOT NULL
