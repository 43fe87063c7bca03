-- Win rate per owner and fiscal year over closed deals.
SELECT owner_name,
       CAST(year(close_date) + CASE WHEN month(close_date) >= 7 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year,
       count(*) FILTER (WHERE stage = 'Closed Won') AS won,
       count(*) FILTER (WHERE stage = 'Closed Lost') AS lost,
       CAST(count(*) FILTER (WHERE stage = 'Closed Won') AS DOUBLE) / count(*) AS win_rate,
       sum(total_amount) FILTER (WHERE stage = 'Closed Won') AS won_amount
FROM deals
WHERE stage IN ('Closed Won', 'Closed Lost') AND close_date IS NOT NULL
GROUP BY ALL
