-- Roll-forward check per ARR series and month.
WITH agg AS (
    SELECT source, product_group, product_type, date_trunc('month', month)::DATE AS month,
           sum(value) FILTER (WHERE movement_type = 'Beginning ARR') AS beginning,
           sum(value) FILTER (WHERE movement_type NOT IN ('Beginning ARR', 'Ending ARR')) AS movements,
           sum(value) FILTER (WHERE movement_type = 'Ending ARR') AS ending
    FROM metric_feed WHERE source IN ('arr_actual', 'arr_plan')
    GROUP BY ALL
)
SELECT a.source, a.product_group, a.product_type, a.month, a.beginning, a.movements, a.ending,
       coalesce(a.ending, 0) - coalesce(a.beginning, 0) - coalesce(a.movements, 0) AS gap,
       p.ending AS prior_ending, a.beginning - p.ending AS opening_gap
FROM agg a LEFT JOIN agg p
  ON p.source = a.source AND p.product_group IS NOT DISTINCT FROM a.product_group
 AND p.product_type IS NOT DISTINCT FROM a.product_type AND p.month = a.month - INTERVAL 1 MONTH
