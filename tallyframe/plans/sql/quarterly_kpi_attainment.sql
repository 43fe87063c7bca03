-- Quarterly KPI actuals against quarterly targets.
WITH a AS (
    SELECT metric, last_day(date_trunc('quarter', month) + INTERVAL 2 MONTH) AS quarter_end, sum(value) AS actual,
           count(DISTINCT date_trunc('month', month)) AS months_reported
    FROM metric_feed WHERE source = 'kpi_actual' GROUP BY ALL
), t AS (
    SELECT metric, last_day(date_trunc('quarter', month) + INTERVAL 2 MONTH) AS quarter_end, max(value) AS target
    FROM metric_feed WHERE source = 'kpi_target_quarterly' GROUP BY ALL
)
SELECT coalesce(a.metric, t.metric) AS metric, coalesce(a.quarter_end, t.quarter_end) AS quarter_end,
       a.actual, t.target,
       CASE WHEN t.target = 0 THEN NULL ELSE CAST(a.actual AS DOUBLE) / CAST(t.target AS DOUBLE) END AS attainment,
       coalesce(a.months_reported, 0) AS months_reported
FROM a FULL OUTER JOIN t ON a.metric = t.metric AND a.quarter_end = t.quarter_end
