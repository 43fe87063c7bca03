-- Openings open at each month end per department, templates excluded.
WITH openings AS (
    SELECT DISTINCT ON (job_id, opening_id) job_id, opening_id, department, opened_at, closed_at
    FROM (SELECT a.job.job_id AS job_id, a.job.department AS department, o.opening_id, o.opened_at, o.closed_at,
                 o.is_template
          FROM job_applications a CROSS JOIN unnest(a.job.openings) AS t(o))
    WHERE NOT coalesce(lower(is_template) LIKE '%true%', false) AND opened_at IS NOT NULL
), months AS (
    SELECT last_day(CAST(range AS DATE)) AS month
    FROM range((SELECT date_trunc('month', min(opened_at)) FROM openings),
               (SELECT date_trunc('month', max(opened_at)) FROM openings) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)
)
SELECT o.department, m.month, count(*) AS open_openings
FROM openings o JOIN months m
  ON o.opened_at < CAST(m.month + INTERVAL 1 DAY AS TIMESTAMP)
 AND (o.closed_at IS NULL OR o.closed_at >= CAST(m.month + INTERVAL 1 DAY AS TIMESTAMP))
GROUP BY ALL
