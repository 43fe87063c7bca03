-- Days from application to accepted current offer, per department and quarter of acceptance.
WITH cur AS (
    SELECT a.application_id, a.applied_at, a.job.department AS department, o.status, o.resolved_at,
           row_number() OVER (PARTITION BY a.application_id ORDER BY o.version DESC NULLS LAST, o.offer_id DESC NULLS LAST) AS rn
    FROM job_applications a CROSS JOIN unnest(a.offers) AS t(o)
), hires AS (
    SELECT department, date_trunc('quarter', resolved_at)::DATE AS quarter,
           (epoch_us(resolved_at) - epoch_us(applied_at)) / 86400000000.0 AS days
    FROM cur WHERE rn = 1 AND status = 'accepted' AND resolved_at IS NOT NULL
)
SELECT department, quarter, count(*) AS hires, avg(days) AS mean_days, min(days) AS min_days, max(days) AS max_days,
       median(days) AS median_days
FROM hires
GROUP BY ALL
