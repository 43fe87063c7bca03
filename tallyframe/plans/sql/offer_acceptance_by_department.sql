-- Share of resolved current offers that were accepted, per department and office.
WITH cur AS (
    SELECT a.job.department AS department, a.job.office AS office, o.status,
           row_number() OVER (PARTITION BY a.application_id ORDER BY o.version DESC NULLS LAST, o.offer_id DESC NULLS LAST) AS rn
    FROM job_applications a CROSS JOIN unnest(a.offers) AS t(o)
)
SELECT department, office, count(*) AS offers,
       count(*) FILTER (WHERE status = 'accepted') AS accepted,
       count(*) FILTER (WHERE status = 'rejected') AS declined,
       CASE WHEN count(*) FILTER (WHERE status IN ('accepted', 'rejected')) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE status = 'accepted') AS DOUBLE)
                 / count(*) FILTER (WHERE status IN ('accepted', 'rejected')) END AS acceptance_rate
FROM cur WHERE rn = 1
GROUP BY ALL
