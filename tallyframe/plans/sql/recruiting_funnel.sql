-- Applications per department, month applied and current stage.
SELECT job.department AS department, date_trunc('month', applied_at)::DATE AS month, current_stage_name AS stage,
       count(*) AS applications, count(DISTINCT candidate_id) AS candidates,
       count(*) FILTER (WHERE status = 'rejected') AS rejected,
       count(*) FILTER (WHERE status = 'hired') AS hired,
       count(*) FILTER (WHERE prospect) AS prospects
FROM job_applications
GROUP BY ALL
