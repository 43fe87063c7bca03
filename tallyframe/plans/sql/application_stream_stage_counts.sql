-- Applications per job and current stage.
SELECT job.job_id AS job_id, current_stage_name AS stage, count(*) AS applications, max(applied_at) AS latest_applied_at
FROM job_applications
GROUP BY ALL
