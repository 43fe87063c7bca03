-- Applications, interviews reached and hires per source and year.
SELECT source_name, CAST(year(applied_at) AS INTEGER) AS year, count(*) AS applications,
       count(*) FILTER (WHERE current_stage_name IN ('Hiring Manager Interview', 'Technical Assessment', 'Panel Interview',
                                                    'Reference Check', 'Offer', 'Hired')) AS reached_interview,
       count(*) FILTER (WHERE status = 'hired') AS hired,
       CAST(count(*) FILTER (WHERE status = 'hired') AS DOUBLE) / count(*) AS hire_rate
FROM job_applications
GROUP BY ALL
