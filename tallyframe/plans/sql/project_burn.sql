-- Hours booked before 2026-07-01 against planned service hours per project.
WITH e AS (SELECT DISTINCT * FROM time_entries WHERE created_on < TIMESTAMP '2026-07-01 00:00:00'), booked AS (
    SELECT coalesce(w.project_id, e.project_id) AS pid, sum(e.duration_value) AS booked
    FROM e LEFT JOIN work_items w ON w.work_item_id = e.work_item_id GROUP BY 1
)
SELECT p.work_item_id AS project_id, p.name AS project_name, coalesce(b.booked, 0) AS booked_hours,
       p.total_services_hours AS planned_hours, p.remaining_services_hours,
       CASE WHEN p.total_services_hours = 0 THEN NULL
            ELSE CAST(coalesce(b.booked, 0) AS DOUBLE) / CAST(p.total_services_hours AS DOUBLE) END AS burn,
       CASE WHEN p.total_services_hours IS NULL THEN NULL ELSE coalesce(b.booked, 0) > p.total_services_hours END AS over_plan,
       CAST(date_diff('day', DATE '2026-07-01', CAST(p.due_date AS DATE)) AS INTEGER) AS days_to_due
FROM work_items p LEFT JOIN booked b ON b.pid = p.work_item_id
WHERE p.kind = 'Project'
