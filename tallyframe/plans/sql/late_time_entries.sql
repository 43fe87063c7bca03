-- Entries created after their project's due date.
WITH e AS (SELECT DISTINCT * FROM time_entries)
SELECT e.entry_id, p.work_item_id AS project_id, e.created_on, p.due_date,
       CAST(date_diff('day', CAST(p.due_date AS DATE), CAST(e.created_on AS DATE)) AS INTEGER) AS days_late,
       e.duration_value
FROM e LEFT JOIN work_items w ON w.work_item_id = e.work_item_id
JOIN work_items p ON p.work_item_id = coalesce(w.project_id, e.project_id)
WHERE p.due_date IS NOT NULL AND e.created_on > p.due_date
