-- Hours per person and month with billable and internal shares.
WITH e AS (SELECT DISTINCT * FROM time_entries), j AS (
    SELECT e.created_by AS staff_id, date_trunc('month', e.created_on)::DATE AS month, e.duration_value,
           coalesce(lower(trim(w.billable)) IN ('true', 't', 'yes', 'y', '1'), false) AS billable,
           coalesce(p.name LIKE 'Internal%', false) AS internal
    FROM e LEFT JOIN work_items w ON w.work_item_id = e.work_item_id
    LEFT JOIN work_items p ON p.work_item_id = w.project_id
), agg AS (
    SELECT staff_id, month, sum(duration_value) AS hours,
           sum(CASE WHEN billable THEN duration_value ELSE 0 END) AS billable_hours,
           sum(CASE WHEN internal THEN duration_value ELSE 0 END) AS internal_hours
    FROM j GROUP BY ALL
)
SELECT a.staff_id, s.display_name, a.month, a.hours, a.billable_hours, a.internal_hours,
       CASE WHEN a.hours = 0 THEN NULL ELSE CAST(a.billable_hours AS DOUBLE) / CAST(a.hours AS DOUBLE) END AS billable_share
FROM agg a LEFT JOIN staff s ON s.staff_id = a.staff_id
