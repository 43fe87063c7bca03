-- Usable timesheet rows, exact repeats once.
SELECT DISTINCT * FROM time_entries
WHERE NOT (work_item_id IS NULL AND project_id IS NULL)
  AND duration_value IS NOT NULL AND duration_value >= 0 AND created_on IS NOT NULL
