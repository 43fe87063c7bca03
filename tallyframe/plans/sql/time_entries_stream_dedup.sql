-- Streamed timesheet staging: each entry id once, columns unchanged.
SELECT DISTINCT entry_id, external_id, work_item_id, project_id, created_by, created_on, duration_value,
       billing_currency, price_value
FROM time_entries
