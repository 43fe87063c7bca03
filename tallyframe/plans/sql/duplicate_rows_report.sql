-- Repeated rows and repeated keys of the re-exported tables.
SELECT 'ledger_entries' AS table_name, sum(n) AS rows, count(*) AS distinct_rows,
       (SELECT count(*) FROM (SELECT entry_id FROM ledger_entries GROUP BY entry_id HAVING count(*) > 1)) AS repeated_keys,
       sum(n) - count(*) AS extra_rows,
       (SELECT count(*) FROM (SELECT entry_id FROM (SELECT DISTINCT * FROM ledger_entries) GROUP BY entry_id HAVING count(*) > 1)) AS conflicting_keys
FROM (SELECT *, count(*) AS n FROM ledger_entries GROUP BY ALL)
UNION ALL
SELECT 'time_entries' AS table_name, sum(n) AS rows, count(*) AS distinct_rows,
       (SELECT count(*) FROM (SELECT entry_id FROM time_entries GROUP BY entry_id HAVING count(*) > 1)) AS repeated_keys,
       sum(n) - count(*) AS extra_rows,
       (SELECT count(*) FROM (SELECT entry_id FROM (SELECT DISTINCT * FROM time_entries) GROUP BY entry_id HAVING count(*) > 1)) AS conflicting_keys
FROM (SELECT *, count(*) AS n FROM time_entries GROUP BY ALL)
UNION ALL
SELECT 'deal_lines' AS table_name, sum(n) AS rows, count(*) AS distinct_rows,
       (SELECT count(*) FROM (SELECT line_id FROM deal_lines GROUP BY line_id HAVING count(*) > 1)) AS repeated_keys,
       sum(n) - count(*) AS extra_rows,
       (SELECT count(*) FROM (SELECT line_id FROM (SELECT DISTINCT * FROM deal_lines) GROUP BY line_id HAVING count(*) > 1)) AS conflicting_keys
FROM (SELECT *, count(*) AS n FROM deal_lines GROUP BY ALL)
