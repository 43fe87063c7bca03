-- Distinct deal lines with an issue: orphan, stale close date or repeated.
WITH distinct_lines AS (
    SELECT line_id, deal_id, deal_close_date, count(*) AS copies
    FROM deal_lines
    GROUP BY ALL
), tagged AS (
    SELECT l.line_id, l.deal_id,
           CASE WHEN d.deal_id IS NULL THEN 'orphan'
                WHEN NOT coalesce(l.deal_close_date = d.close_date, false) THEN 'stale_close_date'
                WHEN l.copies > 1 THEN 'repeated' END AS issue,
           l.copies
    FROM distinct_lines l LEFT JOIN deals d ON l.deal_id = d.deal_id
)
SELECT * FROM tagged WHERE issue IS NOT NULL
