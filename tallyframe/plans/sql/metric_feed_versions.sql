WITH days AS (
    SELECT DISTINCT feed_row_id, delivered_on FROM feed_deliveries
), known AS (
    SELECT d.feed_row_id, d.delivered_on,
           (SELECT x.value FROM feed_deliveries x
            WHERE x.feed_row_id = d.feed_row_id AND x.delivered_on <= d.delivered_on
            ORDER BY x.delivered_on DESC, x.delivery_id DESC LIMIT 1) AS value
    FROM days d
), opening AS (
    SELECT k.* FROM known k
    WHERE k.value IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM known p
        WHERE p.feed_row_id = k.feed_row_id AND p.value = k.value AND p.delivered_on < k.delivered_on
          AND NOT EXISTS (SELECT 1 FROM known m WHERE m.feed_row_id = k.feed_row_id AND m.value IS DISTINCT FROM k.value
                          AND m.delivered_on > p.delivered_on AND m.delivered_on < k.delivered_on))
)
SELECT o.feed_row_id,
       CAST(COUNT(*) OVER (PARTITION BY o.feed_row_id ORDER BY o.delivered_on) AS INTEGER) AS version,
       f.source, f.month, o.value, o.delivered_on AS valid_from,
       (SELECT MIN(n.delivered_on) FROM known n
        WHERE n.feed_row_id = o.feed_row_id AND n.delivered_on > o.delivered_on
          AND n.value IS DISTINCT FROM o.value) AS valid_to
FROM opening o JOIN metric_feed f ON f.feed_row_id = o.feed_row_id
