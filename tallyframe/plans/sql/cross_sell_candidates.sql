-- Every customer and product, scored over all pairs of owned and missing products.
WITH owned AS (
    SELECT DISTINCT d.account_id, l.product_name
    FROM deals d
    JOIN accounts a ON a.account_id = d.account_id AND a.is_test = 'false'
    JOIN deal_lines l ON l.deal_id = d.deal_id
    WHERE d.stage = 'Closed Won' AND COALESCE(LOWER(TRIM(l.deleted)), '') NOT IN ('true', 't', 'yes', 'y', '1')
),
owners AS (SELECT product_name, COUNT(*) AS owners FROM owned GROUP BY ALL),
confidence AS (
    SELECT a.product_name AS because_of, b.product_name, COUNT(*)::DOUBLE / ANY_VALUE(o.owners) AS score
    FROM owned a JOIN owned b USING (account_id) JOIN owners o ON o.product_name = a.product_name
    GROUP BY ALL
),
best AS (
    SELECT o.account_id, c.product_name, c.score, c.because_of
    FROM owned o JOIN confidence c ON c.because_of = o.product_name
    WHERE NOT EXISTS (SELECT 1 FROM owned h WHERE h.account_id = o.account_id AND h.product_name = c.product_name)
    QUALIFY ROW_NUMBER() OVER (PARTITION BY o.account_id, c.product_name ORDER BY c.score DESC, c.because_of) = 1
)
SELECT b.account_id, b.product_name, b.score, b.because_of, w.owners,
       ROW_NUMBER() OVER (PARTITION BY b.account_id ORDER BY b.score DESC, b.product_name)::INT AS rank
FROM best b JOIN owners w USING (product_name)
