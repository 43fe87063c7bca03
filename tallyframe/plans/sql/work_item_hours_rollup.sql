-- Own and subtree hours per work item along parent links (revisits ignored), with root and depth.
WITH RECURSIVE chain(item, cur, depth, path) AS (
    SELECT work_item_id, work_item_id, 0, [work_item_id] FROM work_items
    UNION ALL
    SELECT c.item, w.parent_id, c.depth + 1, list_append(c.path, w.parent_id)
    FROM chain c
    JOIN work_items w ON w.work_item_id = c.cur
    JOIN work_items p ON p.work_item_id = w.parent_id
    WHERE NOT list_contains(c.path, w.parent_id)
), own AS (
    SELECT work_item_id, sum(duration_value) AS own FROM (SELECT DISTINCT * FROM time_entries) GROUP BY 1
), tops AS (
    SELECT item, arg_max(cur, depth) AS root_id, max(depth) AS depth FROM chain GROUP BY item
), subtree AS (
    SELECT c.cur, sum(o.own) AS subtree FROM chain c JOIN own o ON o.work_item_id = c.item GROUP BY c.cur
)
SELECT w.work_item_id, t.root_id, CAST(t.depth AS INTEGER) AS depth, coalesce(o.own, 0) AS own_hours,
       coalesce(s.subtree, 0) AS subtree_hours
FROM work_items w
LEFT JOIN tops t ON t.item = w.work_item_id
LEFT JOIN own o ON o.work_item_id = w.work_item_id
LEFT JOIN subtree s ON s.cur = w.work_item_id
