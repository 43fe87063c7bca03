-- Accounts linked by an equal normalised name or short name, transitively; cluster id is the least account id.
WITH RECURSIVE norm AS (
    SELECT account_id,
           nullif(regexp_replace(lower(trim(account_name)), ' +', ' ', 'g'), '') AS n,
           nullif(regexp_replace(lower(trim(short_name)), ' +', ' ', 'g'), '') AS s
    FROM accounts
), edges AS (
    SELECT a.account_id AS x, b.account_id AS y
    FROM norm a JOIN norm b ON a.n = b.n OR a.s = b.s
), reach(x, y) AS (
    SELECT account_id, account_id FROM norm
    UNION
    SELECT r.x, e.y FROM reach r JOIN edges e ON e.x = r.y
), cluster AS (
    SELECT x AS account_id, min(y) AS cluster_id FROM reach GROUP BY x
)
SELECT account_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM cluster
