-- Buyers with the email, and artists with the name, of one with a smaller id.
WITH k AS (
  SELECT 'buyer' AS table_name, customer_id AS id, NULLIF(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS key FROM buyer
  UNION ALL
  SELECT 'artist', artist_id, NULLIF(lower(regexp_replace(name, '^\s+|\s+$', '', 'g')), '') FROM artist
),
g AS (SELECT table_name, key, min(id) AS kept_id FROM k WHERE key IS NOT NULL GROUP BY ALL),
n AS (
  SELECT 'buyer' AS table_name, customer_id AS id, count(*) AS moved FROM invoice GROUP BY customer_id
  UNION ALL
  SELECT 'artist', artist_id, count(*) FROM album GROUP BY artist_id
)
SELECT k.table_name, k.id AS removed_id, g.kept_id, COALESCE(n.moved, 0) AS moved
FROM k JOIN g ON g.table_name = k.table_name AND g.key = k.key LEFT JOIN n ON n.table_name = k.table_name AND n.id = k.id
WHERE k.id <> g.kept_id
