-- Line revenue, units and distinct tracks sold per credited composer (" / " separates several).
WITH credits AS (
  SELECT DISTINCT track_id, unnest(string_split(composer, ' / ')) AS composer
  FROM track WHERE composer IS NOT NULL
), per_track AS (
  SELECT track_id, SUM(unit_price * quantity) AS revenue, SUM(quantity) AS units
  FROM (SELECT DISTINCT * FROM invoice_line) GROUP BY track_id
)
SELECT c.composer, CAST(SUM(p.revenue) AS DECIMAL(38,2)) AS revenue, CAST(SUM(p.units) AS BIGINT) AS units,
       count(*) AS tracks
FROM per_track p JOIN credits c ON c.track_id = p.track_id
GROUP BY c.composer
