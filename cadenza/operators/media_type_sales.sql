-- Per media type and calendar year: line revenue, units, lines and the type's share of that year's revenue.
WITH m AS (
  SELECT t.media_type_id, CAST(extract(year FROM i.invoice_date) AS INTEGER) AS year,
         SUM(l.unit_price * l.quantity) AS revenue, SUM(l.quantity) AS units, count(*) AS lines
  FROM (SELECT DISTINCT * FROM invoice_line) l
  JOIN invoice i ON i.invoice_id = l.invoice_id
  JOIN track t ON t.track_id = l.track_id
  GROUP BY 1, 2
)
SELECT media_type_id, year, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(units AS BIGINT) AS units, lines,
       CASE WHEN SUM(revenue) OVER (PARTITION BY year) <> 0
            THEN 100.0 * revenue::DOUBLE / (SUM(revenue) OVER (PARTITION BY year))::DOUBLE END AS revenue_share_pct
FROM m
