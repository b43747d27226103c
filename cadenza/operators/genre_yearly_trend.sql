-- Per genre and calendar year: line revenue, units, share and rank within the year, and change from the genre's previous year with sales.
WITH g AS (
  SELECT g.genre_id, g.name AS genre_name, CAST(extract(year FROM i.invoice_date) AS INTEGER) AS year,
         SUM(l.unit_price * l.quantity) AS revenue, SUM(l.quantity) AS units
  FROM (SELECT DISTINCT * FROM invoice_line) l
  JOIN invoice i ON i.invoice_id = l.invoice_id
  JOIN track t ON t.track_id = l.track_id
  JOIN genre g ON g.genre_id = t.genre_id
  GROUP BY 1, 2, 3
), w AS (
  SELECT *,
         SUM(revenue) OVER (PARTITION BY year) AS year_total,
         rank() OVER (PARTITION BY year ORDER BY revenue DESC NULLS LAST) AS year_rank,
         lag(revenue) OVER (PARTITION BY genre_id, genre_name ORDER BY year) AS previous_revenue
  FROM g
)
SELECT genre_id, genre_name, year, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(units AS BIGINT) AS units,
       CASE WHEN year_total <> 0 THEN 100.0 * revenue::DOUBLE / year_total::DOUBLE END AS revenue_share_pct,
       CAST(year_rank AS INTEGER) AS year_rank,
       CAST(previous_revenue AS DECIMAL(38,2)) AS previous_revenue,
       CASE WHEN previous_revenue <> 0
            THEN 100.0 * (revenue - previous_revenue)::DOUBLE / previous_revenue::DOUBLE END AS revenue_change_pct
FROM w
