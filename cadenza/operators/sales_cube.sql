-- Revenue, units, orders and buyers by year, billing country and genre with subtotals at every level.
WITH l AS (
  SELECT year(i.invoice_date) AS sale_year, i.billing_country, t.genre_id, l.invoice_id, i.customer_id, l.unit_price * l.quantity AS amount, l.quantity
  FROM (SELECT DISTINCT * FROM invoice_line) l JOIN invoice i ON i.invoice_id = l.invoice_id LEFT JOIN track t ON t.track_id = l.track_id
)
SELECT grouping(sale_year) = 0 AS by_year, grouping(billing_country) = 0 AS by_country, grouping(genre_id) = 0 AS by_genre,
       sale_year, billing_country, genre_id, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS revenue, COALESCE(SUM(quantity), 0) AS units,
       count(DISTINCT invoice_id) AS orders, count(DISTINCT customer_id) AS buyers
FROM l GROUP BY CUBE (sale_year, billing_country, genre_id)
