-- The best-selling album of each lapsed buyer's favourite genre that they have no line from.
WITH s AS (
  SELECT i.customer_id, t.album_id, t.genre_id, COALESCE(l.unit_price * l.quantity, 0) AS revenue
  FROM (SELECT DISTINCT * FROM invoice_line) l JOIN invoice i USING (invoice_id) JOIN track t USING (track_id) JOIN album USING (album_id)
),
lapsed AS (
  SELECT customer_id, email FROM buyer WHERE NOT EXISTS (
    FROM invoice i WHERE i.customer_id = buyer.customer_id
     AND i.invoice_date > (SELECT max(invoice_date) FROM invoice) - INTERVAL 3 MONTH)
),
f AS (
  SELECT customer_id, genre_id FROM s WHERE genre_id IS NOT NULL GROUP BY customer_id, genre_id
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY SUM(revenue) DESC, genre_id) = 1
),
a AS (SELECT genre_id, album_id, SUM(revenue) AS revenue FROM s WHERE genre_id IS NOT NULL GROUP BY ALL),
o AS (
  SELECT f.customer_id, a.album_id FROM lapsed JOIN f USING (customer_id) JOIN a USING (genre_id)
  ANTI JOIN s ON s.customer_id = f.customer_id AND s.album_id = a.album_id
  QUALIFY row_number() OVER (PARTITION BY f.customer_id ORDER BY a.revenue DESC, a.album_id) = 1
)
SELECT lapsed.customer_id, email, f.genre_id, o.album_id, album.title
FROM lapsed JOIN f USING (customer_id) LEFT JOIN o ON o.customer_id = lapsed.customer_id LEFT JOIN album ON album.album_id = o.album_id
