-- Per country of residence: buyers whose favourite genre (highest line revenue, ties to the lower genre_id) is each genre.
WITH pg AS (
  SELECT i.customer_id, t.genre_id, SUM(l.unit_price * l.quantity) AS revenue
  FROM (SELECT DISTINCT * FROM invoice_line) l
  JOIN invoice i ON i.invoice_id = l.invoice_id
  JOIN track t ON t.track_id = l.track_id
  JOIN genre g ON g.genre_id = t.genre_id
  GROUP BY 1, 2
), fav AS (
  SELECT customer_id, genre_id,
         row_number() OVER (PARTITION BY customer_id ORDER BY coalesce(revenue, 0) DESC, genre_id) AS rn
  FROM pg
), c AS (
  SELECT b.country, f.genre_id, count(*) AS buyers
  FROM fav f JOIN buyer b ON b.customer_id = f.customer_id
  WHERE f.rn = 1
  GROUP BY 1, 2
)
SELECT c.country, c.genre_id, g.name AS genre_name, CAST(c.buyers AS BIGINT) AS buyers,
       c.buyers::DOUBLE / (SUM(c.buyers) OVER (PARTITION BY c.country))::DOUBLE AS buyer_share,
       CAST(rank() OVER (PARTITION BY c.country ORDER BY c.buyers DESC) AS INTEGER) AS country_rank
FROM c JOIN genre g ON g.genre_id = c.genre_id
