-- Every buyer's state at each month's end, and whether they bought in the three months after.
WITH l AS (SELECT CAST(date_trunc('month', max(invoice_date)) - INTERVAL 1 MONTH AS DATE) AS last_month FROM invoice),
f AS (SELECT customer_id, date_trunc('month', min(invoice_date)) AS first FROM invoice GROUP BY customer_id),
m AS (SELECT customer_id, CAST(unnest(generate_series(CAST(first AS TIMESTAMP), CAST(last_month AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month FROM f, l),
g AS (
  SELECT i.customer_id, t.genre_id, min(i.invoice_date) AS since
  FROM invoice_line JOIN invoice i USING (invoice_id) JOIN track t USING (track_id) WHERE t.genre_id IS NOT NULL GROUP BY ALL
),
s AS (
  SELECT m.customer_id, m.month, count(*) AS orders, CAST(COALESCE(SUM(i.total), 0) AS DECIMAL(38,2)) AS total_spent,
         date_diff('day', CAST(max(i.invoice_date) AS DATE), last_day(m.month)) AS days_since_purchase
  FROM m JOIN invoice i ON i.customer_id = m.customer_id AND i.invoice_date < m.month + INTERVAL 1 MONTH GROUP BY m.customer_id, m.month
),
k AS (
  SELECT m.customer_id, m.month, count(g.genre_id) AS genres
  FROM m LEFT JOIN g ON g.customer_id = m.customer_id AND g.since < m.month + INTERVAL 1 MONTH GROUP BY ALL
),
n AS (
  SELECT m.customer_id, m.month, count(i.invoice_id) > 0 AS again
  FROM m LEFT JOIN invoice i ON i.customer_id = m.customer_id
   AND i.invoice_date >= m.month + INTERVAL 1 MONTH AND i.invoice_date < m.month + INTERVAL 4 MONTH GROUP BY ALL
)
SELECT customer_id, month, orders, total_spent, days_since_purchase, genres,
       CASE WHEN month + INTERVAL 3 MONTH <= last_month THEN again END AS buys_next
FROM s JOIN k USING (customer_id, month) JOIN n USING (customer_id, month), l
