-- Use, amount and preference of each payment method per calendar year.
WITH p AS (
  SELECT year(i.invoice_date) AS year, i.customer_id, pay.amount,
         NULLIF(lower(regexp_replace(pay.method, '^\s+|\s+$', '', 'g')), '') AS method
  FROM payment pay JOIN invoice i ON i.invoice_id = pay.invoice_id
),
c AS (SELECT year, customer_id, method, count(*) AS n FROM p WHERE method IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL),
best AS (SELECT year, customer_id, max(n) AS n FROM c GROUP BY ALL),
pref AS (SELECT c.year, c.method, count(*) AS preferred_by FROM c JOIN best USING (year, customer_id, n) GROUP BY ALL),
m AS (
  SELECT year, method, count(*) AS payments, count(DISTINCT customer_id) AS buyers,
         CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS amount
  FROM p GROUP BY year, method
)
SELECT m.year, m.method, payments, buyers, amount, payments / SUM(payments) OVER (PARTITION BY m.year) AS payment_share,
       COALESCE(preferred_by, 0) AS preferred_by
FROM m LEFT JOIN pref ON pref.year = m.year AND pref.method = m.method
