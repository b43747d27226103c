-- Correlation over cities of the share of buyers at risk with their age, gender, spend and orders.
WITH r AS (SELECT max(invoice_date) AS r, max(invoice_date) - INTERVAL 12 MONTH AS a, max(invoice_date) - INTERVAL 24 MONTH AS b FROM invoice),
per AS (
  SELECT customer_id, count(*) FILTER (invoice_date <= a) AS orders, COALESCE(SUM(total) FILTER (invoice_date <= a), 0) AS spend,
         count(*) FILTER (invoice_date > a) = 0
           OR COALESCE(SUM(total) FILTER (invoice_date > a), 0)
            < COALESCE(SUM(total) FILTER (invoice_date > b AND invoice_date <= a), 0) AS risk
  FROM invoice, r GROUP BY customer_id HAVING orders > 0
),
p AS (
  SELECT customer_id, NULLIF(lower(regexp_replace(gender, '^\s+|\s+$', '', 'g')), '') = 'female' AS female,
         year(r) - year(birth_date) - CAST(strftime(r, '%m%d') < strftime(birth_date, '%m%d') AS INTEGER) AS years,
         CASE WHEN birth_date <= CAST(r AS DATE) AND years <= 110 THEN years END AS age
  FROM buyer_profile, r
),
c AS (
  SELECT country, city, avg(CAST(risk AS INTEGER)) AS churn, avg(age) AS age, avg(CAST(female AS INTEGER)) AS female,
         avg(CAST(spend * 100 AS BIGINT)) AS spend, avg(orders) AS orders
  FROM per JOIN buyer USING (customer_id) LEFT JOIN p USING (customer_id) GROUP BY country, city
),
f AS (
  SELECT 'age' AS factor, age AS value, churn FROM c UNION ALL SELECT 'female', female, churn FROM c
  UNION ALL SELECT 'spend', spend, churn FROM c UNION ALL SELECT 'orders', orders, churn FROM c
)
SELECT factor, count(value) AS regions,
       CASE WHEN min(value) < max(value) AND min(churn) FILTER (value IS NOT NULL) < max(churn) FILTER (value IS NOT NULL)
            THEN corr(churn, value) END AS correlation
FROM f GROUP BY factor
