-- Buyers and their header spend by country, gender and ten-year age group on the day of the latest invoice.
WITH r AS (SELECT CAST(max(invoice_date) AS DATE) AS r FROM invoice),
p AS (
  SELECT customer_id, NULLIF(lower(regexp_replace(gender, '^\s+|\s+$', '', 'g')), '') AS gender,
         year(r) - year(birth_date) - CAST(strftime(r, '%m%d') < strftime(birth_date, '%m%d') AS INTEGER) AS age, birth_date <= r AS born
  FROM buyer_profile, r
),
s AS (SELECT customer_id, SUM(total) AS spent FROM invoice GROUP BY customer_id)
SELECT b.country, p.gender, CASE WHEN born AND age <= 110 THEN age - age % 10 END AS age_from, count(*) AS customers,
       count(*) / (SELECT count(*) FROM buyer) AS customer_share, CAST(COALESCE(SUM(spent), 0) AS DECIMAL(38,2)) AS total_spent
FROM buyer b LEFT JOIN p ON p.customer_id = b.customer_id LEFT JOIN s ON s.customer_id = b.customer_id
GROUP BY ALL
