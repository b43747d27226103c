-- Share of buyers at risk by country, gender, age, tenure and usual payment method, against all buyers.
WITH r AS (SELECT max(invoice_date) AS r, max(invoice_date) - INTERVAL 12 MONTH AS a, max(invoice_date) - INTERVAL 24 MONTH AS b FROM invoice),
per AS (
  SELECT customer_id, min(invoice_date) FILTER (invoice_date <= a) AS first, max(invoice_date) FILTER (invoice_date <= a) AS last,
         count(*) FILTER (invoice_date > a) = 0
           OR COALESCE(SUM(total) FILTER (invoice_date > a), 0)
            < COALESCE(SUM(total) FILTER (invoice_date > b AND invoice_date <= a), 0) AS risk
  FROM invoice, r GROUP BY customer_id HAVING first IS NOT NULL
),
paid AS (
  SELECT customer_id, NULLIF(lower(regexp_replace(method, '^\s+|\s+$', '', 'g')), '') AS paid_by
  FROM payment JOIN invoice USING (invoice_id), r WHERE invoice_date <= a
),
used AS (SELECT customer_id, paid_by, count(*) AS n FROM paid WHERE paid_by IS NOT NULL GROUP BY customer_id, paid_by),
usual AS (SELECT customer_id, paid_by FROM used QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, paid_by) = 1),
p AS (
  SELECT customer_id, NULLIF(lower(regexp_replace(gender, '^\s+|\s+$', '', 'g')), '') AS gender, birth_date <= CAST(r AS DATE) AS born,
         year(r) - year(birth_date) - CAST(strftime(r, '%m%d') < strftime(birth_date, '%m%d') AS INTEGER) AS age
  FROM buyer_profile, r
),
b AS (
  SELECT per.risk, buyer.country, p.gender, CASE WHEN born AND age <= 110 THEN CAST(age - age % 10 AS VARCHAR) END AS age,
         CASE WHEN date_diff('day', CAST(first AS DATE), CAST(last AS DATE)) > 1100
              THEN 'Long-Term Customers' ELSE 'Short-Term_Customers' END AS tenure, usual.paid_by
  FROM per JOIN buyer ON buyer.customer_id = per.customer_id
           LEFT JOIN p ON p.customer_id = per.customer_id LEFT JOIN usual ON usual.customer_id = per.customer_id
),
f AS (
  SELECT 'country' AS factor, country AS value, risk FROM b UNION ALL SELECT 'gender', gender, risk FROM b
  UNION ALL SELECT 'age', age, risk FROM b UNION ALL SELECT 'tenure', tenure, risk FROM b
  UNION ALL SELECT 'payment_method', paid_by, risk FROM b
)
SELECT factor, value, count(*) AS customers, count(*) FILTER (risk) AS at_risk, at_risk / customers AS at_risk_share,
       at_risk_share / NULLIF((SELECT avg(CAST(risk AS INTEGER)) FROM b), 0) AS lift
FROM f GROUP BY factor, value
