-- Kaplan-Meier estimate of buyers still buying, per country and days from first to last invoice.
WITH b AS (
  SELECT b.country, date_diff('day', CAST(min(invoice_date) AS DATE), CAST(max(invoice_date) AS DATE)) AS tenure_days,
         max(invoice_date) <= (SELECT max(invoice_date) FROM invoice) - INTERVAL 3 MONTH AS gone
  FROM buyer b JOIN invoice i ON i.customer_id = b.customer_id GROUP BY b.customer_id, b.country
),
s AS (
  SELECT x.country, x.tenure_days, count(*) FILTER (x.gone) AS stopped,
         SUM(count(*)) OVER (PARTITION BY x.country ORDER BY x.tenure_days DESC) AS at_risk
  FROM b x GROUP BY x.country, x.tenure_days
)
SELECT country, tenure_days, at_risk, stopped,
       product(1 - stopped / at_risk) OVER (PARTITION BY country ORDER BY tenure_days) AS survival
FROM s WHERE stopped > 0
