-- Per first-purchase month (cohort): buyers with an invoice 0, 1, 2, ... calendar months later.
WITH m AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month
  FROM invoice
  WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
), c AS (
  SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY customer_id
), a AS (
  SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS months_since,
         count(*) AS active_buyers
  FROM m JOIN c USING (customer_id)
  GROUP BY 1, 2
), s AS (
  SELECT *, max(CASE WHEN months_since = 0 THEN active_buyers END) OVER (PARTITION BY cohort_month) AS cohort_size
  FROM a
)
SELECT cohort_month, months_since, CAST(active_buyers AS BIGINT) AS active_buyers,
       CAST(cohort_size AS BIGINT) AS cohort_size, active_buyers::DOUBLE / cohort_size::DOUBLE AS retention_rate
FROM s
