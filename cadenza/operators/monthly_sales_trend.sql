-- Per calendar month: line revenue, orders, distinct buyers and change from the previous month with sales.
WITH m AS (
  SELECT CAST(date_trunc('month', i.invoice_date) AS DATE) AS month,
         SUM(l.unit_price * l.quantity) AS revenue, count(DISTINCT i.invoice_id) AS orders,
         count(DISTINCT i.customer_id) AS buyers
  FROM (SELECT DISTINCT * FROM invoice_line) l JOIN invoice i ON i.invoice_id = l.invoice_id
  GROUP BY 1
), p AS (
  SELECT *, lag(revenue) OVER (ORDER BY month) AS previous_revenue FROM m
)
SELECT month, CAST(revenue AS DECIMAL(38,2)) AS revenue, orders, buyers,
       CAST(previous_revenue AS DECIMAL(38,2)) AS previous_revenue,
       CASE WHEN previous_revenue <> 0
            THEN 100.0 * (revenue - previous_revenue)::DOUBLE / previous_revenue::DOUBLE END AS revenue_change_pct
FROM p
