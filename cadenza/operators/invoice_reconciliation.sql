-- Invoices whose total, line revenue and payments are not all equal, or that have no header.
WITH l AS (SELECT invoice_id, SUM(unit_price * quantity) AS amount FROM (SELECT DISTINCT * FROM invoice_line) GROUP BY invoice_id),
p AS (SELECT invoice_id, SUM(amount) AS amount FROM payment GROUP BY invoice_id),
ids AS (SELECT invoice_id FROM invoice UNION SELECT invoice_id FROM l UNION SELECT invoice_id FROM p),
r AS (
  SELECT ids.invoice_id, i.invoice_id IS NOT NULL AS has_header, i.total,
         CAST(COALESCE(l.amount, 0) AS DECIMAL(38,2)) AS line_total, CAST(COALESCE(p.amount, 0) AS DECIMAL(38,2)) AS paid
  FROM ids LEFT JOIN invoice i ON i.invoice_id = ids.invoice_id
           LEFT JOIN l ON l.invoice_id = ids.invoice_id LEFT JOIN p ON p.invoice_id = ids.invoice_id
  WHERE ids.invoice_id IS NOT NULL
)
SELECT * FROM r WHERE total IS NULL OR total <> line_total OR total <> paid
