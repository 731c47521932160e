-- uses: invoice_content
WITH RECURSIVE shared AS (
  SELECT x.invoice_id AS a, y.invoice_id AS b, count(*) AS n
  FROM billed_line x JOIN billed_line y USING (purchase_order_id, item_code, quantity, unit_price)
  WHERE x.invoice_id <> y.invoice_id GROUP BY ALL HAVING count(*) >= 3
), linked AS (
  SELECT a, b FROM shared JOIN invoice_content x ON x.invoice_id = a JOIN invoice_content y ON y.invoice_id = b
  WHERE x.line_count <= n + 1 AND y.line_count <= n + 1
), reached AS (
  SELECT a, b FROM linked UNION SELECT r.a, l.b FROM reached r JOIN linked l ON l.a = r.b
)
SELECT a AS invoice_id, x.purchase_order_id, first(b ORDER BY y.invoiced_at, b) AS first_invoice_id,
       count(*) AS group_size, x.amount
FROM reached JOIN invoice_content x ON x.invoice_id = a JOIN invoice_content y ON y.invoice_id = b
GROUP BY a, x.purchase_order_id, x.amount
